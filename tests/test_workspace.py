"""Test partitioned table writes."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from cartilha.sources.workspace import Workspace, publish_to_catalog
from tests.support import assert_same_rows


def test_partitioned_write_does_not_sort_rows(spark, tmp_path, monkeypatch):
    query = "SELECT id, 2023 + id % 2 AS ano FROM range(1000)"
    df = spark.sql(query)
    assert publish_to_catalog(df, "by_year", ["ano"]) == 1_000

    def write_plan_has_sort():
        return "Sort [" in spark.sql(f"EXPLAIN INSERT INTO by_year {query}").first()[0]

    original_write = DataFrameWriter.parquet
    sort_flags = []

    def write_spy(*args):
        sort_flags.append(write_plan_has_sort())
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert_same_rows(Workspace(spark, tmp_path).write_table("pupils", df, ["ano"]), df)
    assert sort_flags == [False]
    assert write_plan_has_sort()
    spark.sql("DROP TABLE by_year")


def test_write_with_many_partitions_preserves_all_rows(spark, tmp_path):
    df = spark.range(0, 900, 1, 1).selectExpr("id", "2020 + id % 9 AS ano")
    output_df = Workspace(spark, tmp_path).write_table(
        "pupils", df, partition_by=["ano"]
    )
    assert_same_rows(output_df, df)
    assert pq.read_table(tmp_path / "pupils" / "ano=2028").num_rows == 100
