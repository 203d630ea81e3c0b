"""Test running totals, quantiles and ranks across multiple range partitions."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from cartilha.operators.ordering import (
    GroupSpec,
    get_extreme_percentile_rows,
    add_row_numbers,
    add_running_totals,
)
from cartilha.operators.quantiles import (
    approx_quantile_edges,
    medians,
    compute_quantile_edges,
)
from cartilha.operators.reshape import repartition_deterministically, replicate_rows
from cartilha.session import create_local_df
from tests.support import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_match_window_function(spark, by):
    df = spark.range(5_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 50 ELSE id % 97 END AS group",
        "id % 7 AS x",
    )
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(desc("id"))
    expected = df.select(
        "*", F.sum("x").over(running_window), F.sum("x").over(group_window)
    )
    assert_same_rows(
        add_running_totals(df, [desc("id")], {"sum": col("x")}, by), expected
    )


def test_running_totals_use_one_task_per_range_partition(spark):
    totals_df = add_running_totals(spark.range(8_000), ["id"], {"sum": lit(1)})
    partition_ids = totals_df.withColumn("task", spark_partition_id()).toPandas().task
    probe_side_plan = get_physical_plan(totals_df).split("BroadcastExchange")[0]
    assert partition_ids.nunique() == 8
    assert "hashpartitioning" not in probe_side_plan


@pytest.mark.parametrize("count", [0, 3, 5_000])
def test_add_row_numbers_shuffles_only_once(spark, count):
    numbered_df = add_row_numbers(spark.range(count), [desc("id")])
    assert (
        "Exchange" not in get_physical_plan(numbered_df).split("BroadcastExchange")[0]
    )
    assert_same_rows(numbered_df, [(value, count - value) for value in range(count)])


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    counted=st.lists(
        st.tuples(st.integers(-20, 20), st.integers(1, 9)), min_size=1, max_size=40
    ),
    parts=st.integers(1, 10),
)
def test_quantiles_match_numpy(spark, counted, parts):
    df = create_local_df(spark, [*counted, (None, 5)], "x double, n bigint")
    expected = np.quantile(
        np.repeat(*zip(*counted, strict=True)), np.linspace(0, 1, parts + 1)
    )
    assert compute_quantile_edges(df, "x", parts, col("n")) == pytest.approx(
        expected, abs=1e-9
    )


def test_medians_interpolate_and_ignore_missing_values(spark):
    values = [(1, 5.0, None), (2, float("nan"), None), (3, None, None), (4, 7.0, None)]
    df = create_local_df(spark, values, "a bigint, b double, c double")
    assert medians(df, ["a", "b", "c"]) == {"a": 2.5, "b": 6.0}


def test_approx_quantile_edges_stay_within_rank_error(spark):
    edges = approx_quantile_edges(spark.range(0, 200_000, 1, 16), "id", 10, error=0.001)
    assert edges == pytest.approx(np.linspace(0, 200_000, 11), abs=200)


@pytest.mark.parametrize(
    ("count", "positions"), [(250, (2, 247)), (200, (2, 198)), (1, (0, 0))]
)
def test_percentile_positions_count_duplicate_rows(spark, count, positions):
    df = spark.range(count).selectExpr("id DIV 2 AS row_id", "id DIV 50 AS x")
    expected = [
        (p, pos, pos // 2, pos // 50) for p, pos in zip((1, 99), positions, strict=True)
    ]
    assert_same_rows(get_extreme_percentile_rows(df, "x", "row_id"), expected)


def test_replicate_rows_splits_large_count_across_tasks(spark):
    df = create_local_df(
        spark, [("huge", 1_000_001), ("one", 1), ("none", 0)], "k string, n bigint"
    )
    copies_df = replicate_rows(df, "n").withColumn("task", spark_partition_id())
    stats_df = copies_df.groupBy("k").agg(
        F.count("*"), F.sum("copy"), count_distinct("task") > 2
    )
    assert_same_rows(
        stats_df, [("huge", 1_000_001, 500_000_500_000, True), ("one", 1, 0, False)]
    )


def test_deterministic_repartition_ignores_input_partitioning_and_order(spark):
    df = spark.range(40_000)
    first_df, second_df = (
        repartition_deterministically(input_df, 40_000, ["id"]).select(
            "id", monotonically_increasing_id()
        )
        for input_df in (df.repartition(3), df.orderBy(desc("id")))
    )
    assert_same_rows(first_df, second_df)


def test_grouped_percentiles_fetch_rows_only_for_tied_groups(spark):
    df = spark.range(1_000).selectExpr(
        "id DIV 2 AS row_id", "row_id % 40 AS g", "g % 20 AS x"
    )
    counts_df = df.groupBy("g", "x").count()
    requested_groups = []

    def fetch_group_rows(tied_groups_df):
        requested_groups.extend(row.g for row in tied_groups_df.collect())
        return df.where(col("g").isin(requested_groups))

    actual = get_extreme_percentile_rows(
        counts_df, "x", "row_id", GroupSpec(col("count"), fetch_group_rows)
    )
    assert_same_rows(actual, [(1, 10, 100, 20, 0), (99, 990, 419, 19, 19)])
    assert sorted(requested_groups) == [0, 19, 20, 39]
