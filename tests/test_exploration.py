"""Tests for the exploratory report's single-pass aggregation of pupils."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartilha.domain import LABEL, LITERACY_SPEC, WEIGHT
from cartilha.plans.assemble.features import PEER_GROUP_KEYS
from cartilha.plans.explore import report
from tests.made_up import SKEWED_MUNICIPALITY, generate_edge_case_tables
from tests.support import assert_same_rows, get_physical_plan, stated, write_tables


def test_aggregates_per_label_without_label_in_grouping_keys(spark):
    pupils_df = spark.range(40).selectExpr(
        *(
            f"nullif(id DIV 13, 0) AS {name}"
            for name in (*PEER_GROUP_KEYS, *LITERACY_SPEC.numeric)
        ),
        f"nullif(id % 3, 2) = 0 AS {LABEL}",
        f"nullif(id % 6, 3) / 2 AS {WEIGHT}",
    )
    expected_df = pupils_df.groupBy(*PEER_GROUP_KEYS, LABEL).agg(
        count("*"), count(WEIGHT), F.sum(WEIGHT), *map(F.min, LITERACY_SPEC.numeric)
    )
    aggregated_df = report._condensed(pupils_df)
    assert_same_rows(aggregated_df, expected_df)
    grouping_keys = re.findall(r"keys=\[(.*?)\]", get_physical_plan(aggregated_df))
    assert grouping_keys and not any(LABEL in key for key in grouping_keys)


def test_context_features_are_not_duplicated_per_school(spark, monkeypatch, tmp_path):
    # Synthetic data: one municipality, 50 schools plus null school IDs, every record duplicated.
    pupils = [
        {
            "id_aluno": i,
            "ano": 2024,
            "id_municipio": SKEWED_MUNICIPALITY,
            "id_escola": f"school {i}" if i < 50 else None,
            "presenca": "Presente",
            "peso_aluno": i % 3 or None,
            "alfabetizado": i % 2 == 0,
        }
        for i in range(60)
    ]
    source = write_tables(
        tmp_path, generate_edge_case_tables() | {"pupils": pupils * 2}
    )
    aggregate, captured_dfs = report._condensed, []
    monkeypatch.setattr(
        report, "_condensed", lambda df: captured_dfs.append(df) or aggregate(df)
    )

    assert_same_rows(
        report.exploratory_report(spark, source), stated("exploratory_report", source)
    )
    assert [aggregate(df).count() for df in captured_dfs] == [4]
