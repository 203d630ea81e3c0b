"""Tests of metrics and curves against hand-computed values, and of approximation error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartilha.domain import LITERACY_SPEC, SCORE
from cartilha.operators import curves
from cartilha.operators.binned_metrics import binned_ranking_metrics
from cartilha.operators.metrics import (
    metric_panel,
    build_weightings,
    compute_ranking_metrics,
)
from cartilha.operators.profiling import crosstab_shares, histogram
from cartilha.operators.quantiles import compute_quantile_edges
from cartilha.operators.risk import compute_unit_risk
from cartilha.plans.evaluate.curves import approx_calibration_deciles
from cartilha.plans.evaluate.metrics import approx_ranking_metrics, read_source_scores
from cartilha.plans.explore.profile import approx_feature_profile
from cartilha.registry import discover_jobs
from cartilha.session import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, stated

SCHEMA = "y int, p double, w double"


@pytest.fixture
def scores(spark):
    labels = [1, 0, 1, 1, 0, 1, 0, 0]
    probabilities = [0.9, 0.8, 0.8, 0.5, 0.4, 0.3, 0.3, 0.1]
    weights = [1, 2, 1, 3, 1, None, 2, 1]
    return create_local_df(
        spark, zip(labels, probabilities, weights, strict=True), SCHEMA
    )


def test_metric_panel(scores, many_partitions):
    assert_same_rows(
        metric_panel(scores, "p", build_weightings("y", "w")),
        [
            ("plain", 3 / 4, 251 / 336, 3 / 4, 3 / 4, 3 / 4, 3 / 4, 3 / 4, 169 / 800),
            (
                "weighted",
                23 / 30,
                51 / 70,
                9 / 11,
                5 / 6,
                5 / 6,
                5 / 7,
                1.0,
                243 / 1100,
            ),
        ],
    )


def test_metric_panel_with_single_class_and_zero_total_weight(spark):
    df = create_local_df(spark, [(0, 0.2, None), (0, 0.6, 0.0)], SCHEMA)
    assert_same_rows(
        metric_panel(df, "p", build_weightings("y", "w")),
        [
            ("plain", None, 0.0, 0.5, 0.5, 0.0, 0.0, 0.0, 0.2),
            ("weighted", None, 0.0, None, None, 0.0, 0.0, 0.0, None),
        ],
    )


def test_screening_flags_scores_strictly_below_threshold(scores):
    assert_same_rows(
        curves.screening_table(scores, "y", "p", [0.1, 0.3, 0.4, 0.6]),
        [
            (0.1, 0, 0.0, 0.0, 0.0),
            (0.3, 1, 1 / 4, 1.0, 1 / 8),
            (0.4, 3, 1 / 2, 2 / 3, 3 / 8),
            (0.6, 5, 3 / 4, 3 / 5, 5 / 8),
        ],
    )


def test_calibration_assigns_tied_scores_to_same_bin(scores):
    assert_same_rows(
        curves.calibration_curve(
            scores, "y", "p", compute_quantile_edges(scores, "p", 4)
        ),
        [
            (0, 0.3, 3, 7 / 30, 1 / 3),
            (1, 0.45, 1, 0.4, 0.0),
            (2, 0.8, 3, 0.7, 2 / 3),
            (3, 0.9, 1, 0.9, 1.0),
        ],
    )


def test_roc_curve_keeps_endpoints_and_corners(spark, many_partitions):
    df = create_local_df(spark, [(int(n > 3), n / 8, 1.0) for n in range(8)], SCHEMA)
    assert_same_rows(
        curves.roc_curve(curves.threshold_table(df, "y", "p")),
        [
            (0, None, 0.0, 0.0),
            (1, 7 / 8, 0.0, 0.25),
            (2, 0.5, 0.0, 1.0),
            (3, 0.0, 1.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "roc_curve_points",
        "precision_recall_points",
        "ranking_metrics_by_municipality",
        "calibration_deciles",
        "municipal_risk_ranking",
    ],
)
def test_ordered_results_match_sql_across_range_partitions(
    spark, many_partitions, sample_source, name
):
    assert_same_rows(
        discover_jobs()[name](spark, sample_source), stated(name, sample_source)
    )


def test_null_weights_inflate_unit_risk(spark):
    df = create_local_df(spark, [(1, 0.2, 2.0), (0, 0.4, None)], SCHEMA).withColumn(
        "k", lit("a")
    )
    assert_same_rows(
        compute_unit_risk(df, "k", "y", "p", "w"), [("a", 2, 2.8, 2.0, 0.5, 1.4, 0.7)]
    )


@pytest.mark.parametrize(
    ("values", "counts"),
    [([0, 2, 4, 10, None], [1, 1, 1, 0, 1]), ([3, 3], [0, 0, 2, 0, 0])],
)
def test_histogram(spark, values, counts):
    bins_df = histogram(create_local_df(spark, zip(values), "x double"), "x", 5)
    assert [row[-1] for row in collect_sorted_rows(bins_df)] == counts


def test_crosstab_includes_empty_cells(spark):
    df = create_local_df(
        spark, [(0, "a"), (0, "b"), (1, "a"), (2, None)], "r int, c string"
    )
    assert_same_rows(
        crosstab_shares(df, "r", "c"),
        [(0, "a", 1, 0.5), (0, "b", 1, 0.5), (1, "a", 1, 1.0), (1, "b", 0, 0.0)],
    )


@pytest.mark.parametrize(
    "score",
    ["u", "round(u, 1)", "0.5 + u / 1e9", "if(id % 3 = 0, 1 - u / 1e9, u)"],
    ids=["even", "tied", "all in one bin", "a third in one bin"],
)
def test_binned_metrics_stay_within_error_bounds(spark, score):
    df = spark.range(30_000).selectExpr("id", "(id * 7919 % 30011) / 30011 AS u")
    df = df.selectExpr(
        "id % 100 < 100 * u AS y", f"{score} AS p", "1e0 * (id % 7) AS w"
    )
    weightings = build_weightings("y", "w")
    exact_rows = collect_sorted_rows(compute_ranking_metrics(df, "p", weightings))
    approx_rows = collect_sorted_rows(binned_ranking_metrics(df, "p", weightings))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], abs=0.001)
        assert approx_row[4] == pytest.approx(exact_row[4], abs=0.002)


@pytest.mark.parametrize("source", ["sample_source", "awkward_source", "empty_source"])
def test_approximate_ranking_metrics_match_sql_on_source_scores(request, spark, source):
    source = request.getfixturevalue(source)
    columns = ["weighting", "roc_auc", "pr_auc"]
    approx_df = approx_ranking_metrics(spark, source).select(*columns)
    assert_same_rows(
        approx_df, stated("metric_panel", source).select(columns), tolerance=0.001
    )


@pytest.mark.parametrize("source", ["sample_source", "awkward_source", "empty_source"])
def test_approximate_calibration_is_exact_given_bin_edges(request, spark, source):
    source = request.getfixturevalue(source)
    values = np.sort(read_source_scores(spark, source).toArrow()[SCORE].to_numpy())
    offset = 0
    for decile, edge, count, mean, _ in collect_sorted_rows(
        approx_calibration_deciles(spark, source)
    ):
        assert (values < edge).mean() <= (decile + 1) / 10 + 0.001
        assert (values <= edge).mean() >= (decile + 1) / 10 - 0.001
        assert offset + count == (values <= edge).sum()
        assert mean == pytest.approx(values[offset : offset + count].mean())
        offset += count
    assert offset == len(values)


def test_numeric_profile_matches_pupil_level_statistics(spark, awkward_source):
    features = brute_force.feature_table(awkward_source)
    profile = approx_feature_profile(spark, awkward_source).collect()
    assert len(profile) == features.ano.nunique() * len(LITERACY_SPEC.numeric)
    for row in profile:
        values = features[row.feature][features.ano == row.ano].dropna().astype(float)
        assert row.value_rows == len(values)
        assert row.approx_distinct == values.nunique()
        if values.empty:
            assert row[4:] == (None, None, None)
        else:
            assert row[4:] == (values.min(), values.median(), values.max())
