"""Test that the report built from per-score aggregates matches the pupil-level report."""

from pyspark.sql.functions import udf

from cartilha.domain import LABEL, SCORE, WEIGHT
from cartilha.plans.evaluate.own_models import (
    _build_decile_and_class_sections,
    evaluate_predictions,
)
from cartilha.plans.evaluate.report import evaluate_scores
from cartilha.sources.workspace import Workspace
from tests.support import assert_same_rows


def test_predictions_are_read_once_for_all_metrics_and_curves(spark, tmp_path):
    predictions_df = spark.range(0, 300, 1, 2).selectExpr(
        f"id * id % 23 / 23 AS {SCORE}",
        f"id % 7 < 7 * {SCORE} AS {LABEL}",
        f"IF({SCORE} = 0, NULL, nullif(id % 5, 4) / 3) AS {WEIGHT}",
    )
    rows_read = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(score):
        rows_read.add(1)
        return score

    grouped_ws = Workspace(spark, tmp_path / "summed")
    pupil_ws = Workspace(spark, tmp_path / "single")
    actual = evaluate_predictions(
        predictions_df.withColumn(SCORE, count_reads(SCORE)), grouped_ws
    )
    assert rows_read.value == 300
    assert_same_rows(
        actual,
        evaluate_scores(predictions_df, pupil_ws, _build_decile_and_class_sections),
    )
    for curve in ("roc_curve", "precision_recall_curve"):
        assert_same_rows(
            *(spark.read.parquet(ws.path(curve)) for ws in (grouped_ws, pupil_ws))
        )
