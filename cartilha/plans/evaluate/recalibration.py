"""Calibrate the source scores so they can be interpreted as risk probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.domain import LABEL, MUNICIPALITY, SCORE
from cartilha.models.isotonic import apply_isotonic, fit_isotonic
from cartilha.plans.evaluate.metrics import read_source_scores
from cartilha.registry import job
from cartilha.sources.workspace import Workspace

MAPPING_ARTIFACT = "calibration_mapping"
CALIBRATED = "prob_calibrada"


@job
def isotonic_score_calibration(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate scores against the labels by isotonic regression and save the mapping for reuse."""
    scores = read_source_scores(spark, source).select(
        "id_escore", MUNICIPALITY, LABEL, SCORE
    )
    mapping = fit_isotonic(scores, LABEL, SCORE)
    saved_mapping = Workspace(spark, output_dir).write_table(MAPPING_ARTIFACT, mapping)
    return apply_isotonic(scores, saved_mapping, SCORE, CALIBRATED).withColumn(
        "risco", 1 - col(CALIBRATED)
    )
