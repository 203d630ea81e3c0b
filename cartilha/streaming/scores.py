"""Streaming jobs for pupil scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from cartilha.domain import LABEL, MUNICIPALITY, SCORE, WEIGHT
from cartilha.functions.numbers import to_flag
from cartilha.functions.periods import to_utc_date
from cartilha.operators.metrics import CUTOFF
from cartilha.operators.quantiles import median
from cartilha.operators.risk import compute_risk_from_sums, risk_sums
from cartilha.plans.act.risk import (
    OBSERVED_RATE,
    OUTPUT_COLUMN_NAMES,
    RISK,
    has_minimum_pupils,
)
from cartilha.registry import job
from cartilha.session import checkpoint
from cartilha.sources.mergeable import MergeableTable
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace
from cartilha.streaming.sinks import (
    process_available_batches,
    read_batches,
    upsert_stream,
    write_batch,
)


@job
def stream_municipal_risk(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each municipality's risk from incoming pupil scores.

    Missing weights are imputed with the median of all weights so far, which can change with each
    new score. The job therefore stores per-municipality sums that are independent of the median,
    plus per-batch weight counts. The stream itself is stateless: each batch adds its sums to the
    stored rows, which record the last batch ID applied so that replays are idempotent.
    """
    workspace = Workspace(spark, output_dir)
    stream_df = Sources(spark, source).stream("scored_pupils")

    def aggregate_batch(scores: DataFrame, batch_id: int) -> DataFrame:
        sums = scores.groupBy(MUNICIPALITY).agg(*risk_sums(LABEL, SCORE, WEIGHT))
        return sums.withColumn("last_batch", lit(batch_id).cast("bigint"))

    def count_weights(scores: DataFrame) -> DataFrame:
        return scores.groupBy(WEIGHT).count()

    schema = aggregate_batch(stream_df, 0).schema
    table = MergeableTable(spark, workspace.path("risk_sums"), schema, [MUNICIPALITY])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(workspace, "weight_counts", batch_id, count_weights(batch_df))
        batch_sums = checkpoint(aggregate_batch(batch_df, batch_id))
        stored_sums = table.read(table.buckets_of(batch_sums))
        applied_df = stored_sums.filter(col("last_batch") >= batch_id)
        partials = batch_sums.join(applied_df, MUNICIPALITY, "left_anti").unionByName(
            stored_sums
        )
        totals = (F.sum(name).alias(name) for name in schema.names[1:-1])
        last_batch_id = F.max("last_batch").alias("last_batch")
        table.upsert(partials.groupBy(MUNICIPALITY).agg(*totals, last_batch_id))

    process_available_batches(
        stream_df.select(MUNICIPALITY, LABEL, SCORE, WEIGHT),
        workspace,
        "risk_sums",
        merge_batch,
    )
    weight_counts = read_batches(
        workspace, "weight_counts", count_weights(stream_df).schema
    )
    risk_df = compute_risk_from_sums(
        table.read(), MUNICIPALITY, median(weight_counts, WEIGHT, col("count"))
    )
    return risk_df.withColumnsRenamed(OUTPUT_COLUMN_NAMES).select(
        MUNICIPALITY,
        "alunos",
        has_minimum_pupils().alias("supported"),
        OBSERVED_RATE,
        RISK,
    )


@job
def stream_daily_score_monitor(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the volume, calibration and accuracy of incoming scores by UTC date received."""
    score = col(SCORE)
    outcome = to_flag(col(LABEL))
    metrics_df = (
        Sources(spark, source)
        .stream("scored_pupils")
        .groupBy(to_utc_date(col("recebido_em")).alias("received_day"))
        .agg(
            count("*").alias("row_count"),
            avg(score).alias("mean_prob"),
            avg(outcome).alias("observed_rate"),
            avg(to_flag(score < CUTOFF)).alias("flagged_share"),
            avg(to_flag((score >= CUTOFF) == col(LABEL))).alias("accuracy"),
            avg((score - outcome) * (score - outcome)).alias("brier"),
        )
    )
    return upsert_stream(
        metrics_df, Workspace(spark, output_dir), "daily_scores", ["received_day"]
    )
