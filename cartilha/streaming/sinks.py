"""Idempotent streaming sinks that neither lose nor duplicate rows when a batch is replayed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartilha.sources import files
from cartilha.sources.mergeable import MergeableTable
from cartilha.sources.workspace import Workspace


def process_available_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` on each available micro-batch of new or updated rows, then stop."""
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", workspace.path(f"stream_progress/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(handler)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregated_df: DataFrame, workspace: Workspace, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a table and return the table.

    Batches contain full totals for the updated keys rather than deltas, so replays are idempotent.
    """
    table = MergeableTable(
        workspace.spark, workspace.path(name), aggregated_df.schema, keys
    )
    process_available_batches(
        aggregated_df, workspace, name, lambda df, _: table.upsert(df)
    )
    return table.read()


def append_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Append each transformed micro-batch to a Parquet table and return the full table.

    Each batch is written to its own partition, which a replay overwrites. The transform runs per
    batch because joins can only detect and split skewed keys on a static DataFrame.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            workspace, name, batch_id, transform(batch_df).select(*schema.names)
        )

    process_available_batches(stream_df, workspace, name, append_batch)
    return read_batches(workspace, name, schema)


def write_batch(workspace: Workspace, name: str, batch_id: int, df: DataFrame) -> None:
    workspace.write_table(f"{name}/batch={batch_id}", df)


def read_batches(workspace: Workspace, name: str, schema: StructType) -> DataFrame:
    spark = workspace.spark
    path = workspace.path(name)
    existing_paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*existing_paths).select(*schema.names)
