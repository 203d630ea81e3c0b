"""Export the feature table and related tables for analysts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.assemble.features import FeatureBuilder
from cartilha.plans.assemble.published import latest_targets
from cartilha.registry import job
from cartilha.session import run_concurrently, create_local_df
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace


@job
def export_analysis_tables(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Export five tables as plain Parquet under ``exports`` and return a manifest.

    The manifest's row and column counts come from reading the written files back.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, output_dir)
    tables = {
        "feature_table": FeatureBuilder(sources).table(),
        "indicator_history": sources["indicator_history"],
        "target_results": sources["target_results"],
        "municipalities": sources["municipalities"],
        "latest_targets": latest_targets(sources),
    }

    def export_table(name: str) -> tuple[str, int, int]:
        workspace.write_table(f"exports/{name}", tables[name])
        exported = spark.read.parquet(workspace.path(f"exports/{name}"))
        return name, exported.count(), len(exported.columns)

    manifest = run_concurrently(spark, (partial(export_table, name) for name in tables))
    return create_local_df(
        spark, manifest, "name string, row_count bigint, column_count int"
    )
