"""The output directory where jobs publish results and read upstream artifacts."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartilha.session import make_unique_path
from cartilha.sources import files
from cartilha.sources.tables import read_parquet

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 4


class SourceMismatchError(ValueError):
    """Raised when an existing release was built from a different input source."""


class Workspace:
    """Named artifacts under a root directory. Rewriting a name overwrites only that artifact.

    Artifacts that downstream jobs depend on are published as versioned releases instead. The
    root defaults to a new directory in shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else make_unique_path(spark, "run")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @contextmanager
    def release(self, name: str, source: str) -> Iterator["Workspace"]:
        """Yield a staging workspace and commit it as the current version of ``name`` on success.

        Readers see the previous version until the commit, which is skipped if the block raises.
        """
        version = uuid.uuid4().hex
        yield Workspace(self.spark, self.path(f"{name}/{version}"))
        self._releases(name).append({"version": version, "source": source})

    def released(self, name: str, source: str) -> "Workspace | None":
        """Return the current release of ``name``, or None. Raise if its source does not match."""
        entry = self._releases(name).latest()
        if entry and entry["source"] != source:
            raise SourceMismatchError(
                f"{self.path(name)} was made from {entry['source']}, not from {source};"
                " publish it anew or choose another output folder"
            )
        return entry and Workspace(self.spark, self.path(f"{name}/{entry['version']}"))

    def _releases(self, name: str) -> files.CommitLog:
        return files.CommitLog(self.spark, self.path(f"{name}/releases"))

    def has_table(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        with _overwrite_writer(df, partition_by) as writer:
            writer.option("partitionOverwriteMode", "static").parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schema)

    def write_csv(
        self, name: str, df: DataFrame, order: Sequence[Column | str] = ()
    ) -> None:
        """Write a CSV report, sorted by ``order`` across part files in filename order."""
        sorted_df = df.orderBy(*order) if order else df
        sorted_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(self.path(name))

    def read_csv(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a CSV report. Without a schema, all columns are read as strings."""
        reader = self.spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        return reader.csv(self.path(name), schema=schema)

    def write_json(self, name: str, content: Any) -> None:
        """Write a small nested document as a single line of JSON."""
        line = lit(json.dumps(content, ensure_ascii=False))
        self.spark.range(0, 1, 1, 1).select(line).write.mode("overwrite").text(
            self.path(name)
        )

    def read_json(self, name: str) -> Any:
        return json.loads(self.spark.read.text(self.path(name)).first().value)


def publish_to_catalog(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> int:
    """Create or replace a catalog table and return the row count of the written table."""
    with _overwrite_writer(df, partition_by) as writer:
        writer.format("parquet").saveAsTable(table)
    return df.sparkSession.table(table).count()


@contextmanager
def _overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield an overwrite-mode writer, enabling concurrent file writers for partitioned output.

    By default, each task first sorts its rows by the partition columns, using memory that grows
    with the row count. A writer limit already set on the session is left unchanged.
    """
    conf = df.sparkSession.conf
    should_set_limit = (
        bool(partition_by) and conf.get(_MAX_OPEN_FILES_SETTING, None) is None
    )
    if should_set_limit:
        conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield df.write.mode("overwrite").partitionBy(*partition_by)
    finally:
        if should_set_limit:
            conf.unset(_MAX_OPEN_FILES_SETTING)
