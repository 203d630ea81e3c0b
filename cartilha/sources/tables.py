"""Table readers that validate against declared schemas, so jobs fail fast on schema drift."""

from collections.abc import Collection
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartilha.session import run_concurrently
from cartilha.sources.schemas import INPUT_SCHEMAS

CATALOG_PREFIX = "catalog:"
FILES_PER_BATCH_SETTING = "spark.cartilha.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(
    table: str, actual: StructType, expected: StructType, ignore: Collection[str] = ()
) -> None:
    """Raise on missing columns or type mismatches. Extra columns are allowed."""
    types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {types.get(field.name, 'missing')}"
        for field in expected
        if field.name not in ignore
        and types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files after validating them against ``schema``.

    Setting the reader schema alone is not enough: Spark would fill a missing column with nulls.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        # An empty table may have no data files to validate.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        if df.schema == schema:
            return df
        validate_schema(path, df.schema, schema, ignore=_partition_columns(df))
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _partition_columns(df: DataFrame) -> list[str]:
    """Return partition columns, which exist only in directory names and have no stored type."""
    first_file = next(iter(df.inputFiles()), "")
    return [name for name in df.columns if f"/{name}=" in first_file]


class Sources:
    """Reader for input tables at ``<location>/<name>.parquet`` or in ``catalog:<database>``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name, INPUT_SCHEMAS[name])
        return self._opened[name]

    def several(self, *names: str) -> list[DataFrame]:
        """Load tables concurrently, since each needs a Spark job to list and validate its files."""
        return run_concurrently(
            self.spark, (partial(self.__getitem__, name) for name in names)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        files_per_batch = self.spark.conf.get(
            FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
        )
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        schema = self[name].schema
        if table := self._catalog_table(name):
            return reader.table(table).select(*schema.names)
        # A file stream rejects the path of a single file, but accepts a glob that matches it.
        return reader.schema(schema).parquet(f"{self.location}/{{{name}.parquet}}")

    def _catalog_table(self, name: str) -> str | None:
        if self.location.startswith(CATALOG_PREFIX):
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        return None

    def _open(self, name: str, schema: StructType) -> DataFrame:
        if table := self._catalog_table(name):
            df = self.spark.table(table)
            validate_schema(table, df.schema, schema)
            return df.select(*schema.names)
        return read_parquet(self.spark, f"{self.location}/{name}.parquet", schema)
