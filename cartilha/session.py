"""Common Spark utilities: session setup, shared storage, checkpoints and concurrent actions."""

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job overflows the default codegen cache, evicting classes the next job would reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix socket paths are limited to about 100 bytes, and Spark's file name uses over 40.
_MAX_SOCKET_DIR_BYTES = 56
_MAX_ROWS_PER_PARTITION = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("cartilha")
    if master:
        builder = builder.master(master).config(map=get_socket_settings(master))
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_socket_settings(master: str) -> dict[str, str]:
    """Return settings that enable Unix domain sockets for Python workers.

    This saves tens of milliseconds per job. It applies only in local mode, where the workers'
    socket directory can be checked against the path length limit.
    """
    socket_dir = tempfile.gettempdir()
    supports_sockets = (
        os.name == "posix" and len(os.fsencode(socket_dir)) <= _MAX_SOCKET_DIR_BYTES
    )
    if master.partition("[")[0] != "local" or not supports_sockets:
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    It must be configured on a cluster. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cartilha-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/cartilha/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric_expr: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with an aggregate metric observed in the same pass."""
    name = uuid.uuid4().hex
    observed_df = df.observe(name, metric_expr)
    checkpointed_df = checkpoint(observed_df)
    # An Observation would wait for a listener event, which a busy application may drop.
    return checkpointed_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        name
    ).get(0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_partition_count(row_count: int) -> int:
    """Return the minimum number of partitions needed to sort each one in memory."""
    return math.ceil(row_count / _MAX_ROWS_PER_PARTITION)


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to sort each partition in memory."""
    return max(get_shuffle_partitions(spark), min_partition_count(row_count))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], width: int = 8
) -> list[T]:
    """Run independent Spark actions on up to ``width`` threads and return results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    If one fails, the rest are cancelled.
    """
    # Initialise the checkpoint directory up front to avoid a race between threads.
    get_shared_dir(spark)
    sc = spark.sparkContext
    tag = f"cartilha-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], T]) -> T:
        sc.addJobTag(tag)
        return action()

    pool = ThreadPoolExecutor(width)
    futures = [
        pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
        for action in actions
    ]
    try:
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
        # An action that is between Spark jobs misses the cancellation, so retry until all stop.
        while running := [future for future in futures if not future.done()]:
            sc.cancelJobsWithTag(tag)
            wait(running, timeout=0.1)
