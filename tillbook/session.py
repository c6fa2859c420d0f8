"""Helpers for creating and tuning a Spark session and running independent actions concurrently."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only. Results do not depend on these settings, so any other session works too.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A sales row takes about five bytes in Parquet, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A build compiles hundreds of small classes. Share the codegen cache across reports and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Use a shuffled hash join when every lookup partition is below this size, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Views and ad hoc SQL cannot salt their joins, so always apply AQE skew join optimization.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# In local mode, batch jobs run faster with the parallel GC and more memory for generated code.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:InitialRAMPercentage=25 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Roughly a few million sales rows, which one task can sort or aggregate in memory.
_PARQUET_BYTES_PER_TASK = 32 * 2**20
# Above this limit, tracking shuffle blocks costs more than spilling does.
MAX_SHUFFLE_PARTITIONS = 200_000
# A task can group and sort this many fact rows in a few hundred MB. Below the minimum, task overhead dominates.
ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 50_000

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
# Roughly three million fact rows in Parquet, which a task can buffer for a shuffle in a few hundred MB.
SPLIT_BYTES = 16 * 2**20

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Omit `master` when spark-submit supplies it."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core. Uses all cores by default."""
    cores = cores or os.cpu_count()
    local_settings = {
        _SHUFFLE_PARTITIONS_CONF: str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.buffer.pageSize": "4m",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    return int(
        spark.conf.get(_AQE_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for `n_rows` that fits each partition in memory and uses the available cores."""
    min_tasks = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK)
    return min(max(n_rows // ROWS_PER_TASK + 1, min_tasks), MAX_SHUFFLE_PARTITIONS)


def scale_shuffle_partitions(spark: SparkSession, n_bytes: int) -> None:
    """Scale the batch shuffle partition count to `n_bytes` of Parquet, unless it is already configured.

    AQE coalesces partitions that turn out to be small.
    """
    if not (
        spark.conf.get(_AQE_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None)
    ):
        n_partitions = min(n_bytes // _PARQUET_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS)
        spark.conf.set(
            _AQE_INITIAL_PARTITIONS_CONF,
            max(n_partitions, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def _use_default_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set `setting` to `value`, unless it is already configured."""
    with ExitStack() as stack:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
            stack.callback(spark.conf.unset, setting)
        yield


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit input splits to `SPLIT_BYTES`, unless a split size is already configured.

    With more than 200 shuffle partitions, each map task buffers all of its rows to sort them. Spark's default
    splits can exceed twenty million fact rows, which either take gigabytes of memory or are written to disk twice.
    """
    return _use_default_conf(spark, _SPLIT_SIZE_CONF, str(SPLIT_BYTES))


def has_large_splits(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether `use_small_splits` can affect a scan of `n_bytes` of Parquet."""
    return n_bytes > SPLIT_BYTES and spark.conf.get(_SPLIT_SIZE_CONF, None) is None


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with Zstandard, unless a codec is already configured. Snappy compresses IDs poorly."""
    return _use_default_conf(spark, "spark.sql.parquet.compression.codec", "zstd")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently and return their results in input order.

    This keeps the cluster busy with one step while another plans or commits. If a step fails, its
    exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
