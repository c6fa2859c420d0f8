"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under the scratch root."""
    return get_scratch_root(spark) / f"tillbook-{purpose}-{uuid4().hex}"


def create_temp_folder(
    spark: SparkSession, purpose: str
) -> tuple[Location, Callable[[], None]]:
    """Create an empty directory that is deleted on application exit. Return it with a function for early cleanup."""
    temp_dir = new_scratch_location(spark, purpose)
    cleanup = temp_dir.make_temporary_folder()
    if scope := _scope.get():
        scope.callback(cleanup)
    return temp_dir, cleanup


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    spark = rows.sparkSession
    temp_dir, cleanup = create_temp_folder(spark, "scratch")
    with releasing_shuffles(spark):
        rows.write.mode("append").parquet(temp_dir.path)
    return spark.read.schema(rows.schema).parquet(temp_dir.path), cleanup


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch files and read them back. The files are deleted on application exit.

    This truncates the lineage, keeps nondeterministic values stable on retry, and gives Spark accurate size statistics.
    """
    return _write_scratch(rows)[0]


def condense(rows: DataFrame) -> DataFrame:
    """Rebalance and materialize `rows`, avoiding small files when the output is much smaller than the input.

    The rows are shuffled into one partition per core. AQE then coalesces small partitions and splits large ones,
    so the number of files and write tasks scales with the data size.
    """
    return materialize(
        rows.hint("rebalance", rows.sparkSession.sparkContext.defaultParallelism)
    )


def make_iterative_materializer() -> Materializer:
    """Return a materializer for loop state. Each call writes its rows, then deletes the previous call's files."""
    cleanup_stack = ExitStack()

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        materialized_df, cleanup = _write_scratch(rows)
        cleanup_stack.close()
        cleanup_stack.callback(cleanup)
        return materialized_df

    return materialize_iteration


@contextmanager
def short_lived_scratch(store: Materializer = materialize) -> Iterator[Materializer]:
    """On exit, delete the scratch files that this thread materialized inside the block.

    Yields a wrapper around `store` for results that must outlive the block.
    """
    outer_context = copy_context()
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield lambda rows: outer_context.run(store, rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the setting is already configured.

    Otherwise, shuffle files that are never read again fill the executors' disks until the next garbage collection.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_CONF)
        yield
