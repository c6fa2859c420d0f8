"""Start streaming jobs, resume them from checkpoints and process their backlog."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.scratch import short_lived_scratch
from tillbook.sources.stored_table import empty_dataframe

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1024",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config on startup, so serialize starts across threads.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of changes with callbacks to write each micro-batch and read the stored result."""

    changes: DataFrame
    checkpoint: str
    write: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    stateful: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval `every` (e.g. '1 minute'), or `availableNow` if unset."""
        writer = self.changes.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _start_lock, _use_default_state_settings(self.changes.sparkSession):
            return writer.foreachBatch(self._take_in).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start().awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            # No input files yet. Create the tables with an empty micro-batch whose ID precedes the first real one.
            self.write(
                empty_dataframe(self.changes.sparkSession, self.changes.schema), -1
            )
            return self.read()

    def _take_in(self, changes: DataFrame, batch_id: int) -> None:
        try:
            if self.stateful:
                # State is updated only when a micro-batch is computed, so force full evaluation even on a
                # replay that `write` skips. Persist the result to avoid recomputing it for each action.
                changes.persist().count()
            with short_lived_scratch():
                self.write(changes, batch_id)
        finally:
            changes.unpersist()


@contextmanager
def _use_default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to unset session config keys while a query starts."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens a state store, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
