"""Streaming sink tables that commit each micro-batch exactly once.

A micro-batch appends only its own changes as a new part, so its cost does not grow with the table.
Parts are merged on read. Tiered compaction limits their number: every sixteenth part in a tier is
merged with the previous fifteen into one part of the next tier. After a million micro-batches a table
has at most 75 parts, and no row has been written more than five times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from tillbook.operators.joins import lookup
from tillbook.operators.totals import sums
from tillbook.sources.layout import filter_to_changed_dates
from tillbook.sources.scratch import materialize
from tillbook.sources.stored_table import StoredTable, Version

# Flag column for tables that use `upsert_combiner`: true for an upsert, false for a tombstone.
PRESENT = "_present"

_BATCH = "_batch"

# Merges rows from multiple micro-batches into the current rows.
Combine = Callable[[DataFrame], DataFrame]


def sum_combiner(measures: Sequence[str]) -> Combine:
    """Return a combiner that sums `measures` across micro-batches, grouped by all other data columns."""

    def combine(df: DataFrame) -> DataFrame:
        key_columns = [
            column for column in df.columns if column not in (*measures, _BATCH)
        ]
        return df.groupBy(key_columns).agg(
            *sums(*measures), F.max(_BATCH).alias(_BATCH)
        )

    return combine


def upsert_combiner(key_columns: Sequence[str]) -> Combine:
    """Return a combiner that keeps the latest upsert or tombstone for each key."""

    def combine(df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(column, _BATCH).alias(column)
            for column in df.columns
            if column not in key_columns
        ]
        return df.groupBy(*key_columns).agg(*latest_values)

    return combine


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the combiner that merges its parts. Without a combiner, it is append-only.

    Tables used for lookups by later micro-batches set `order`, a file sort key that starts with a date column.
    """

    stored: StoredTable
    combine: Combine | None = None
    order: Sequence[str] = ()
    fold_size: int = 16

    def staged(self, df: DataFrame) -> DataFrame:
        """Sort each partition by `order`, then materialize. Once read back, partitions are too large to sort."""
        return materialize(df.sortWithinPartitions(*self.order))

    def write(self, changes: DataFrame, batch_id: int, staged: bool = False) -> None:
        """Write one micro-batch, skipping it if it is a replay of the last committed one.

        Set `staged` if `changes` was selected from staged rows, to reuse their sort order.
        """
        version = self.stored.version()
        if version.progress and version.progress["batch_id"] > batch_id:
            raise RuntimeError(
                f"{self.stored.location.path} is ahead of its stream. Was the checkpoint lost?"
            )
        if version.progress.get("batch_id") == batch_id:
            return
        part = changes.withColumn(_BATCH, lit(batch_id).cast("bigint"))
        if parts_to_compact := self._parts_to_fold(version):
            part = self._combined(
                self.stored.read(
                    replace(version, folders=parts_to_compact)
                ).unionByName(part)
            )
        # Retain tombstones while an older part may still contain the rows they delete.
        if len(parts_to_compact) == len(version.folders):
            part = _drop_tombstones(part)
        if self.order and parts_to_compact:
            part = part.orderBy(*self.order)
        elif self.order and not staged:
            part = part.sortWithinPartitions(*self.order)
        self.stored.append(part, {"batch_id": batch_id}, in_place_of=parts_to_compact)

    def matching(self, changes: DataFrame, join_key: Sequence[str]) -> DataFrame:
        """Return unmerged stored rows that match `changes` on `join_key`, scanning only the dates in `changes`."""
        if not self.stored.exists():
            return changes.limit(0)
        candidates = filter_to_changed_dates(self.stored.read(), changes, self.order[0])
        # Wrap the key in a struct to make the join null-safe.
        keys = changes.select(struct(*join_key).alias("_key")).distinct()
        return lookup(
            candidates.withColumn("_key", struct(*join_key)), keys, "_key", "semi"
        ).select(changes.columns)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        version = self.stored.version()
        df = self.stored.read(version)
        return _drop_tombstones(
            self._combined(df) if len(version.folders) > 1 else df
        ).drop(_BATCH, PRESENT)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).select(df.columns) if self.combine else df

    def _parts_to_fold(self, version: Version) -> Sequence[str]:
        n_writes, n_parts = version.number + 1, 0
        while n_writes % self.fold_size == 0:
            n_writes //= self.fold_size
            n_parts += self.fold_size - 1
        return version.folders[-n_parts:] if n_parts else []


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(PRESENT) if PRESENT in df.columns else df
