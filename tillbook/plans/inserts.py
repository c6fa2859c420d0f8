"""Insert batches of lines into a stored table, each batch atomically.

The result is equivalent to inserting the batches sequentially in `batch_id` order, but they are
validated together and appended in one write. Appended rows keep their `batch_id` and `line_id`, so
later runs can detect batches that are already loaded. This makes replays and restarts idempotent.

An insert is small relative to its target table, so it scans as little as possible: only earlier inserts
to detect replayed batches, only the affected dates to detect conflicts, and, after the first insert,
only the most recent keys to determine the next key.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.model import DATE, FULL, Profile, Table, Tables, UniqueConstraint
from tillbook.operators.conflicts import find_losing_batches
from tillbook.operators.joins import estimated_bytes, lookup, union_by_name
from tillbook.operators.numbering import with_row_number
from tillbook.quality.screening import validate_incoming_lines
from tillbook.session import run_concurrently
from tillbook.sources.layout import append_clustered, filter_to_changed_dates
from tillbook.sources.scratch import materialize
from tillbook.sources.stored_table import StoredTable
from tillbook.sources.warehouse import Warehouse

# Progress entry for the maximum key seen by the last insert. Appends cannot lower this high-water mark.
_KEY_FLOOR = "key_floor"


@dataclass(frozen=True)
class InsertOutcome:
    """The appended and rejected lines of an insert, including batches appended by an earlier run."""

    table: Table
    # The stored rows: `line_id`, `batch_id` and the table's columns.
    appended: DataFrame
    # The raw input lines, with their batch's `status` and a `reason` for each invalid line.
    rejected: DataFrame

    def batches(self) -> DataFrame:
        """Return each batch's `n_lines`, `status` ('appended', 'invalid' or 'conflict') and lowest assigned key."""
        lines = union_by_name(
            [
                self.appended.select(
                    "batch_id", self.table.key, lit("appended").alias("status")
                ),
                self.rejected.select("batch_id", "status"),
            ]
        )
        first_key = F.min(self.table.key).alias(f"first_{self.table.key}")
        summary_df = lines.groupBy("batch_id", "status").agg(
            count("*").alias("n_lines"), first_key
        )
        return summary_df.select(
            "batch_id", "n_lines", "status", f"first_{self.table.key}"
        )


def append_batches(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    profile: Profile = FULL,
    parents: Tables | None = None,
) -> InsertOutcome:
    """Cast, validate, assign keys to and append `lines` (`line_id`, `batch_id` and the table's raw attributes).

    A batch is 'invalid' if any line fails validation. It is in 'conflict' if a unique key repeats within it, or
    exists in the table or an earlier appended batch. Such batches are quarantined in `<table>_inserts`.
    The remaining lines get the next consecutive keys, ordered by `batch_id` and `line_id`. Foreign keys are
    checked against `parents`, which defaults to all stored tables.
    """
    stored, parents = warehouse.table(table.name), parents or warehouse.tables()

    def validate_pending() -> DataFrame:
        # Materialize the lines once so that the rows appended are exactly the rows validated.
        return materialize(
            validate_incoming_lines(
                _get_pending_lines(lines, stored), table, parents, profile
            )
        )

    validated_df, first_key = run_concurrently(
        warehouse.spark, [validate_pending, partial(next_key, stored, table)]
    )
    rejected_batches_df = materialize(
        _find_rejected_batches(validated_df, stored.read(), profile.unique(table))
    )
    rejected_df = lookup(validated_df, rejected_batches_df, "batch_id").select(
        "line_id", "batch_id", "sent.*", "status", "reason"
    )
    accepted_df = lookup(validated_df, rejected_batches_df, "batch_id", "anti").drop(
        "sent", "reason"
    )

    def append_accepted() -> None:
        keyed_df = with_row_number(
            accepted_df, ["batch_id", "line_id"], table.key, first_key
        )
        output_df = keyed_df.select(*table.columns, "batch_id", "line_id")
        append_clustered(
            stored,
            table,
            output_df,
            estimated_bytes(output_df),
            {_KEY_FLOOR: first_key - 1},
        )

    quarantine_rejected = partial(
        quarantine_lines, warehouse.quarantine(f"{table.name}_inserts"), rejected_df
    )
    run_concurrently(warehouse.spark, [append_accepted, quarantine_rejected])
    appended_df = _get_stored_batch_rows(stored, lines).select(
        "line_id", "batch_id", *table.columns
    )
    return InsertOutcome(table, appended_df, rejected_df)


def exclude_batch_rows(stored: StoredTable, lines: DataFrame) -> DataFrame:
    """Return the stored rows that do not belong to any batch in `lines`."""
    stored_df = stored.read()
    if "batch_id" not in stored_df.columns:
        return stored_df
    return lookup(
        stored_df, materialize(lines.select("batch_id").distinct()), "batch_id", "anti"
    )


def next_key(stored: StoredTable, table: Table) -> int:
    """Return the maximum stored key plus one, or 1 for an empty table."""
    version = stored.version()
    stored_df = stored.read(version)
    if _KEY_FLOOR in version.progress:
        stored_df = stored_df.where(col(table.key) >= version.progress[_KEY_FLOOR])
    max_key = stored_df.agg(F.max(table.key)).first()[0]
    return 1 if max_key is None else max_key + 1


def quarantine_lines(quarantine: StoredTable, lines: DataFrame) -> None:
    """Append `lines` to the quarantine table, skipping any quarantined by an earlier run."""
    if quarantine.exists():
        lines = lines.join(quarantine.read(), ["line_id", "batch_id"], "anti")
    quarantine.append(lines)


def _get_stored_batch_rows(stored: StoredTable, lines: DataFrame) -> DataFrame:
    """Return the stored rows that belong to a batch in `lines`."""
    return lookup(
        stored.rows_with("batch_id"),
        lines.select("batch_id").distinct(),
        "batch_id",
        "semi",
    )


def _get_pending_lines(lines: DataFrame, stored: StoredTable) -> DataFrame:
    """Return the lines whose batch is not in the table yet."""
    if "batch_id" not in stored.read().columns:
        return lines
    loaded_batches_df = materialize(
        _get_stored_batch_rows(stored, lines).select("batch_id").distinct()
    )
    return lookup(lines, loaded_batches_df, "batch_id", "anti")


def _find_rejected_batches(
    validated_df: DataFrame,
    stored_df: DataFrame,
    unique_constraint: UniqueConstraint | None,
) -> DataFrame:
    invalid_batches_df = (
        validated_df.where("reason IS NOT NULL").select("batch_id").distinct()
    )
    rejected_dfs = [invalid_batches_df.withColumn("status", lit("invalid"))]
    if unique_constraint:
        valid_df = lookup(validated_df, invalid_batches_df, "batch_id", "anti")
        rejected_dfs.append(
            _find_conflicting_batches(
                valid_df, stored_df, unique_constraint
            ).withColumn("status", lit("conflict"))
        )
    return union_by_name(rejected_dfs)


def _find_conflicting_batches(
    valid_df: DataFrame, stored_df: DataFrame, unique_constraint: UniqueConstraint
) -> DataFrame:
    key_columns = list(unique_constraint.columns)
    batch_keys_df = materialize(valid_df.groupBy("batch_id", *key_columns).count())
    for column in key_columns:
        if batch_keys_df.schema[column].dataType == DATE:
            stored_df = filter_to_changed_dates(stored_df, batch_keys_df, column)
    # Semi-join the table against the incoming keys, rather than the reverse, so a small insert does
    # not shuffle a large table.
    existing_keys_df = lookup(
        stored_df.select(key_columns),
        batch_keys_df.select(key_columns).distinct(),
        key_columns,
        "semi",
    ).distinct()
    conflicts_df = union_by_name(
        [
            batch_keys_df.where("count > 1"),
            lookup(batch_keys_df, existing_keys_df, key_columns, "semi"),
        ]
    )
    rejected_batches_df = materialize(conflicts_df.select("batch_id").distinct())
    candidate_keys_df = lookup(
        batch_keys_df, rejected_batches_df, "batch_id", "anti"
    ).drop("count")
    return union_by_name(
        [rejected_batches_df, find_losing_batches(candidate_keys_df, key_columns)]
    )
