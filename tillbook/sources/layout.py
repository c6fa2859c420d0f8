"""Clustered file layouts for data skipping.

Parquet stores min/max statistics for each column per file and per page, and Spark skips those
that cannot match a filter. Colocating related rows therefore reduces the data a lookup scans.

Fact rows are grouped into four-week periods, and each period is sorted by store, product and date.
A date lookup scans one period, and a store or store-product lookup scans a small range of each period.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, spark_partition_id, unix_date

from tillbook.model import PRODUCTS, SALES, STORE_PRODUCT_KEY, SNAPSHOTS, Table
from tillbook.operators.skew import deduplicate_hot_keys
from tillbook.session import task_count
from tillbook.sources.stored_table import Progress, StoredTable

# Approximate maximum file size. Files with narrow rows stay smaller, since each task sorts its file in memory.
FILE_BYTES = 128 * 2**20
# Spark estimates exabytes for a source of unknown size. In that case only the row count determines the file count.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**56

_PERIOD_DAYS = 28


@dataclass(frozen=True)
class Layout:
    """Clustering spec: range-partition by the period of `day`, then by `lookup`; sort each file by `inner` first."""

    lookup: tuple[str, ...] = ()
    day: str | None = None
    inner: tuple[str, ...] = ()


LAYOUTS = {
    SALES: Layout(lookup=STORE_PRODUCT_KEY, day="sale_dt", inner=("promo_id",)),
    SNAPSHOTS: Layout(lookup=STORE_PRODUCT_KEY, day="snapshot_dt"),
    PRODUCTS: Layout(lookup=("category", "brand")),
}


def replace_clustered(
    stored: StoredTable,
    table: Table,
    rows: DataFrame,
    n_bytes: int,
    day_folders: bool = False,
    distinct: bool = False,
) -> None:
    """Overwrite the table with clustered `rows`. `n_bytes`, their estimated Parquet size, only affects the file count.

    `day_folders` partitions a fact table by date, for this write and later appends. `distinct` drops
    exact duplicates without an extra shuffle.
    """
    partition_by = get_partition_column(table, day_folders)
    stored.replace(
        cluster_rows(rows, table, n_bytes, partition_by, distinct), partition_by
    )


def get_partition_column(table: Table, day_folders: bool) -> str | None:
    return LAYOUTS.get(table, Layout()).day if day_folders else None


def append_clustered(
    stored: StoredTable,
    table: Table,
    rows: DataFrame,
    n_bytes: int,
    progress: Progress | None = None,
) -> None:
    """Append `rows` using the stored table's existing partitioning and clustering."""
    stored.append(
        cluster_rows(rows, table, n_bytes, stored.version().partition_by), progress
    )


def cluster_rows(
    rows: DataFrame,
    table: Table,
    n_bytes: int,
    partition_by: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Range-partition `rows` into one partition per output file, each sorted according to the table's layout."""
    layout = LAYOUTS.get(table, Layout())
    cluster_cols = [*layout.lookup, table.key]
    if layout.day:
        rows = rows.withColumn("_period", _period(layout.day, partition_by))
        cluster_cols = ["_period", *layout.lookup, layout.day, table.key]
    n_files = estimate_file_count(rows, n_bytes)
    if distinct:
        df = (
            deduplicate_hot_keys(rows, table.key)
            .repartitionByRange(n_files, *cluster_cols)
            .distinct()
        )
    else:
        # Salt with the source partition ID so that heavily duplicated rows can span several files.
        df = rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
            n_files, *cluster_cols, "_origin"
        )
    partition_cols = [partition_by] if partition_by else []
    return df.sortWithinPartitions(*partition_cols, *layout.inner, *cluster_cols).drop(
        "_period", "_origin"
    )


def is_clustered_by(table: Table, columns: Sequence[str]) -> bool:
    """Return whether the table is clustered by exactly these `columns`, including a date column."""
    layout = LAYOUTS.get(table, Layout())
    return {*layout.lookup, layout.day} == set(columns)


def cluster_rows_with_first_flag(
    rows: DataFrame, table: Table, n_bytes: int, partition_by: str | None = None
) -> DataFrame:
    """Deduplicate and cluster like `cluster_rows`, flagging the lowest ID per date and lookup key as `is_first`.

    All rows with the same date and lookup key go to one task, so the input must not have hot keys.
    """
    layout = LAYOUTS[table]
    group_cols = ["_period", *layout.lookup, layout.day]
    rows = rows.withColumn("_period", _period(layout.day, partition_by))
    df = rows.repartitionByRange(
        estimate_file_count(rows, n_bytes), *group_cols
    ).distinct()
    flagged_df = df.withColumn(
        "is_first",
        col(table.key) == F.min(table.key).over(Window.partitionBy(*group_cols)),
    )
    partition_cols = [partition_by] if partition_by else []
    return flagged_df.sortWithinPartitions(
        *partition_cols, *layout.inner, *group_cols
    ).drop("_period")


def _period(day: str, partition_by: str | None) -> Column:
    return floor(unix_date(day) / (1 if partition_by else _PERIOD_DAYS))


def estimate_file_count(rows: DataFrame, n_bytes: int) -> int:
    """Return the number of output files for `rows`, given Spark's size estimate `n_bytes`.

    Also counts the rows, since a fact row takes a few bytes in Parquet but hundreds in memory during the sort.
    """
    n_files_by_size = (
        n_bytes // FILE_BYTES + 1 if n_bytes < _UNKNOWN_SIZE_THRESHOLD_BYTES else 1
    )
    return max(n_files_by_size, task_count(rows.sparkSession, rows.count()))


def replace_by_date(
    stored: StoredTable,
    rows: DataFrame,
    date_col: str,
    key_cols: Sequence[str],
    progress: Progress | None = None,
) -> None:
    """Overwrite the table with `rows`, partitioned by `date_col` and split into even, sorted ranges of `key_cols`."""
    cluster_cols = _move_to_front(date_col, key_cols)
    stored.replace(
        rows.repartitionByRange(*cluster_cols).sortWithinPartitions(*cluster_cols),
        date_col,
        progress,
    )


def merge_by_date(
    stored: StoredTable,
    changes: DataFrame,
    key_cols: Sequence[str],
    aggregates: Sequence[Column],
    progress: Progress | None = None,
) -> None:
    """Merge `changes` into the table using `aggregates` per key, rewriting only the affected date partitions.

    Each side has one row per key, so the merge can reuse the shuffle that clusters the files.
    """
    date_col = stored.version().partition_by
    cluster_cols = _move_to_front(date_col, key_cols)
    union_df = filter_to_changed_dates(stored.read(), changes, date_col).unionByName(
        changes, allowMissingColumns=True
    )
    merged_df = (
        union_df.repartitionByRange(*cluster_cols)
        .groupBy(*cluster_cols)
        .agg(*aggregates)
    )
    stored.replace_partitions(merged_df.sortWithinPartitions(*cluster_cols), progress)


def _move_to_front(first: str, columns: Sequence[str]) -> list[str]:
    return [first, *(column for column in columns if column != first)]


def filter_to_changed_dates(
    stored_df: DataFrame, changes: DataFrame, date_col: str
) -> DataFrame:
    """Return the stored rows whose `date_col` value occurs in `changes`, pruning other partitions and files."""
    # There are few enough distinct dates to collect, and only literal predicates are pushed down to the scan.
    epoch_days = {
        day for (day,) in changes.select(unix_date(date_col)).distinct().collect()
    }
    date_filter = col(date_col).isin(
        [expr(f"date_from_unix_date({day})") for day in sorted(epoch_days - {None})]
    )
    return stored_df.where(
        date_filter | col(date_col).isNull() if None in epoch_days else date_filter
    )
