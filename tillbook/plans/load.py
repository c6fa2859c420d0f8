"""Load warehouse tables from extracts, with or without constraint validation."""

from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.model import (
    ALL_TABLES,
    DATE,
    FACT_TABLES,
    FULL,
    MASTER_TABLES,
    STORE_PRODUCT_KEY,
    Profile,
    Table,
    Tables,
    UniqueConstraint,
)
from tillbook.operators.grouping import transform_by_key, with_group_aggregates
from tillbook.operators.joins import estimated_bytes, union_by_name
from tillbook.operators.skew import find_hot_keys
from tillbook.plans.catalog import drop_views_and_functions
from tillbook.plans.rollup import ROLLUP
from tillbook.quality.screening import validate_rows
from tillbook.session import use_zstd_compression, run_concurrently, use_small_splits
from tillbook.sources.csv_files import csv_path, read_csv, write_csv
from tillbook.sources.layout import (
    LAYOUTS,
    append_clustered,
    cluster_rows_with_first_flag,
    get_partition_column,
    is_clustered_by,
    filter_to_changed_dates,
    replace_clustered,
)
from tillbook.sources.scratch import materialize, short_lived_scratch
from tillbook.sources.warehouse import Warehouse


def reload_tables(
    source: Tables, warehouse: Warehouse, profile: Profile = FULL
) -> None:
    """Replace the five stored tables with the source rows that meet all constraints.

    Everything derived from the old tables is dropped first. Parent tables load before child tables, so a
    row whose parent was rejected is rejected too. Rejected rows are quarantined in full under their table's
    name, with a `reason`. Rows that share an ID are expected to be exact duplicates and are deduplicated.
    """
    drop_views_and_functions(warehouse.spark)
    warehouse.table(ROLLUP).drop()
    for tables in (MASTER_TABLES, FACT_TABLES):
        parents = warehouse.tables()
        steps = [
            partial(_load_table, source, table, parents, warehouse, profile)
            for table in tables
        ]
        with use_small_splits(warehouse.spark), use_zstd_compression(warehouse.spark):
            run_concurrently(warehouse.spark, steps)


def append_extracts(
    source: Tables, warehouse: Warehouse, profile: Profile = FULL
) -> None:
    """Append sales and snapshots with their source IDs, enforcing the same constraints as a reload.

    Valid rows are appended atomically per table, and the rest are quarantined. A row whose ID already
    exists is skipped as a duplicate, so the job is idempotent. Only the dates of the new rows are scanned.
    """
    parents = warehouse.tables()
    steps = [
        partial(_append_table, source, table, parents, warehouse, profile)
        for table in FACT_TABLES
    ]
    with use_small_splits(warehouse.spark):
        run_concurrently(warehouse.spark, steps)


def rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Return `table_name`, `row_id` and `reason` for every row rejected since the last reload began."""

    def read_rejected(table: Table) -> DataFrame:
        rejected_df = warehouse.quarantine(table.name).read()
        return rejected_df.select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            "reason",
        )

    return union_by_name(map(read_rejected, ALL_TABLES))


@short_lived_scratch()
def _load_table(
    source: Tables,
    table: Table,
    parents: Tables,
    warehouse: Warehouse,
    profile: Profile,
) -> None:
    unique_constraint = profile.unique(table)
    if (
        unique_constraint
        and is_clustered_by(table, unique_constraint.columns)
        and find_hot_keys(source[table], unique_constraint.columns) is None
    ):
        _load_in_one_shuffle(source[table], table, parents, warehouse, profile)
        return
    valid_df, rejected_df = _split_valid_and_rejected(
        source[table], table, parents, profile
    )
    stored = warehouse.table(table.name)
    n_bytes = estimated_bytes(source[table])
    needs_deduplication = unique_constraint is None
    writes = [
        partial(
            replace_clustered,
            stored,
            table,
            valid_df,
            n_bytes,
            warehouse.day_folders,
            distinct=needs_deduplication,
        ),
        lambda: warehouse.quarantine(table.name).replace(
            _deduplicate_rejected(rejected_df, table)
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def _load_in_one_shuffle(
    df: DataFrame, table: Table, parents: Tables, warehouse: Warehouse, profile: Profile
) -> None:
    """Cluster and deduplicate a table in one shuffle, since clustering co-locates rows that share a unique key."""
    validated_df = validate_rows(df, table, parents, profile)
    valid_df = validated_df.where("reason IS NULL").drop("reason")
    invalid_df = validated_df.where("reason IS NOT NULL")
    partition_by = get_partition_column(table, warehouse.day_folders)
    # Unlike writing scratch files, persisting preserves the partitioning, which determines the output files.
    flagged_df = cluster_rows_with_first_flag(
        valid_df, table, estimated_bytes(df), partition_by
    ).persist(StorageLevel.DISK_ONLY)
    try:
        duplicates_df = flagged_df.where("NOT is_first").select(
            *table.columns, lit("duplicate").alias("reason")
        )
        warehouse.quarantine(table.name).replace(
            union_by_name([_deduplicate_rejected(invalid_df, table), duplicates_df])
        )
        warehouse.table(table.name).replace(
            flagged_df.where("is_first").drop("is_first"), partition_by
        )
    finally:
        flagged_df.unpersist()


@short_lived_scratch()
def _append_table(
    source: Tables,
    table: Table,
    parents: Tables,
    warehouse: Warehouse,
    profile: Profile,
) -> None:
    stored = warehouse.table(table.name)
    quarantine = warehouse.quarantine(table.name)
    valid_df, rejected_df = _split_valid_and_rejected(
        source[table], table, parents, profile
    )
    unique_constraint = profile.unique(table)
    incoming_df = (
        valid_df
        if unique_constraint
        else materialize(
            transform_by_key(valid_df, STORE_PRODUCT_KEY, lambda df: df.distinct())
        )
    )
    key_columns = [table.key, *(unique_constraint.columns if unique_constraint else ())]
    # Materializing tells Spark how few rows exist for these dates, so it can avoid shuffling the new rows for each join.
    existing_keys_df = materialize(
        filter_to_changed_dates(stored.read(), incoming_df, LAYOUTS[table].day).select(
            key_columns
        )
    )
    new_df = incoming_df.join(existing_keys_df, table.key, "anti")
    if unique_constraint:
        duplicates_df = new_df.join(
            existing_keys_df, list(unique_constraint.columns), "semi"
        ).withColumn("reason", lit("duplicate"))
        new_df = new_df.join(existing_keys_df, list(unique_constraint.columns), "anti")
        rejected_df = union_by_name([rejected_df, duplicates_df])
    rejected_df = _deduplicate_rejected(rejected_df, table)
    if quarantine.exists():
        rejected_df = rejected_df.join(quarantine.read(), table.key, "anti")
    writes = [
        partial(
            append_clustered,
            stored,
            table,
            new_df.select(table.columns),
            estimated_bytes(incoming_df),
        ),
        partial(quarantine.append, rejected_df),
    ]
    run_concurrently(warehouse.spark, writes)


def _deduplicate_rejected(rejected_df: DataFrame, table: Table) -> DataFrame:
    """Drop exact duplicates. Rejecting a store rejects all of its fact rows, so fact tasks are sized by data volume."""
    return (
        transform_by_key(rejected_df, [table.key], lambda df: df.distinct())
        if table in FACT_TABLES
        else rejected_df.distinct()
    )


def _split_valid_and_rejected(
    df: DataFrame, table: Table, parents: Tables, profile: Profile
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the rejected rows with their `reason`. Either may still contain exact duplicates."""
    # Each output validates the source independently. A second scan is far cheaper than materializing the result.
    validated_df = validate_rows(df, table, parents, profile)
    valid_df = validated_df.where("reason IS NULL").drop("reason")
    rejected_df = validated_df.where("reason IS NOT NULL")
    if unique_constraint := profile.unique(table):
        valid_df, duplicates_df = _split_duplicates(valid_df, table, unique_constraint)
        rejected_df = union_by_name(
            [rejected_df, duplicates_df.withColumn("reason", lit("duplicate"))]
        )
    return valid_df, rejected_df


def _split_duplicates(
    df: DataFrame, table: Table, unique_constraint: UniqueConstraint
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into one row with the lowest ID per unique key and the duplicates with higher IDs."""
    ranked_df = with_group_aggregates(
        df,
        _order_columns_date_last(table, unique_constraint),
        {"first_id": F.min(table.key)},
    )
    flagged_df = materialize(
        ranked_df.select(
            *table.columns, (col(table.key) == col("first_id")).alias("is_first")
        )
    )
    return flagged_df.where("is_first").drop("is_first"), flagged_df.where(
        "NOT is_first"
    ).drop("is_first")


def _order_columns_date_last(
    table: Table, unique_constraint: UniqueConstraint
) -> list[str]:
    """Return the unique key columns with dates last, so a store-product pair's rows sort together and compress well."""
    return sorted(
        unique_constraint.columns,
        key=lambda column: table.schema[column].dataType == DATE,
    )


def store_clustered(
    source: Tables, warehouse: Warehouse, tables: Sequence[Table]
) -> None:
    """Replace stored tables with all of their source rows, clustered for lookups and without validation."""

    def write_table(table: Table) -> None:
        df = source[table]
        replace_clustered(
            warehouse.table(table.name),
            table,
            df,
            estimated_bytes(df),
            warehouse.day_folders,
        )

    with use_small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(write_table, table) for table in tables]
        )


def export_csv(source: Tables, csv_dir: str, tables: Sequence[Table]) -> None:
    """Write each table as CSV files in a new directory `<csv_dir>/<table>.csv`."""
    writes = [
        partial(write_csv, source[table], csv_path(csv_dir, table)) for table in tables
    ]
    run_concurrently(source[tables[0]].sparkSession, writes)


def import_csv(csv_dir: str, warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Replace stored tables with the CSV files in `<csv_dir>/<table>.csv`. A malformed record leaves its table unchanged."""

    def import_table(table: Table) -> None:
        warehouse.table(table.name).replace(
            read_csv(warehouse.spark, csv_path(csv_dir, table), table)
        )

    run_concurrently(
        warehouse.spark, [partial(import_table, table) for table in tables]
    )
