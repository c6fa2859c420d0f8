"""Routine warehouse commands for ingestion, queries and file maintenance."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import ALL_TABLES, FULL, Profile, Table, Tables, make_staging_table
from tillbook.operators.joins import estimated_bytes
from tillbook.plans import inserts, load, rollup, summaries
from tillbook.plans.reader import WarehouseReader
from tillbook.quality.constraints import check_primary_keys
from tillbook.reports import estimates, history
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import csv_path, read_csv
from tillbook.sources.extracts import read_extracts
from tillbook.sources.layout import LAYOUTS, replace_clustered
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse


def load_csv(
    spark: SparkSession, warehouse_dir: str, csv_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Replace the five tables with the valid rows of `<csv_dir>/<table>.csv`. Returns the rejected IDs.

    A schema mismatch, or a primary key shared by two different rows, fails the load before any table changes.
    """

    def read_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, materialize(read_csv(spark, csv_path(csv_dir, table), table))

    source = Tables.of(
        **dict(
            run_concurrently(
                spark, [partial(read_table, table) for table in ALL_TABLES]
            )
        )
    )
    deduplicated_tables = Tables(lambda table: source[table].distinct())
    if (
        violation := check_primary_keys(deduplicated_tables)
        .where("row_key IS NOT NULL")
        .first()
    ):
        raise ValueError(
            f"{violation.table_name} has {violation.n_rows} different rows with {violation.rule} {violation.row_key}."
        )
    warehouse = Warehouse(spark, warehouse_dir)
    load.reload_tables(source, warehouse, profile)
    return load.rejected_rows(warehouse)


def insert_csv(
    spark: SparkSession,
    warehouse_dir: str,
    table: Table,
    path: str,
    profile: Profile = FULL,
) -> DataFrame:
    """Insert batches of CSV lines into any of the five tables. Returns the status of each batch.

    The columns are `line_id`, `batch_id` and the table's columns without its primary key. Every new batch
    needs a new ID: a batch ID already loaded into the table is treated as a replay and skipped.
    """
    lines = read_csv(spark, path, make_staging_table(table, "lines"))
    return inserts.append_batches(
        Warehouse(spark, warehouse_dir), table, lines, profile
    ).batches()


def append_extracts(
    spark: SparkSession, warehouse_dir: str, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Append a later extract's valid sales and snapshots with their source IDs. Returns all rejected IDs so far."""
    warehouse = Warehouse(spark, warehouse_dir)
    load.append_extracts(
        read_extracts(spark, data_dir, verify=True), warehouse, profile
    )
    return load.rejected_rows(warehouse)


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against a warehouse's tables, report views and table functions.

    Saved reports are named `result_<name>`, and quarantine tables `quarantine_<name>`.
    """
    return WarehouseReader(Warehouse(spark, warehouse_dir)).sql(statement)


def store_history(
    spark: SparkSession,
    warehouse_dir: str,
    store_id: int,
    product_id: int | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Look up the daily sales and stock of one store, optionally filtered by product or date range."""
    return history.store_history(
        Warehouse(spark, warehouse_dir).tables(),
        store_id,
        product_id,
        date_from,
        date_to,
    )


def products_sold_between(
    spark: SparkSession, warehouse_dir: str, first_month: date, last_month: date
) -> DataFrame:
    """Estimate the number of distinct products sold per city in a range of months, using only the stored sketches."""
    sketches_df = Warehouse(spark, warehouse_dir).table(estimates.SKETCHES).read()
    return estimates.products_sold_between(sketches_df, first_month, last_month)


def refresh_rollup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Recompute a warehouse's monthly rollup and replace it atomically. Returns its rows."""
    return rollup.refresh_rollup(Warehouse(spark, warehouse_dir))


def recluster(
    spark: SparkSession, warehouse_dir: str, day_folders: bool = False
) -> DataFrame:
    """Recluster the three large tables to compact the small files left by inserts. Returns their summary.

    A table initialized from an extract no longer depends on it afterwards. Existing date partitioning is preserved.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def rewrite_table(table: Table) -> None:
        stored = warehouse.table(table.name)
        df = stored.read()
        partition_by_day = day_folders or stored.version().partition_by is not None
        replace_clustered(stored, table, df, estimated_bytes(df), partition_by_day)

    run_concurrently(spark, [partial(rewrite_table, table) for table in LAYOUTS])
    return summaries.lookup_summary(warehouse.tables())


def unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the directories of superseded and incomplete writes that a retention job may delete while no job is running."""
    stored_tables = Warehouse(spark, warehouse_dir).contents()
    return spark.createDataFrame(
        [(path,) for stored in stored_tables for path in stored.unused_folders()],
        "folder string",
    )
