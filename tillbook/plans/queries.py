"""Entry points for jobs that write tables or publish SQL objects from a directory of extracts.

`warehouse_dir` is where a job stores its tables. Pass the same directory again to continue from its
current state. If omitted, the job creates a new warehouse under `spark.checkpoint.dir`. See `Warehouse`
for `day_folders`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import (
    ALL_TABLES,
    FACT_TABLES,
    FULL,
    STAGING_TABLES,
    PRODUCTS,
    SALES,
    SNAPSHOTS,
    STORES,
    Profile,
    Table,
)
from tillbook.plans import (
    builds,
    catalog,
    cleanup,
    inserts,
    load,
    rollup,
    summaries,
    upserts,
)
from tillbook.reports.history import store_and_main_shelf
from tillbook.reports.queries import PERIOD_END, PERIOD_START, STOCK_DAY
from tillbook.reports.sales import sort_monthly_rollup
from tillbook.reports.stock import LOW_STOCK
from tillbook.sources.extracts import read_extract, read_extracts
from tillbook.sources.layout import LAYOUTS
from tillbook.sources.scratch import new_scratch_location
from tillbook.sources.warehouse import Warehouse, is_warehouse, read_tables


def full_build_and_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    date_from: date = PERIOD_START,
    date_to: date = PERIOD_END,
    day_folders: bool = False,
) -> DataFrame:
    """Run the full build: validated tables, SQL objects, all reports and validations. Returns the monthly rollup."""
    source = read_extracts(spark, data_dir, verify=True)
    return builds.run_full_build(
        source, Warehouse(spark, warehouse_dir, day_folders), date_from, date_to
    )


def lite_build_and_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    date_from: date = PERIOD_START,
    date_to: date = PERIOD_END,
    day_folders: bool = False,
) -> DataFrame:
    """Load with relaxed validation and save the five core results. Returns `low_stock_high_sales`."""
    warehouse = Warehouse(spark, warehouse_dir, day_folders)
    builds.run_lite_build(
        read_extracts(spark, data_dir, verify=True), warehouse, date_from, date_to
    )
    return warehouse.result("low_stock_high_sales").read()


def nightly_load_and_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    date_from: date = PERIOD_START,
    date_to: date = PERIOD_END,
) -> DataFrame:
    """Insert all pending batches, save all reports and refresh the rollup. Returns the totals per store and day.

    A loaded warehouse needs only the batches in `data_dir`. Otherwise, it is first loaded from the extracts there.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = read_extracts(spark, data_dir, verify=True)
    if not all(warehouse.table(table.name).exists() for table in ALL_TABLES):
        load.reload_tables(source, warehouse)
    return builds.nightly_run(source, warehouse, date_from, date_to)


def reload_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    profile: Profile = FULL,
    day_folders: bool = False,
) -> DataFrame:
    """Replace the five tables with the extracts' valid rows. Returns the rejected IDs with reasons."""
    warehouse = Warehouse(spark, warehouse_dir, day_folders)
    load.reload_tables(read_extracts(spark, data_dir, verify=True), warehouse, profile)
    return load.rejected_rows(warehouse)


def validation_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all six validations and save their findings. Returns the number of findings per validation."""
    return builds.run_validations(
        read_tables(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def stock_report_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = STOCK_DAY,
) -> DataFrame:
    """Save the seven reports that compare sales with snapshots, in one pass over both. Returns their row counts."""
    return builds.run_stock_reports(
        read_tables(spark, data_dir), Warehouse(spark, warehouse_dir), day
    )


def write_clustered(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day_folders: bool = False,
) -> DataFrame:
    """Write the three large tables clustered for lookups. Returns a summary of the stored data."""
    warehouse = Warehouse(spark, warehouse_dir, day_folders)
    load.store_clustered(
        read_extracts(spark, data_dir, verify=True), warehouse, list(LAYOUTS)
    )
    return summaries.lookup_summary(warehouse.tables())


def store_history_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    store_id: int = 1,
    date_from: date = date(2026, 1, 1),
    date_to: date = date(2026, 3, 31),
) -> DataFrame:
    """Look up the daily history of a store and of its product with the most snapshots, clustering extracts first."""
    if is_warehouse(spark, data_dir):
        warehouse = Warehouse(spark, data_dir)
    else:
        warehouse = Warehouse(spark, warehouse_dir)
        missing_tables = [
            table for table in FACT_TABLES if not warehouse.table(table.name).exists()
        ]
        load.store_clustered(
            read_extracts(spark, data_dir, verify=True), warehouse, missing_tables
        )
    return store_and_main_shelf(warehouse.tables(), store_id, date_from, date_to)


def import_csv_extracts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Export the three large tables to CSV and reimport them. Returns a summary per product."""
    tables = [PRODUCTS, SALES, SNAPSHOTS]
    warehouse = Warehouse(spark, warehouse_dir)
    csv_dir = csv_dir or new_scratch_location(spark, "csv").path
    load.export_csv(read_extracts(spark, data_dir, verify=True), csv_dir, tables)
    load.import_csv(csv_dir, warehouse, tables)
    return summaries.product_activity(warehouse.tables())


def assign_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales with consecutive keys, ordered by date, store and product. Returns the old and new keys."""
    sales = read_extract(spark, data_dir, SALES, verify=True)
    renumbered_df = cleanup.renumber_sales(Warehouse(spark, warehouse_dir), sales)
    return renumbered_df.selectExpr("old_sale_id AS sale_id", "sale_id AS new_sale_id")


def deduplicate_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the first sale per business key and quarantine the duplicates. Returns the deduplicated sales."""
    sales = read_extract(spark, data_dir, SALES, verify=True)
    return cleanup.deduplicate_sales(Warehouse(spark, warehouse_dir), sales)


def _append_incoming(
    warehouse: Warehouse, data_dir: str, table: Table
) -> inserts.InsertOutcome:
    warehouse.start_from_extracts(
        data_dir, table, *(foreign_key.parent for foreign_key in table.links)
    )
    lines = read_extract(warehouse.spark, data_dir, STAGING_TABLES[table], verify=True)
    return inserts.append_batches(warehouse, table, lines)


def append_sales_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the pending sales batches that have no invalid lines. Returns the appended lines."""
    return _append_incoming(Warehouse(spark, warehouse_dir), data_dir, SALES).appended


def append_snapshot_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the pending snapshot batches that are valid and new. Returns the status of each batch."""
    return _append_incoming(
        Warehouse(spark, warehouse_dir), data_dir, SNAPSHOTS
    ).batches()


def append_product_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the pending product batches that are valid and new. Returns the appended lines."""
    return _append_incoming(
        Warehouse(spark, warehouse_dir), data_dir, PRODUCTS
    ).appended


def upsert_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day_folders: bool = False,
) -> DataFrame:
    """Upsert the pending snapshots into a table with one stock level per date, store and product. Returns that table."""
    warehouse = Warehouse(spark, warehouse_dir, day_folders)
    source = read_extracts(spark, data_dir, verify=True)
    warehouse.start_from_extracts(data_dir, STORES, PRODUCTS)
    if not warehouse.table(upserts.STOCK).exists():
        upserts.build_stock_table(warehouse, source.snapshots)
    return upserts.upsert_snapshots(warehouse, source[STAGING_TABLES[SNAPSHOTS]])


def upsert_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the pending products by SKU. Returns the product table."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.start_from_extracts(data_dir, PRODUCTS)
    return upserts.upsert_products(
        warehouse, read_extract(spark, data_dir, STAGING_TABLES[PRODUCTS], verify=True)
    )


def materialize_monthly_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the monthly rollup as `mv_monthly_sales`, replacing any previous version. Returns its rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.start_from_extracts(data_dir, *rollup.ROLLUP_INPUTS)
    return sort_monthly_rollup(rollup.refresh_rollup(warehouse))


def merge_new_sales_into_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the pending sales batches and merge them into the affected months of the rollup. Returns the rollup."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(rollup.ROLLUP).exists():
        warehouse.start_from_extracts(data_dir, *rollup.ROLLUP_INPUTS)
        rollup.refresh_rollup(warehouse)
    _append_incoming(warehouse, data_dir, SALES)
    return rollup.merge_appended_sales(warehouse)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the three report views in Spark SQL. Returns each view's row count and total units."""
    catalog.publish_tables(spark, data_dir)
    catalog.publish_views(spark)
    return catalog.view_totals(spark)


def get_store_revenue(
    spark: SparkSession,
    data_dir: str,
    store_id: int = 1,
    date_from: date = date(2026, 1, 1),
    date_to: date = date(2026, 3, 31),
) -> DataFrame:
    """Register and call the SQL function that returns one store's daily revenue in a date range."""
    catalog.publish_tables(spark, data_dir, [SALES])
    catalog.publish_functions(spark, ["get_store_revenue"])
    return spark.sql(
        "SELECT * FROM get_store_revenue(?, ?, ?)", args=[store_id, date_from, date_to]
    )


def get_low_stock_products(
    spark: SparkSession,
    data_dir: str,
    threshold: int = LOW_STOCK,
    day: date = date(2026, 2, 7),
) -> DataFrame:
    """Register and call the SQL function that returns each store's low-stock products on a given date."""
    catalog.publish_tables(spark, data_dir, [SNAPSHOTS, STORES, PRODUCTS])
    catalog.publish_functions(spark, ["get_low_stock_products"])
    return spark.sql(
        "SELECT * FROM get_low_stock_products(?, ?)", args=[threshold, day]
    )
