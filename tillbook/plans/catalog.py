"""Register the tables, three report views and two table functions for use in Spark SQL.

Views and functions are registered as SQL text, which Spark resolves again on every query. A view created
from a DataFrame would keep its initial file listing and miss rows appended later.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import MONEY_TYPE, sum_amount_sql
from tillbook.model import ALL_TABLES, SALES, Table
from tillbook.operators.joins import union_by_name
from tillbook.reports.promotions import NO_PROMO
from tillbook.reports.stock import LOW_STOCK
from tillbook.session import run_concurrently
from tillbook.sources.extracts import extract_path
from tillbook.sources.stored_table import drop_view, release_view
from tillbook.sources.warehouse import Warehouse, is_warehouse

_REVENUE = sum_amount_sql("qty", "sale_price")

VIEWS = {
    # A store-product pair has only one or two sales rows a day, so pre-aggregating before the join would save
    # little and fill each task's memory. So would the sort in a sort-merge join.
    "vw_daily_store_sales": f"""
        WITH store_days AS (
            SELECT /*+ SHUFFLE_HASH(products) */ sale_dt, store_id, sum(qty) AS total_qty, {_REVENUE} AS revenue,
                   {sum_amount_sql("qty", "sale_price - cost_price")} AS gross_profit
            FROM store_sales JOIN products USING (product_id)
            GROUP BY ALL
        )
        SELECT sale_dt, store_id, store_name, city, total_qty, revenue, gross_profit
        FROM store_days JOIN stores USING (store_id)
    """,
    # Casting the dividend to a lower precision leaves the average enough scale to avoid double-rounding errors.
    "vw_promo_effectiveness": f"""
        WITH by_id AS (
            SELECT promo_id, count(*) AS n_lines, sum(qty) AS units, {_REVENUE} AS takings,
                   {sum_amount_sql("1", "sale_price")} AS price_sum, count(sale_price) AS n_prices
            FROM store_sales
            GROUP BY ALL
        )
        SELECT ifnull(promo_name, '{NO_PROMO}') AS promo_name, sum(n_lines) AS sales_rows,
               sum(units) AS units_sold, sum(takings) AS revenue,
               round(sum(price_sum)::decimal(23,2) / nullif(sum(n_prices), 0), 2)::{MONEY_TYPE} AS avg_sale_price
        FROM by_id LEFT JOIN promotions USING (promo_id)
        GROUP BY ALL
    """,
    "vw_low_stock_products": f"""
        SELECT snapshot_dt, city, sku, product_name, category, stock_qty
        FROM inventory_snapshots JOIN stores USING (store_id) JOIN products USING (product_id)
        WHERE stock_qty <= {LOW_STOCK}
    """,
}

FUNCTIONS = {
    "get_store_revenue": f"""
        (store BIGINT, date_from DATE, date_to DATE) RETURNS TABLE RETURN
        SELECT sale_dt, {_REVENUE} AS revenue
        FROM store_sales
        WHERE store_id = store AND sale_dt >= date_from AND sale_dt <= date_to
        GROUP BY sale_dt
        ORDER BY sale_dt
    """,
    # As in `sort_listing`, the trailing sort columns let Spark split ties and duplicate rows across partitions.
    "get_low_stock_products": """
        (threshold INT, day DATE) RETURNS TABLE RETURN
        SELECT snapshot_dt, store_name, city, sku, product_name, stock_qty
        FROM (
            SELECT *, spark_partition_id() AS origin
            FROM inventory_snapshots
            WHERE snapshot_dt = day AND stock_qty <= threshold
        ) JOIN stores USING (store_id) JOIN products USING (product_id)
        ORDER BY stock_qty, city NULLS LAST, product_name NULLS LAST, sku, store_name, origin
    """,
}


def publish_extracts(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = ALL_TABLES
) -> None:
    """Register extracts as temporary views under their table names. Each query sees the files present at that time."""

    def build_scan_query(table: Table) -> str:
        path = extract_path(data_dir, table).replace("`", "``")
        return f"SELECT {', '.join(table.columns)} FROM parquet.`{path}`"

    _define_views(spark, {table.name: build_scan_query(table) for table in tables})


def publish_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = ALL_TABLES
) -> None:
    """Register views over the stored tables if `data_dir` is a warehouse, otherwise over its extracts."""
    if is_warehouse(spark, data_dir):
        warehouse = Warehouse(spark, data_dir)
        run_concurrently(
            spark, [warehouse.table(table.name).publish for table in tables]
        )
    else:
        publish_extracts(spark, data_dir, tables)


def publish_warehouse(warehouse: Warehouse) -> None:
    """Register a warehouse's five tables and all views and functions. They reflect this session's later writes."""
    for table in ALL_TABLES:
        warehouse.table(table.name).publish()
    publish_views(warehouse.spark)
    publish_functions(warehouse.spark)


def publish_views(spark: SparkSession) -> None:
    """Create or replace the report views over the published tables, plus the `sales` alias."""
    _define_views(
        spark,
        {"sales": f"SELECT {', '.join(SALES.columns)} FROM {SALES.name}", **VIEWS},
    )


def _define_views(spark: SparkSession, queries: Mapping[str, str]) -> None:
    def create_view(name: str) -> None:
        release_view(spark, name)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {queries[name]}")

    # Creating a view triggers a file listing of its tables, so create the views concurrently.
    run_concurrently(spark, [partial(create_view, name) for name in queries])


def publish_functions(
    spark: SparkSession, names: Iterable[str] = tuple(FUNCTIONS)
) -> None:
    """Create or replace table functions over the published tables."""
    for name in names:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {FUNCTIONS[name]}")


def is_published(spark: SparkSession) -> bool:
    """Return whether all report views and table functions are registered in the session."""
    return all(map(spark.catalog.tableExists, VIEWS)) and all(
        map(spark.catalog.functionExists, FUNCTIONS)
    )


def drop_views_and_functions(spark: SparkSession) -> None:
    for name in VIEWS:
        drop_view(spark, name)
    for name in FUNCTIONS:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")


def view_totals(spark: SparkSession) -> DataFrame:
    """Return the row count and total units of each published report view."""
    unit_columns = {
        "vw_daily_store_sales": "total_qty",
        "vw_promo_effectiveness": "units_sold",
        "vw_low_stock_products": "stock_qty",
    }
    queries = (
        f"SELECT '{view}' AS view_name, count(*) AS n_rows, sum({column}) AS total_units FROM {view}"
        for view, column in unit_columns.items()
    )
    return union_by_name(
        run_concurrently(spark, [partial(spark.sql, query) for query in queries])
    )
