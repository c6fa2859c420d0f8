"""Entry points that run a streaming job over a directory of extracts until all available files are processed.

Each returns its stored result. Reuse the same `warehouse_dir` to process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import jobs
from tillbook.streaming.arrivals import stream_extracts


def stream_sales_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate and ingest incoming sales. Return both accepted and quarantined rows, with a status."""
    return jobs.sales_ingest(
        stream_extracts(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_daily_store_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update daily store totals with incoming sales, however late they arrive."""
    return jobs.daily_store_sales(
        stream_extracts(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_promo_trailing_week(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each promotion's trailing seven-day totals with incoming sales."""
    return jobs.promo_trailing_week(
        stream_extracts(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_duplicate_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag a business key as a duplicate as soon as its second sale arrives."""
    return jobs.duplicate_sales(
        stream_extracts(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_low_stock_watchlist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track store-product pairs whose latest stock quantity is low, removing them once restocked."""
    return jobs.low_stock_watchlist(
        stream_extracts(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_oversold_stock(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track where units sold exceed counted stock, per store, product and day, as sales and snapshots arrive."""
    return jobs.oversold_stock(
        stream_extracts(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()
