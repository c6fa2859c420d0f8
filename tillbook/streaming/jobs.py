"""Streaming jobs. Each takes tables whose sales and snapshots are streaming DataFrames.

Sales can arrive months late and must still update their sale date, so no stream uses a watermark and
no result depends on input order or micro-batch boundaries. Without a watermark, Spark state never
expires, so only the watchlist is stateful, with one entry per store and product. Jobs that detect
duplicates rely on them sharing a date: each micro-batch is matched only against stored rows for its dates.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, greatest, lit

from tillbook.model import SALE_BUSINESS_KEY, SALES, STORE_PRODUCT_KEY, Tables
from tillbook.operators.grouping import (
    aggregate,
    transform_by_key,
    with_group_aggregates,
)
from tillbook.operators.joins import union_by_name
from tillbook.operators.shelves import (
    drop_incomplete_snapshots,
    latest_snapshot_aggregates,
)
from tillbook.operators.totals import sales_totals, sums
from tillbook.quality.screening import validate_rows
from tillbook.reports.promotions import NO_PROMO, PROMO_MEASURES, with_promo_name
from tillbook.reports.sales import store_day_totals
from tillbook.reports.stock import LOW_STOCK, with_shelf_details
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import tables
from tillbook.streaming.live_table import PRESENT
from tillbook.streaming.runner import StreamJob


def sales_ingest(t: Tables, warehouse: Warehouse) -> StreamJob:
    """Append new valid sales to `streamed_sales` and quarantine invalid ones with their `status`."""
    table_name = tables.STREAMED_SALES
    sales_table = tables.live_table(warehouse, table_name)
    quarantine_table = replace(sales_table, stored=warehouse.quarantine(table_name))

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        existing_sales = union_by_name(
            table.matching(sales, ["sale_id"])
            for table in (sales_table, quarantine_table)
        )
        existing_ids = materialize(existing_sales.select("sale_id"))
        validated = validate_rows(sales, SALES, t).withColumnRenamed("reason", "status")
        deduplicated = transform_by_key(
            validated, ["sale_id"], lambda df: df.dropDuplicates(["sale_id"])
        )
        new_sales = sales_table.staged(
            deduplicated.join(existing_ids, "sale_id", "anti")
        )
        writes = [
            partial(
                sales_table.write,
                new_sales.where("status IS NULL").drop("status"),
                batch_id,
                staged=True,
            ),
            partial(
                quarantine_table.write,
                new_sales.where("status IS NOT NULL"),
                batch_id,
                staged=True,
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    def read_result() -> DataFrame:
        return union_by_name(
            [
                sales_table.read().withColumn("status", lit("accepted")),
                quarantine_table.read(),
            ]
        )

    return StreamJob(
        t.sales, warehouse.checkpoint(table_name), process_batch, read_result
    )


def daily_store_sales(t: Tables, warehouse: Warehouse) -> StreamJob:
    """Keep units, revenue and gross profit per store and day in `live_daily_store_sales`."""
    table_name = tables.DAILY_STORE_SALES
    table = tables.live_table(warehouse, table_name)

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        table.write(store_day_totals(t.replacing(SALES, sales)), batch_id)

    return StreamJob(
        t.sales, warehouse.checkpoint(table_name), process_batch, table.read
    )


def promo_trailing_week(
    t: Tables, warehouse: Warehouse, no_promo_label: str = NO_PROMO
) -> StreamJob:
    """Maintain trailing seven-day totals per promotion name and end date in `live_promo_weeks`."""
    table_name = tables.PROMO_WEEKS
    table = tables.live_table(warehouse, table_name)

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day to avoid exploding every sale into seven windows.
        daily_totals = sales_totals(
            sales.where("sale_dt IS NOT NULL"), "promo_id", "sale_dt"
        )
        grouped_by_week = (
            with_promo_name(daily_totals, t.promotions, no_promo_label)
            .selectExpr(
                "*", "total_qty AS units_sold", "explode(sequence(0, 6)) AS days_later"
            )
            .groupBy(
                "promo_name", date_add("sale_dt", "days_later").alias("week_end_dt")
            )
        )
        table.write(grouped_by_week.agg(*sums(*PROMO_MEASURES)), batch_id)

    return StreamJob(
        t.sales, warehouse.checkpoint(table_name), process_batch, table.read
    )


def duplicate_sales(t: Tables, warehouse: Warehouse) -> StreamJob:
    """Track business keys that occur more than once in `live_duplicate_sales`."""
    table_name = tables.DUPLICATE_SALES
    table = tables.live_table(warehouse, table_name)
    history = tables.live_table(warehouse, tables.SEEN_SALE_KEYS)

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        per_sale = sales.selectExpr(
            *SALE_BUSINESS_KEY,
            "1L AS cnt",
            "sale_id AS min_sale_id",
            "sale_id AS max_sale_id",
        )
        key_stats = aggregate(
            union_by_name([sales, history.matching(per_sale, SALE_BUSINESS_KEY)]),
            SALE_BUSINESS_KEY,
            expr("count_if(cnt IS NULL) AS cnt"),
            expr("min(sale_id) AS min_sale_id"),
            expr("max(sale_id) AS max_sale_id"),
            expr("sum(cnt) AS earlier_cnt"),
            expr("min(min_sale_id) AS earlier_min"),
            expr("max(max_sale_id) AS earlier_max"),
        )
        staged_stats = history.staged(key_stats)
        totals = staged_stats.selectExpr(
            *SALE_BUSINESS_KEY,
            "cnt + ifnull(earlier_cnt, 0) AS cnt",
            "least(min_sale_id, earlier_min) AS min_sale_id",
            "greatest(max_sale_id, earlier_max) AS max_sale_id",
        )
        # Write the results before the history so that a replayed micro-batch is not double-counted.
        table.write(totals.where("cnt > 1").withColumn(PRESENT, lit(True)), batch_id)
        history.write(staged_stats.select(per_sale.columns), batch_id, staged=True)

    return StreamJob(
        t.sales, warehouse.checkpoint(table_name), process_batch, table.read
    )


def low_stock_watchlist(
    t: Tables, warehouse: Warehouse, threshold: int = LOW_STOCK
) -> StreamJob:
    """Track store-product pairs whose latest stock quantity is at most `threshold` in `live_low_stock`."""
    table_name = tables.LOW_STOCK_WATCHLIST
    table = tables.live_table(warehouse, table_name)
    # A store-product pair that has never been low on stock has no row to delete.
    changes = (
        drop_incomplete_snapshots(t.snapshots)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(*latest_snapshot_aggregates(), F.min("stock_qty").alias("lowest"))
        .where(col("lowest") <= threshold)
        .withColumn(PRESENT, col("stock_qty") <= threshold)
    )

    def process_batch(stock_levels: DataFrame, batch_id: int) -> None:
        columns = [
            *STORE_PRODUCT_KEY,
            "city",
            "sku",
            "product_name",
            "snapshot_dt",
            "stock_qty",
            PRESENT,
        ]
        table.write(with_shelf_details(stock_levels, t).select(columns), batch_id)

    return StreamJob(
        changes,
        warehouse.checkpoint(table_name),
        process_batch,
        table.read,
        stateful=True,
    )


def oversold_stock(t: Tables, warehouse: Warehouse) -> StreamJob:
    """Track where units sold exceed counted stock, per store, product and day, in `live_oversold_stock`.

    Sales are deduplicated, and multiple snapshots for a day do not fan them out. The two streams are
    unioned and aggregated rather than joined, so sales and snapshots can arrive in either order.
    """
    table_name = tables.OVERSOLD_STOCK
    daily_key = ["sale_dt", *STORE_PRODUCT_KEY]
    table = tables.live_table(warehouse, table_name)
    history = tables.live_table(warehouse, tables.SEEN_SHELF_EVENTS)
    sales = t.sales.select(*daily_key, "sale_id", "qty").dropna()
    snapshots = t.snapshots.selectExpr(
        "snapshot_dt AS sale_dt", *STORE_PRODUCT_KEY, "stock_qty"
    ).dropna()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = union_by_name(
            [batch.withColumn("is_new", lit(True)), history.matching(batch, daily_key)]
        )
        aggregates = {
            "day_sold": F.sum("qty"),
            "day_sold_gross": F.sum(greatest("qty", lit(0))),
            "highest": F.max("stock_qty"),
            "lowest": F.min("stock_qty"),
        }
        events_with_totals = with_group_aggregates(
            events,
            daily_key,
            aggregates,
            lambda df: df.groupBy(batch.columns).agg(F.max("is_new").alias("is_new")),
        )
        # Unless gross units sold exceed the minimum stock, the key was never oversold and has no row to delete.
        candidate = "if(day_sold_gross > lowest, struct(day_sold AS sold_qty, highest AS stock_qty), NULL) AS listable"
        staged_events = history.staged(
            events_with_totals.selectExpr(*events.columns, candidate)
        )
        changes = (
            staged_events.where("listable IS NOT NULL")
            .select(*daily_key, "listable.*")
            .distinct()
        )
        table.write(
            changes.withColumn(PRESENT, expr("(sold_qty > stock_qty) IS TRUE")),
            batch_id,
        )
        history.write(
            staged_events.where("is_new").select(batch.columns), batch_id, staged=True
        )

    return StreamJob(
        union_by_name([sales, snapshots]),
        warehouse.checkpoint(table_name),
        process_batch,
        table.read,
    )
