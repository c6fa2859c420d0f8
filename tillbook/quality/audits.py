"""Audits that measure the impact of invalid or missing rows on reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, when

from tillbook.functions.dates import month_start
from tillbook.functions.money import zero_if_null
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.operators.joins import union_by_name
from tillbook.operators.shelves import shelf_window, shelf_days, stock_ledger
from tillbook.operators.totals import sales_totals


def revenue_reconciliation(t: Tables) -> DataFrame:
    """Return monthly row counts and revenue for all sales, grouped by whether the store and product exist.

    `copied_rows` and `copied_revenue` cover duplicates: all but one row per `sale_id`. Measures are never null.
    """
    duplicates_df = (
        t.sales.groupBy("sale_id", "sale_dt", *STORE_PRODUCT_KEY, "qty", "sale_price")
        .count()
        .where("count > 1")
    )
    duplicate_totals_df = duplicates_df.select(
        month_start("sale_dt"),
        *STORE_PRODUCT_KEY,
        expr("count - 1 AS copied_rows"),
        expr("(count - 1) * (qty * sale_price) AS copied_revenue"),
    )
    measures = ["sales_rows", "revenue", "copied_rows", "copied_revenue"]
    agg_exprs = [zero_if_null(F.sum(measure)).alias(measure) for measure in measures]
    grouped_totals = union_by_name(
        [
            sales_totals(t.sales, month_start("sale_dt"), *STORE_PRODUCT_KEY),
            duplicate_totals_df,
        ]
    ).groupBy("month_dt", *STORE_PRODUCT_KEY)
    link_status = (
        when(col("has_store") & col("has_product"), "complete")
        .when(col("has_product"), "no_store")
        .when(col("has_store"), "no_product")
        .otherwise("neither")
    )
    return (
        grouped_totals.agg(*agg_exprs)
        .join(t.stores.selectExpr("store_id", "true AS has_store"), "store_id", "left")
        .join(
            t.products.selectExpr("product_id", "true AS has_product"),
            "product_id",
            "left",
        )
        .groupBy("month_dt", link_status.alias("link_status"))
        .agg(*agg_exprs)
    )


def sales_outside_promo_period(t: Tables) -> DataFrame:
    """Summarize dated sales for each promotion with a valid date range, including those before or after it."""
    daily_sales_df = sales_totals(
        t.sales.where("sale_dt IS NOT NULL"), "promo_id", "sale_dt"
    )
    return (
        t.promotions.where("start_dt <= end_dt")
        .join(daily_sales_df, "promo_id", "left")
        .groupBy("promo_id", "promo_name")
        .agg(
            zero_if_null(F.sum("sales_rows")).alias("sales_rows"),
            expr("sum(if(sale_dt < start_dt, sales_rows, 0)) AS rows_before"),
            expr("sum(if(sale_dt > end_dt, sales_rows, 0)) AS rows_after"),
            zero_if_null(
                expr("sum(if(sale_dt BETWEEN start_dt AND end_dt, NULL, revenue))")
            ).alias("revenue_outside"),
        )
    )


def snapshot_coverage(t: Tables) -> DataFrame:
    """Count product-days with sales per month and store, and how many have missing or duplicate snapshots.

    Same-day stock reports omit days without a snapshot, and duplicate snapshots fan out their sales.
    """
    selling_days_df = (
        shelf_days(t)
        .where("sales_rows > 0")
        .withColumn("units", zero_if_null("sold_qty"))
    )
    return selling_days_df.groupBy(month_start("day"), "store_id").agg(
        expr("count(*) AS selling_days"),
        expr("count_if(snapshot_rows = 0) AS days_uncounted"),
        expr("count_if(snapshot_rows > 1) AS days_recounted"),
        expr("sum(units) AS units_sold"),
        expr("sum(if(snapshot_rows = 0, units, 0)) AS units_uncounted"),
    )


def oversold_last_known_stock(t: Tables) -> DataFrame:
    """Return store-product days where units sold since the latest snapshot, however old, exceed its stock."""
    cumulative_window = shelf_window().rowsBetween(Window.unboundedPreceding, 0)

    def forward_fill_from_snapshot(column: str) -> Column:
        return last(
            when(col("stock_qty").isNotNull(), col(column)), ignorenulls=True
        ).over(cumulative_window)

    ledger_df = stock_ledger(shelf_days(t)).select(
        col("day").alias("sale_dt"),
        *STORE_PRODUCT_KEY,
        forward_fill_from_snapshot("day").alias("snapshot_dt"),
        forward_fill_from_snapshot("stock_qty").alias("stock_qty"),
        (
            col("sold_before")
            + col("sold_qty")
            - forward_fill_from_snapshot("sold_before")
        ).alias("sold_since"),
        "sales_rows",
    )
    return ledger_df.where("sales_rows > 0 AND sold_since > stock_qty").drop(
        "sales_rows"
    )
