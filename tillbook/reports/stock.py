"""Stock level, valuation and movement reports.

Snapshots are taken before the day's sales. The low-stock reports use every snapshot row as is.
The other reports drop snapshots containing nulls and use the maximum quantity for each day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    try_divide,
    unix_date,
    when,
)

from tillbook.functions.dates import date_literal, month_start
from tillbook.functions.money import MONEY_TYPE, sum_amount, zero_if_null, ratio
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.operators.grouping import (
    aggregate,
    compute_with_small_splits,
    transform_by_key,
)
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.shelves import (
    shelf_window,
    drop_incomplete_snapshots,
    snapshot_deltas,
    daily_max_stock,
    latest_snapshot_aggregates,
    join_daily_sales_and_stock,
    shelf_days,
)
from tillbook.operators.sorting import ascending, sort_listing
from tillbook.sources.scratch import materialize

# Low-stock threshold in units, inclusive.
LOW_STOCK = 10
# Default thresholds for `low_stock_high_sales`: minimum units sold and maximum units in stock.
HIGH_SALES, THIN_STOCK = 8, 15


def with_shelf_details(df: DataFrame, t: Tables) -> DataFrame:
    """Add store and product attributes, dropping rows with no matching store or product."""
    with_stores = lookup(
        df, t.stores.select("store_id", "store_name", "city"), "store_id"
    )
    return lookup(
        with_stores,
        t.products.select("product_id", "sku", "product_name", "category"),
        "product_id",
    )


def low_stock_products(t: Tables, threshold: int = LOW_STOCK) -> DataFrame:
    """Return snapshots with at most `threshold` units, across all dates. Duplicate rows are kept."""
    low_stock = with_shelf_details(t.snapshots.where(col("stock_qty") <= threshold), t)
    listing = low_stock.select(
        "snapshot_dt", "city", "sku", "product_name", "category", "stock_qty"
    )
    return sort_listing(listing, *ascending("snapshot_dt", "city", "stock_qty"))


def low_stock_on(t: Tables, threshold: int | None, day: date | None) -> DataFrame:
    """Return snapshots taken on `day` with at most `threshold` units, or no rows if either argument is None."""
    condition = (col("snapshot_dt") == date_literal(day)) & (
        col("stock_qty") <= lit(threshold)
    )
    low_stock = with_shelf_details(t.snapshots.where(condition), t)
    listing = low_stock.select(
        "snapshot_dt", "store_name", "city", "sku", "product_name", "stock_qty"
    )
    return sort_listing(listing, *ascending("stock_qty", "city", "product_name"))


def low_stock_high_sales(
    t: Tables, min_sold: int = HIGH_SALES, max_stock: int = THIN_STOCK
) -> DataFrame:
    """Return the SKUs that sold at least `min_sold` units in a city while no snapshot there exceeded `max_stock`.

    Only days with both a sale and a snapshot are included. `current_stock` is the maximum snapshot
    quantity on those days, not the latest.
    """
    measures = F.sum("sold_qty").alias("sold_qty"), F.max("stock_qty").alias(
        "stock_qty"
    )
    store_product_totals = (
        join_daily_sales_and_stock(t).groupBy(*STORE_PRODUCT_KEY).agg(*measures)
    )
    flagged_skus = (
        store_product_totals.join(t.stores, "store_id")
        .join(t.products, "product_id")
        .groupBy("city", "sku", "product_name")
        .agg(*measures)
        .where((col("sold_qty") >= min_sold) & (col("stock_qty") <= max_stock))
        .withColumnRenamed("stock_qty", "current_stock")
    )
    return sort_listing(flagged_skus, desc("sold_qty"), asc("current_stock"))


def stock_valuation(t: Tables) -> DataFrame:
    """Return closing stock and its value at cost per month, store and category.

    Closing stock is the month's latest snapshot for each store and product. Months without a snapshot
    are not forward-filled.
    """
    closing_stock = (
        drop_incomplete_snapshots(t.snapshots)
        .groupBy(month_start("snapshot_dt"), *STORE_PRODUCT_KEY)
        .agg(*latest_snapshot_aggregates())
    )
    return (
        closing_stock.join(t.products, "product_id")
        .join(t.stores, "store_id")
        .groupBy("month_dt", "store_id", "category")
        .agg(
            count("*").alias("n_products"),
            F.sum("stock_qty").alias("stock_units"),
            sum_amount("stock_qty", "cost_price").alias("stock_value"),
        )
    )


def days_of_cover(t: Tables) -> DataFrame:
    """Return the latest snapshot per store and product, with days of cover based on the preceding 28 days of sales."""
    latest_snapshots = materialize(
        drop_incomplete_snapshots(t.snapshots)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(*latest_snapshot_aggregates())
    )
    # Collect the cutoff date, because only a literal can be pushed down to the scan.
    cutoff_epoch_day = (
        latest_snapshots.agg(F.min(unix_date("snapshot_dt"))).first()[0] or 0
    ) - 28
    filtered_sales = t.sales.where(
        f"sale_dt >= date_from_unix_date({cutoff_epoch_day})"
    )
    daily_sales = filtered_sales.groupBy(*STORE_PRODUCT_KEY, "sale_dt").agg(
        F.sum("qty").alias("qty")
    )
    recent_sales = daily_sales.join(latest_snapshots, list(STORE_PRODUCT_KEY)).where(
        "datediff(snapshot_dt, sale_dt) BETWEEN 1 AND 28"
    )
    stock_qty = col("stock_qty").cast("bigint")
    sold_qty = col("sold_28d")
    return (
        union_by_name([latest_snapshots, recent_sales])
        .groupBy(*STORE_PRODUCT_KEY, "snapshot_dt", "stock_qty")
        .agg(zero_if_null(F.sum("qty")).alias("sold_28d"))
        .withColumn(
            "status",
            when(stock_qty <= 0, "out")
            .when(sold_qty <= 0, "idle")
            .otherwise("selling"),
        )
        .withColumn(
            "cover_days",
            when(col("status") == "selling", ratio(28 * stock_qty, sold_qty)),
        )
    )


def stockout_episodes(t: Tables) -> DataFrame:
    """Return each run of consecutive out-of-stock snapshots per store and product, with its restock date, if any."""
    cumulative_window = shelf_window().rowsBetween(Window.unboundedPreceding, 0)
    daily_stock = daily_max_stock(t.snapshots).withColumns(
        {
            "stocked_days_so_far": count_if(col("stock_qty") > 0).over(
                cumulative_window
            ),
            "next_day": lead("day").over(shelf_window()),
        }
    )
    return (
        daily_stock.where("stock_qty <= 0")
        .groupBy(*STORE_PRODUCT_KEY, "stocked_days_so_far")
        .agg(
            F.min("day").alias("start_dt"),
            F.max("day").alias("end_dt"),
            count("*").alias("counted_days"),
            max_by("next_day", "day").alias("restocked_dt"),
        )
        .drop("stocked_days_so_far")
    )


def stock_movements(t: Tables) -> DataFrame:
    """Return net deliveries and losses: changes between consecutive snapshots that sales do not explain."""
    return (
        snapshot_deltas(shelf_days(t))
        .where("movement != 0")
        .withColumnRenamed("day", "snapshot_dt")
    )


def inventory_turnover(t: Tables) -> DataFrame:
    """Return cost of goods sold divided by average stock value, per month, store and category.

    Only products with a positive cost and a snapshot in the store that month are included, so that
    the numerator and denominator cover the same products. Negative stock is treated as zero.
    """
    daily_stock = daily_max_stock(t.snapshots).select(
        month_start("day"), *STORE_PRODUCT_KEY, expr("greatest(stock_qty, 0) AS stock")
    )
    sales = t.sales.select(month_start("sale_dt"), *STORE_PRODUCT_KEY, "qty")
    monthly_metrics = aggregate(
        union_by_name([daily_stock, sales]),
        ["month_dt", *STORE_PRODUCT_KEY],
        avg("stock").alias("mean_stock"),
        zero_if_null(F.sum("qty")).alias("sold_qty"),
        like=union_by_name([t.snapshots, t.sales]),
    )

    def join_product_costs(df: DataFrame) -> DataFrame:
        return df.join(t.products.where("cost_price > 0"), "product_id")

    turnover = (
        transform_by_key(
            monthly_metrics.where("mean_stock IS NOT NULL"),
            ["product_id"],
            join_product_costs,
            like=t.snapshots,
        )
        .join(t.stores, "store_id")
        .groupBy("month_dt", "store_id", "category")
        .agg(
            expr("sum(mean_stock * cost_price) AS avg_stock_value"),
            expr("sum(sold_qty * cost_price) AS cost_of_sales"),
        )
        .withColumn("turnover", try_divide("cost_of_sales", "avg_stock_value"))
    )
    return compute_with_small_splits(turnover, t.sales, t.snapshots)


def lost_sales_estimate(t: Tables) -> DataFrame:
    """Estimate sales lost to stockouts per store and product, using average sales on in-stock days as the baseline."""

    def estimate_loss(measure: str) -> Column:
        in_stock_sales = zero_if_null(F.sum(when(is_in_stock, col(measure)))).cast(
            MONEY_TYPE
        )
        stockout_sales = zero_if_null(F.sum(when(~is_in_stock, col(measure)))).cast(
            MONEY_TYPE
        )
        return ratio(
            greatest(
                stockout_days * in_stock_sales - in_stock_days * stockout_sales, lit(0)
            ),
            in_stock_days,
        )

    is_in_stock = col("stock_qty") > 0
    in_stock_days = count_if(is_in_stock)
    stockout_days = count_if(~is_in_stock)
    return (
        shelf_days(t)
        .where("stock_qty IS NOT NULL")
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            stockout_days.alias("out_days"),
            in_stock_days.alias("stocked_days"),
            estimate_loss("sold_qty").alias("lost_units"),
            estimate_loss("revenue").alias("lost_revenue"),
        )
        .where("out_days > 0 AND stocked_days > 0")
    )
