"""Slow-moving stock reports: stock aging and broken size runs.

Both reports take an as-of date. Stock for a store-product pair is known only if it has a snapshot in the
week ending on that date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, last, least, lit

from tillbook.functions.dates import date_literal, in_date_range
from tillbook.functions.money import sum_amount
from tillbook.model import STORE_PRODUCT_KEY, STYLE_KEY, Tables
from tillbook.operators.joins import union_by_name
from tillbook.operators.shelves import (
    shelf_window,
    snapshot_deltas,
    shelf_days,
    union_shelf_events,
    stock_on_hand,
)
from tillbook.sources.scratch import materialize


def _week_ending_on(day: date) -> tuple[date, date]:
    return day - timedelta(6), day


def stock_aging(t: Tables, day: date, band_days: int = 30) -> DataFrame:
    """Return units on hand and their value at cost per store, category and age band (starting at `min_age_days`).

    Deliveries are not recorded, so age is measured from the snapshot in which the units first appeared.
    Assumes FIFO: the units in the latest snapshot are attributed to the most recent deliveries.
    """
    daily_history = shelf_days(t).where(col("day") <= date_literal(day))
    cumulative_window = shelf_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = shelf_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delivered_qty = F.sum(greatest("movement", lit(0)))
    snapshots = snapshot_deltas(daily_history).withColumns(
        {
            "last_day": last("day").over(full_window),
            "not_newer": last("stock_qty").over(full_window)
            - (delivered_qty.over(full_window) - delivered_qty.over(cumulative_window)),
        }
    )
    # The first snapshot has a null movement, so it gets all units that later deliveries do not account for.
    lots = snapshots.withColumn("units", least("movement", "not_newer"))
    age_days = datediff(date_literal(day), "day")
    return (
        lots.where(
            in_date_range("last_day", *_week_ending_on(day)) & (col("units") > 0)
        )
        .join(t.products, "product_id")
        .join(t.stores, "store_id")
        .groupBy(
            "store_id",
            "category",
            (age_days - age_days % band_days).alias("min_age_days"),
        )
        .agg(
            F.sum("units").alias("stock_units"),
            sum_amount("units", "cost_price").alias("stock_value"),
        )
    )


def broken_size_runs(t: Tables, day: date) -> DataFrame:
    """Return stock per store and style where some sizes are in stock and others are known to be missing.

    A style is the set of products with the same non-null name, category and brand. `n_sizes` counts its sizes
    with a snapshot in any store that week. Within a store, each of those sizes is one of:

    - held or sold out: based on that week's latest snapshot minus subsequent sales;
    - uncounted: has sales or snapshots there, but no snapshot that week. This alone does not make a run broken;
    - never carried: has no sales or snapshots there up to `day`.
    """
    current_stock = materialize(
        stock_on_hand(t, day).join(t.stores, "store_id", "semi")
    )
    sizes = t.products.dropna(subset=STYLE_KEY).join(
        current_stock.select("product_id").distinct(), "product_id", "semi"
    )
    carried_products = (
        union_shelf_events(t.sales, t.snapshots)
        .where(col("day") <= date_literal(day))
        .select(*STORE_PRODUCT_KEY)
    )
    return (
        union_by_name([current_stock, carried_products])
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(F.max("on_hand").alias("on_hand"))
        .join(sizes, "product_id")
        .groupBy("store_id", *STYLE_KEY)
        .agg(
            expr("count_if(on_hand > 0) AS sizes_held"),
            expr("count_if(on_hand = 0) AS sizes_sold_out"),
            expr("count_if(on_hand IS NULL) AS sizes_uncounted"),
            expr("sum(on_hand) AS stock_units"),
            sum_amount("on_hand", "cost_price").alias("stock_value"),
        )
        .join(
            sizes.groupBy(*STYLE_KEY).agg(count("*").alias("n_sizes")), list(STYLE_KEY)
        )
        .selectExpr(
            "store_id",
            *STYLE_KEY,
            "n_sizes",
            "sizes_held",
            "sizes_sold_out",
            "sizes_uncounted",
            "n_sizes - sizes_held - sizes_sold_out - sizes_uncounted AS sizes_never_carried",
            "stock_units",
            "stock_value",
        )
        .where("sizes_held > 0 AND sizes_sold_out + sizes_never_carried > 0")
    )
