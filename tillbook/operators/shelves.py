"""Daily history of each shelf (a store-product pair), built from sales and stock snapshots.

The two fact tables are never joined at row level: they are unioned and aggregated by shelf and day in
one shuffle. Regardless of the number of sales lines or snapshots, a shelf has at most one row per
calendar day, which also bounds the size of every window partitioned by shelf.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, lag, lit, max_by, when

from tillbook.functions.dates import date_literal, in_date_range
from tillbook.functions.money import sum_amount, zero_if_null
from tillbook.model import SALE_BUSINESS_KEY, STORE_PRODUCT_KEY, SNAPSHOTS, Tables
from tillbook.operators.grouping import aggregate, transform_by_key
from tillbook.operators.joins import union_by_name
from tillbook.sources.scratch import materialize


def union_shelf_events(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union sales and snapshots that have a non-null store, product and `day`. `is_count` marks snapshots."""
    sales_df = sales.selectExpr(
        *STORE_PRODUCT_KEY, "sale_dt AS day", "qty", "sale_price", "false AS is_count"
    )
    stock_df = snapshots.selectExpr(
        *STORE_PRODUCT_KEY, "snapshot_dt AS day", "stock_qty", "true AS is_count"
    )
    return union_by_name([sales_df, stock_df]).where(
        "store_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL"
    )


def shelf_days(t: Tables, like: Tables | None = None) -> DataFrame:
    """Return one row per shelf and day with a sale or snapshot. `stock_qty` is the daily maximum, if any.

    A preliminary job sizes the shuffle. If the facts are expensive to compute, pass similar tables as `like`
    for it to sample instead.
    """
    if t.shelf_days is not None:
        return t.shelf_days
    sizing_df = union_shelf_events(like.sales, like.snapshots) if like else None
    return aggregate(
        union_shelf_events(t.sales, t.snapshots),
        [*STORE_PRODUCT_KEY, "day"],
        *_daily_aggregates(),
        like=sizing_df,
    )


def _daily_aggregates() -> list[Column]:
    return [
        expr("count_if(NOT is_count) AS sales_rows"),
        expr("sum(qty) AS sold_qty"),
        sum_amount("qty", "sale_price").alias("revenue"),
        expr("count_if(is_count) AS snapshot_rows"),
        expr("max(stock_qty) AS stock_qty"),
    ]


def with_daily_aggregates(t: Tables, costed: bool = False) -> Tables:
    """Return the tables with `shelf_days` (without revenue) and `repeats` (duplicate keys) precomputed in one shuffle.

    If `costed` is set, also compute `costed_sales`. The shuffle then partitions by product so the cost join reuses it.
    """
    sales_df = t.sales.selectExpr(
        *STORE_PRODUCT_KEY,
        "sale_dt AS day",
        "qty",
        "sale_price",
        "promo_id",
        "false AS is_count",
    )
    stock_df = t.snapshots.selectExpr(
        *STORE_PRODUCT_KEY, "snapshot_dt AS day", "stock_qty", "true AS is_count"
    )

    def aggregate_events(events: DataFrame) -> DataFrame:
        # Emit each sale twice: once for its daily total and once, without its quantity, for its business key.
        exploded = events.withColumn(
            "by_key", expr("explode(if(is_count, array(false), array(false, true)))")
        )
        extra_keys = [
            expr(f"if(by_key, {column}, NULL) AS {column}")
            for column in ("sale_price", "promo_id")
        ]
        aggregated = (
            exploded.withColumn("qty", expr("if(by_key, NULL, qty)"))
            .groupBy(*STORE_PRODUCT_KEY, "day", "by_key", *extra_keys)
            .agg(
                *_daily_aggregates(),
                expr("sum(if(sale_price IS NULL, qty, NULL)) AS unpriced_qty"),
            )
            .where("NOT by_key OR sales_rows > 1")
        )
        if not costed:
            return aggregated.drop("revenue", "unpriced_qty")
        costs = t.products.selectExpr("product_id", "cost_price", "true AS is_known")
        return aggregated.join(costs.hint("shuffle_hash"), "product_id", "left")

    totals = materialize(
        transform_by_key(
            union_by_name([sales_df, stock_df]),
            ["product_id"] if costed else STORE_PRODUCT_KEY,
            aggregate_events,
        )
    )
    dup_sales = totals.where("by_key").withColumnsRenamed(
        {"day": "sale_dt", "sales_rows": "cnt"}
    )
    dup_snapshots = totals.where("snapshot_rows > 1").withColumnsRenamed(
        {"day": "snapshot_dt", "snapshot_rows": "cnt"}
    )
    duplicates = {SALE_BUSINESS_KEY: dup_sales, SNAPSHOTS.unique.columns: dup_snapshots}
    daily = totals.where("NOT by_key").dropna(subset=[*STORE_PRODUCT_KEY, "day"])
    return Tables(
        lambda table: t[table],
        daily.select(
            *STORE_PRODUCT_KEY,
            "day",
            "sales_rows",
            "sold_qty",
            "snapshot_rows",
            "stock_qty",
        ),
        {key: df.select(*key, "cnt") for key, df in duplicates.items()},
        _costed_sales(totals) if costed else None,
    )


def _costed_sales(totals: DataFrame) -> DataFrame:
    return totals.where("NOT by_key AND sales_rows > 0 AND is_known").selectExpr(
        *STORE_PRODUCT_KEY,
        "day AS sale_dt",
        "sold_qty AS total_qty",
        "sold_qty - ifnull(unpriced_qty, 0) AS priced_qty",
        "revenue",
        "cost_price",
    )


@contextmanager
def sharing_shelf_days(t: Tables) -> Iterator[Tables]:
    """Yield the tables with `shelf_days` cached, partitioned by shelf and sorted by shelf and day.

    Reports then need no further shuffle or sort for per-shelf windows. If an executor is lost, its
    cached partitions are recomputed from the fact tables.
    """
    daily = (
        shelf_days(t)
        .repartition(*STORE_PRODUCT_KEY)
        .sortWithinPartitions(*STORE_PRODUCT_KEY, "day")
        .persist()
    )
    try:
        daily.count()
        yield Tables(lambda table: t[table], shelf_days=daily)
    finally:
        daily.unpersist()


def join_daily_sales_and_stock(t: Tables) -> DataFrame:
    """Return shelf days with both sales and snapshots, reproducing the fan-out of a row-level inner join.

    A day with two snapshots therefore reports twice its `sold_qty`.
    """
    daily = shelf_days(t).where("sales_rows > 0 AND snapshot_rows > 0")
    return daily.selectExpr(
        *STORE_PRODUCT_KEY, "day", "sold_qty * snapshot_rows AS sold_qty", "stock_qty"
    )


def drop_incomplete_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots with a null in any attribute."""
    return snapshots.where(
        " AND ".join(f"{field.name} IS NOT NULL" for field in SNAPSHOTS.attributes)
    )


def daily_max_stock(snapshots: DataFrame) -> DataFrame:
    """Return the maximum `stock_qty` per shelf and `day`, ignoring incomplete snapshots."""
    complete_snapshots = drop_incomplete_snapshots(snapshots).withColumnRenamed(
        "snapshot_dt", "day"
    )
    return aggregate(
        complete_snapshots,
        [*STORE_PRODUCT_KEY, "day"],
        F.max("stock_qty").alias("stock_qty"),
    )


def latest_snapshot_aggregates() -> list[Column]:
    """Return aggregates for the latest `snapshot_dt` and its maximum `stock_qty`. Requires complete snapshots."""
    # Pack the date and quantity into one number, because ordering by a struct would force a sort-based aggregation.
    sort_key = expr("shiftleft(bigint(unix_date(snapshot_dt)), 32) + stock_qty")
    return [
        F.max("snapshot_dt").alias("snapshot_dt"),
        max_by("stock_qty", sort_key).alias("stock_qty"),
    ]


def shelf_window() -> WindowSpec:
    """Return a window partitioned by shelf and ordered by day."""
    return Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day")


def stock_ledger(daily: DataFrame) -> DataFrame:
    """Keep `shelf_days` with a sale or complete snapshot and add `sold_before`, the total units sold on prior days.

    `stock_qty` is null on days without a snapshot, and `sold_qty` is 0 on days without sales. The difference
    in `sold_before` between two days gives the units sold between them.
    """
    daily = daily.where("sales_rows > 0 OR stock_qty IS NOT NULL").withColumn(
        "sold_qty", zero_if_null("sold_qty")
    )
    running_window = shelf_window().rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "sold_before", F.sum("sold_qty").over(running_window) - col("sold_qty")
    )


def snapshot_deltas(daily: DataFrame) -> DataFrame:
    """Compare consecutive snapshots in `shelf_days` and add `movement`, the stock change not explained by sales."""

    def lag_by_shelf(column: str) -> Column:
        return lag(column).over(shelf_window())

    snapshot_days = stock_ledger(daily).where("stock_qty IS NOT NULL")
    intervals = snapshot_days.select(
        *STORE_PRODUCT_KEY,
        "day",
        lag_by_shelf("day").alias("prev_dt"),
        lag_by_shelf("stock_qty").alias("prev_stock"),
        "stock_qty",
        (col("sold_before") - lag_by_shelf("sold_before")).alias("sold_qty"),
    )
    return intervals.withColumn("movement", expr("sold_qty + stock_qty - prev_stock"))


def stock_on_hand(t: Tables, day: date, max_snapshot_age_days: int = 7) -> DataFrame:
    """Return closing stock on `day` for shelves with a snapshot in the `max_snapshot_age_days` ending on `day`.

    `on_hand` is the latest snapshot quantity minus sales on or after the snapshot date, floored at zero.
    `sold_28d` is the units sold in the 28 days ending on `day`.
    """
    age = datediff(date_literal(day), "day")
    start_date = day - timedelta(max(max_snapshot_age_days, 28))
    daily = shelf_days(t, like=t.during(start_date, day)).where(
        in_date_range("day", start_date, day)
    )
    last_snapshot_day = F.max(
        when(col("stock_qty").isNotNull() & (age < max_snapshot_age_days), col("day"))
    )
    remaining_stock = expr(
        "sum(if(day >= count_day, ifnull(stock_qty, 0) - ifnull(sold_qty, 0), 0))"
    )
    sold_28d = zero_if_null(F.sum(when(age < 28, col("sold_qty"))))
    return (
        daily.withColumn(
            "count_day", last_snapshot_day.over(Window.partitionBy(*STORE_PRODUCT_KEY))
        )
        .where("count_day IS NOT NULL")
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            greatest(remaining_stock, lit(0)).alias("on_hand"),
            sold_28d.alias("sold_28d"),
        )
    )
