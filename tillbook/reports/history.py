"""Historical reports: daily store activity and weekly sell-through after product launch."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    last,
    lit,
    sequence,
    trunc,
)

from tillbook.functions.dates import date_literal
from tillbook.functions.money import sum_amount, zero_if_null, percentage
from tillbook.model import SALES, Tables
from tillbook.models.history import deduplicate_valid_sales
from tillbook.operators.grouping import transform_by_key
from tillbook.operators.joins import union_by_name
from tillbook.operators.shelves import shelf_window, shelf_days, stock_ledger
from tillbook.operators.totals import sums
from tillbook.sources.scratch import materialize


def store_history(
    t: Tables,
    store_id: int,
    product_id: int | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Return a store's sales and maximum stock per product and day, optionally filtered by product or date range.

    Rows are not validated or deduplicated. Those missing a product or date are grouped under null unless filtered out.
    """

    def apply_filters(df: DataFrame, day: str) -> DataFrame:
        df = df.where(col("store_id") == store_id)
        if product_id is not None:
            df = df.where(col("product_id") == product_id)
        if date_from:
            df = df.where(col(day) >= date_literal(date_from))
        if date_to:
            df = df.where(col(day) <= date_literal(date_to))
        return df.withColumnRenamed(day, "day_dt")

    def aggregate_daily(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("product_id", "day_dt").agg(
            expr("count_if(is_sale) AS sales_rows"),
            expr("count_if(NOT is_sale) AS snapshot_rows"),
            expr("sum(qty) AS units_sold"),
            sum_amount("qty", "sale_price").alias("revenue"),
            expr("max(stock_qty) AS stock_qty"),
        )

    sales_df = apply_filters(t.sales, "sale_dt").withColumn("is_sale", lit(True))
    snapshots_df = apply_filters(t.snapshots, "snapshot_dt").withColumn(
        "is_sale", lit(False)
    )
    events_df = union_by_name([sales_df, snapshots_df])
    # A single product has at most one group per day, but a whole store has nearly as many groups as input rows.
    return (
        transform_by_key(events_df, ["product_id"], aggregate_daily)
        if product_id is None
        else aggregate_daily(events_df)
    )


def store_and_main_shelf(
    t: Tables, store_id: int, date_from: date, date_to: date
) -> DataFrame:
    """Return the history of a store and of its product with the most snapshots.

    `lookup_kind` is 'store' for the store, 'shelf' for the product and 'shelf_period' for the product in the date range.
    """
    snapshots_df = t.snapshots.where(
        (col("store_id") == store_id) & col("product_id").isNotNull()
    )
    histories = {"store": store_history(t, store_id)}
    if (
        top_product := snapshots_df.groupBy("product_id")
        .count()
        .orderBy(desc("count"), "product_id")
        .first()
    ):
        histories["shelf"] = store_history(t, store_id, top_product.product_id)
        histories["shelf_period"] = store_history(
            t, store_id, top_product.product_id, date_from, date_to
        )
    return union_by_name(
        df.select(lit(kind).alias("lookup_kind"), "*") for kind, df in histories.items()
    )


def launch_sell_through(t: Tables, day: date) -> DataFrame:
    """Return cumulative units sold, remaining stock and sell-through per launch month, category and week since launch.

    A product launches on its first day with sales or stock and is included in each week completed by `day`.
    A store's remaining stock is its latest snapshot minus sales since then, or zero if it has no snapshot.
    """
    deltas_df = materialize(_weekly_changes(t, day))
    n_weeks = floor((datediff(date_literal(day), "launch") + 1) / 7)
    launch_weeks_df = deltas_df.where((col("week_no") == 1) & (n_weeks > 0))
    week_spine_df = launch_weeks_df.select(
        "launch", "category", explode(sequence(lit(1), n_weeks)).alias("week_no")
    )

    measures = ("n_products", "units_sold", "units_left")
    cumulative_window = Window.partitionBy("launch", "category").orderBy("week_no")
    units_sold = col("units_sold")
    units_remaining = col("units_left")
    return (
        union_by_name([deltas_df.where(col("week_no") <= n_weeks), week_spine_df])
        .groupBy("launch", "category", "week_no")
        .agg(*sums(*measures))
        .withColumns(
            {measure: F.sum(measure).over(cumulative_window) for measure in measures}
        )
        .groupBy(trunc("launch", "month").alias("launch_month"), "category", "week_no")
        .agg(*sums(*measures))
        .withColumn(
            "sell_through_pct", percentage(units_sold, units_sold + units_remaining)
        )
    )


def _weekly_changes(t: Tables, day: date) -> DataFrame:
    """Compute weekly deltas in product count, units sold and remaining stock per `launch` date and category.

    Summing deltas avoids forward-filling store-product or product rows into weeks with no activity.
    """
    cleaned_tables = t.replacing(SALES, deduplicate_valid_sales(t.sales, "sale_price"))
    daily_df = shelf_days(cleaned_tables, like=t).where(col("day") <= date_literal(day))
    cumulative_window = shelf_window().rowsBetween(Window.unboundedPreceding, 0)
    units_supplied = last(expr("stock_qty + sold_before"), ignorenulls=True).over(
        cumulative_window
    )
    units_remaining = greatest(units_supplied - expr("sold_before + sold_qty"), lit(0))
    first_active_day = expr("min(if(units_sold > 0 OR stock_qty > 0, day, NULL))")
    return (
        stock_ledger(daily_df)
        .withColumn("left", units_remaining)
        .withColumn(
            "units_left", col("left") - zero_if_null(lag("left").over(shelf_window()))
        )
        .groupBy("product_id", "day")
        .agg(
            expr("sum(sold_qty) AS units_sold"),
            *sums("units_left"),
            expr("max(stock_qty) AS stock_qty"),
        )
        .withColumn("launch", first_active_day.over(Window.partitionBy("product_id")))
        .where("day >= launch")
        .join(t.products, "product_id")
        .groupBy(
            "launch", "category", expr("datediff(day, launch) div 7 + 1 AS week_no")
        )
        .agg(
            expr("count_if(day = launch) AS n_products"),
            *sums("units_sold", "units_left"),
        )
    )
