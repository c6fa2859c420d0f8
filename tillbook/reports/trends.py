"""Revenue trend reports. All windows run over daily or monthly aggregates, so the date range bounds their size."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    size,
    sort_array,
    unix_date,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.functions.money import zero_if_null, percentage
from tillbook.model import Tables
from tillbook.operators.sorting import ascending
from tillbook.operators.totals import sales_totals, shelf_totals, sums
from tillbook.reports.sales import drop_undated_sales


def _daily_city_revenue(t: Tables) -> DataFrame:
    daily_store_df = sales_totals(t.sales, "sale_dt", "store_id").join(
        t.stores, "store_id"
    )
    return daily_store_df.groupBy("sale_dt", "city").agg(*sums("revenue"))


def _city_window() -> WindowSpec:
    return Window.partitionBy("city").orderBy(ascending("sale_dt"))


def running_revenue(t: Tables) -> DataFrame:
    """Return daily and cumulative revenue per city. Null dates sort last, so the last row holds the city's total."""
    cumulative_window = _city_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        _daily_city_revenue(t)
        .withColumn("running_revenue", F.sum("revenue").over(cumulative_window))
        .withColumnRenamed("revenue", "daily_revenue")
        .orderBy(ascending("city", "sale_dt"))
    )


def revenue_delta(t: Tables) -> DataFrame:
    """Return each city's revenue change since its previous day with sales, which may not be the day before."""
    return (
        _daily_city_revenue(t)
        .withColumn("prev_revenue", lag("revenue").over(_city_window()))
        .withColumn("revenue_delta", col("revenue") - zero_if_null("prev_revenue"))
        .orderBy(ascending("city", "sale_dt"))
    )


def category_monthly_growth(t: Tables) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per city, category and calendar month."""
    grouped = shelf_totals(drop_undated_sales(t), month_start("sale_dt")).groupBy(
        "month_dt", "city", "category"
    )
    month_window = Window.partitionBy("city", "category").orderBy(
        expr("year(month_dt) * 12 + month(month_dt)")
    )

    def lagged_revenue(n_months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-n_months, -n_months))

    def growth_pct(baseline: Column) -> Column:
        return when(baseline > 0, percentage(col("revenue") - baseline, baseline))

    return (
        grouped.agg(*sums("revenue"))
        .withColumns(
            {
                "prev_month_revenue": lagged_revenue(1),
                "prev_year_revenue": lagged_revenue(12),
            }
        )
        .withColumn("mom_pct", growth_pct(col("prev_month_revenue")))
        .withColumn("yoy_pct", growth_pct(col("prev_year_revenue")))
    )


def city_revenue_anomalies(
    t: Tables, lookback_days: int = 28, min_history: int = 14, factor: int = 2
) -> DataFrame:
    """Return the days on which a city's revenue is above baseline * `factor` or below baseline / `factor`.

    The baseline is the rolling median over days with sales in the preceding `lookback_days`, so one
    mistyped price does not mask later anomalies. At least `min_history` such days are required.
    """
    daily_df = _daily_city_revenue(t).dropna()
    lookback_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("sale_dt"))
        .rangeBetween(-lookback_days, -1)
    )
    middle_pair_sum = expr(
        "history[int((history_days - 1) div 2)] + history[int(history_days div 2)]"
    )
    median = (middle_pair_sum.cast("decimal(36,2)") * Decimal("0.5")).cast(
        "decimal(38,3)"
    )
    revenue = col("revenue")
    baseline = col("usual_revenue")
    return (
        daily_df.withColumn(
            "history", sort_array(collect_list("revenue").over(lookback_window))
        )
        .withColumn("history_days", size("history").cast("bigint"))
        .withColumn(
            "usual_revenue", when(col("history_days") >= max(min_history, 1), median)
        )
        .withColumn(
            "direction",
            when(revenue > baseline * factor, "spike").when(
                revenue * factor < baseline, "drop"
            ),
        )
        .where("usual_revenue > 0 AND direction IS NOT NULL")
        .select(
            "city", "sale_dt", "revenue", "history_days", "usual_revenue", "direction"
        )
    )
