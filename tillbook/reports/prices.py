"""Price reports. There is no price list table, so prices are derived from sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lag, last, lead, when

from tillbook.functions.dates import month_start
from tillbook.functions.money import zero_if_null, percentage, ratio
from tillbook.model import SALES, STORE_PRODUCT_KEY, Tables
from tillbook.operators.joins import union_by_name
from tillbook.operators.shelves import shelf_window
from tillbook.operators.totals import product_totals, sales_totals, sums
from tillbook.operators.usual_prices import (
    is_mistyped,
    compute_median_prices,
    with_median_price,
)
from tillbook.sources.scratch import materialize


def _paid_sales(t: Tables) -> DataFrame:
    """Return sales with a non-null date, store and product, and a positive quantity and price."""
    return t.sales.where(
        "sale_dt IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND qty > 0 AND sale_price > 0"
    )


def _regular_prices(t: Tables) -> DataFrame:
    """Return the `regular_price` per store, product and day, where it can be inferred.

    All non-promotional sales that day must have the same price, and it must match the previous or next
    such day. This prevents a mistyped price from being treated as a price change.
    """
    daily_prices = (
        _paid_sales(t)
        .where("promo_id IS NULL")
        .groupBy(*STORE_PRODUCT_KEY, col("sale_dt").alias("day"))
        .agg(
            F.min("sale_price").alias("regular_price"),
            F.max("sale_price").alias("highest"),
        )
        .where("regular_price = highest")
    )
    price = col("regular_price")
    is_confirmed = (lag(price).over(shelf_window()) == price) | (
        lead(price).over(shelf_window()) == price
    )
    return (
        daily_prices.withColumn("confirmed", is_confirmed)
        .where("confirmed")
        .select(*STORE_PRODUCT_KEY, "day", price)
    )


def price_history(t: Tables) -> DataFrame:
    """Return one row per store, product and regular price period, with `change_pct` from the previous period.

    A period starts on the first day its price is observed and lasts until the next period starts.
    `valid_to` is null for the current period.
    """
    price = col("regular_price")
    old_price = col("old_price")
    daily_prices = _regular_prices(t).withColumn(
        "old_price", lag(price).over(shelf_window())
    )
    return daily_prices.where(~price.eqNullSafe(old_price)).select(
        *STORE_PRODUCT_KEY,
        col("day").alias("valid_from"),
        date_sub(lead("day").over(shelf_window()), 1).alias("valid_to"),
        price,
        percentage(price - old_price, old_price).alias("change_pct"),
    )


def realized_discounts(t: Tables) -> DataFrame:
    """Compare the realized discount with the declared `discount_pct` for each promotion with sales.

    Each sale is compared with the latest regular price for its store and product as of the sale date.
    `compared_rows` counts the sales that have such a price, `regular_value` is their value at that price,
    and `discount_given` is that value minus their revenue. `mistyped_rows` counts the sales flagged by
    `mistyped_prices`, which are excluded from the comparison.
    """
    promo_sales = with_median_price(
        _paid_sales(t).where("promo_id IS NOT NULL"), compute_median_prices(t.sales)
    )
    daily_sales = sales_totals(
        promo_sales,
        *STORE_PRODUCT_KEY,
        col("sale_dt").alias("day"),
        "promo_id",
        is_mistyped().alias("mistyped"),
    )
    as_of_window = shelf_window().rangeBetween(Window.unboundedPreceding, 0)
    last_regular_price = last("regular_price", ignorenulls=True).over(as_of_window)
    totals = (
        union_by_name([daily_sales, _regular_prices(t)])
        .withColumn("regular_price", when(~col("mistyped"), last_regular_price))
        .groupBy("promo_id")
        .agg(
            *sums("sales_rows"),
            expr("sum(if(mistyped, sales_rows, 0)) AS mistyped_rows"),
            expr("sum(if(regular_price IS NULL, 0, sales_rows)) AS compared_rows"),
            expr("sum(total_qty * regular_price) AS regular_value"),
            expr("sum(total_qty * regular_price - revenue) AS discount_given"),
        )
    )
    declared_discounts = t.promotions.select("promo_id", "promo_name", "discount_pct")
    realized_pct = percentage(col("discount_given"), col("regular_value"))
    return declared_discounts.join(totals, "promo_id").withColumn(
        "realized_pct", realized_pct
    )


def revenue_bridge(t: Tables) -> DataFrame:
    """Decompose each category's month-on-month revenue change into four components that sum to it exactly.

    For a product sold in both calendar months, `volume_effect` is its change in units at the previous
    month's average price, and `price_effect` is the remainder. Products sold in only one of the months
    count toward `new_products` or `dropped_products`. A category that stops selling gets a final row with
    zero revenue, unless that row would fall after the chain's last month with sales.
    """
    monthly_totals = product_totals(
        t.replacing(SALES, _paid_sales(t)), month_start("sale_dt")
    )
    # Emit each row for its own month and as the next month's baseline, so dropped products also get a row.
    stack_expr = """stack(2, month_dt, total_qty, revenue, NULL, NULL,
                     add_months(month_dt, 1), NULL, NULL, total_qty, revenue)
               AS (month_dt, units, revenue, prev_units, prev_revenue)"""
    products = (
        monthly_totals.selectExpr("product_id", "category", stack_expr)
        .groupBy("month_dt", "category", "product_id")
        .agg(*sums("units", "revenue", "prev_units", "prev_revenue"))
    )
    revenue = col("revenue")
    prev_revenue = col("prev_revenue")
    revenue_at_prev_price = ratio(col("units") * prev_revenue, col("prev_units"))
    measures = {
        "prev_revenue": prev_revenue,
        "volume_effect": revenue_at_prev_price - prev_revenue,
        "price_effect": revenue - revenue_at_prev_price,
        "new_products": when(prev_revenue.isNull(), revenue),
        "dropped_products": when(revenue.isNull(), -prev_revenue),
        "revenue": revenue,
    }
    aggregates = [
        zero_if_null(F.sum(measure)).alias(name) for name, measure in measures.items()
    ]
    bridge = materialize(products.groupBy("month_dt", "category").agg(*aggregates))
    return bridge.where(col("month_dt") < bridge.agg(F.max("month_dt")).scalar())
