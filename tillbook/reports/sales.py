"""Revenue, profit and margin by store, city, category and product.

Revenue is quantity times the price paid, which already includes any promotional discount. Profit
uses each product's current cost. Each report joins only the dimension tables it needs and drops
unmatched sales, so totals can differ between reports; `revenue_reconciliation` in
`tillbook.quality` quantifies the differences. Sums skip rows with a null operand.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    grouping,
    lit,
    max_by,
    rank,
    when,
)

from tillbook.functions.dates import month_start, in_date_range
from tillbook.functions.money import (
    sum_amount,
    margin_pct,
    zero_if_null,
    percentage,
    ratio,
)
from tillbook.functions.parsing import parse
from tillbook.model import (
    STAGING_TABLES,
    PRICE,
    PRODUCTS,
    SALES,
    STORE_PRODUCT_KEY,
    Tables,
)
from tillbook.operators.joins import lookup
from tillbook.operators.sorting import ascending, sort_listing
from tillbook.operators.totals import (
    gross_profit,
    product_totals,
    sales_totals,
    shelf_totals,
    sums,
)
from tillbook.reports.stock import LOW_STOCK

MEASURES = ("total_qty", "revenue", "gross_profit")


def store_day_totals(t: Tables) -> DataFrame:
    """Return the unsorted rows of `daily_store_sales`."""
    if t.costed_sales is None:
        # A store-product pair has only one or two rows a day, so pre-aggregating by product would just add a shuffle.
        sales_with_cost = lookup(
            t.sales, t.products.select("product_id", "cost_price"), "product_id"
        )
        daily_totals = sales_totals(
            sales_with_cost,
            "sale_dt",
            "store_id",
            gross_profit=sum_amount("qty", "sale_price - cost_price"),
        )
    else:
        sales_with_cost = t.costed_sales.withColumn("gross_profit", gross_profit())
        daily_totals = sales_with_cost.groupBy("sale_dt", "store_id").agg(
            *sums(*MEASURES)
        )
    return daily_totals.join(t.stores, "store_id").select(
        "sale_dt", "store_id", "store_name", "city", *MEASURES
    )


def daily_store_sales(t: Tables) -> DataFrame:
    """Return units, revenue and gross profit per store and day. Undated sales form one row per store."""
    return store_day_totals(t).orderBy(ascending("sale_dt", "store_id"))


def shelf_month_totals(t: Tables) -> DataFrame:
    """Return the unsorted rows of `monthly_sales`."""
    return shelf_totals(t, month_start("sale_dt")).select(
        "month_dt",
        "store_id",
        "city",
        "product_id",
        "product_name",
        "category",
        *MEASURES
    )


def sort_monthly_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.orderBy(
        ascending("month_dt", "city", "product_name", *STORE_PRODUCT_KEY)
    )


def monthly_sales(t: Tables) -> DataFrame:
    """Return units, revenue and gross profit per month, store and product. Undated sales have a null month."""
    return sort_monthly_rollup(shelf_month_totals(t))


def store_category_profit(t: Tables, date_from: date, date_to: date) -> DataFrame:
    """Return units, revenue and gross profit per store and category for an inclusive date range."""
    filtered_tables = t.replacing(
        SALES, t.sales.where(in_date_range("sale_dt", date_from, date_to))
    )
    totals = (
        shelf_totals(filtered_tables)
        .groupBy("store_id", "city", "category")
        .agg(*sums(*MEASURES))
    )
    return totals.orderBy(desc("revenue"))


def store_revenue(
    t: Tables, store_id: int | None, date_from: date | None, date_to: date | None
) -> DataFrame:
    """Return one store's revenue for each day with sales in a date range, or no rows if an argument is None."""
    store_sales = t.sales.where(
        (col("store_id") == lit(store_id))
        & in_date_range("sale_dt", date_from, date_to)
    )
    return (
        sales_totals(store_sales, "sale_dt")
        .select("sale_dt", "revenue")
        .orderBy("sale_dt")
    )


def category_revenue_share(t: Tables) -> DataFrame:
    """Return each category's revenue and percentage share of the total. The share is null if the total is zero."""
    category_revenue = product_totals(t).groupBy("category").agg(*sums("revenue"))
    with_total = category_revenue.withColumn(
        "total", category_revenue.agg(F.sum("revenue")).scalar()
    )
    share = percentage(col("revenue"), col("total")).alias("revenue_share_pct")
    return with_total.select("category", "revenue", share).orderBy(desc("revenue"))


def product_margin(t: Tables) -> DataFrame:
    """Return revenue, cost, gross profit and margin per SKU, product name and category."""
    return sort_listing(
        product_totals(t)
        .withColumn("cost_total", expr("total_qty * cost_price"))
        .groupBy("sku", "product_name", "category")
        .agg(*sums("revenue", "cost_total", "gross_profit"))
        .withColumn("margin_pct", margin_pct()),
        desc("gross_profit"),
    )


def city_avg_receipt(t: Tables) -> DataFrame:
    """Return line count, revenue and average line value per city.

    Sales have no basket ID, so each line is treated as a receipt.
    """
    store_totals = sales_totals(t.sales, "store_id").join(t.stores, "store_id")
    city_totals = store_totals.groupBy("city").agg(
        *sums("sales_rows", "revenue", "valued_rows")
    )
    avg_receipt = ratio(col("revenue"), col("valued_rows")).alias("avg_receipt")
    return city_totals.select("city", "sales_rows", "revenue", avg_receipt).orderBy(
        desc("revenue")
    )


def drop_undated_sales(t: Tables) -> Tables:
    """Return a copy of the tables without sales that have a null `sale_dt`."""
    return t.replacing(SALES, t.sales.where("sale_dt IS NOT NULL"))


def _store_month_totals(t: Tables) -> DataFrame:
    store_product_totals = product_totals(
        drop_undated_sales(t),
        "store_id",
        month_start("sale_dt"),
        promo_rows=count("promo_id"),
    )
    monthly_totals = store_product_totals.groupBy("month_dt", "store_id").agg(
        *sums(*MEASURES, "sales_rows", "promo_rows")
    )
    return monthly_totals.join(t.stores, "store_id")


def region_city_store_totals(t: Tables) -> DataFrame:
    """Return monthly totals per store, rolled up to city, region and chain level.

    `level` distinguishes the nulls in subtotal rows from a store whose region or city is null.
    """
    level = (
        when(grouping("region") == 1, "chain")
        .when(grouping("city") == 1, "region")
        .when(grouping("store_id") == 1, "city")
        .otherwise("store")
    )
    return (
        _store_month_totals(t)
        .rollup("month_dt", "region", "city", "store_id")
        .agg(level.alias("level"), *sums(*MEASURES))
        .where("month_dt IS NOT NULL")
        .select("month_dt", "level", "region", "city", "store_id", *MEASURES)
    )


def store_monthly_scorecard(t: Tables, threshold: int = LOW_STOCK) -> DataFrame:
    """Return monthly KPIs per store: revenue, margin, share of promoted lines, city rank and low-stock product count."""
    low_stock_counts = (
        t.snapshots.where(col("stock_qty") <= threshold)
        .select(month_start("snapshot_dt"), *STORE_PRODUCT_KEY)
        .distinct()
        .join(t.products.select("product_id"), "product_id")
        .groupBy("month_dt", "store_id")
        .agg(count("*").alias("ran_low"))
    )
    city_window = Window.partitionBy("month_dt", "city").orderBy(desc("revenue"))
    store_metrics = _store_month_totals(t).join(
        low_stock_counts, ["month_dt", "store_id"], "left"
    )
    return store_metrics.select(
        "month_dt",
        "store_id",
        "city",
        "revenue",
        "gross_profit",
        margin_pct().alias("margin_pct"),
        percentage(col("promo_rows"), col("sales_rows")).alias("promo_rows_pct"),
        rank().over(city_window).cast("bigint").alias("city_rank"),
        zero_if_null("ran_low").alias("low_stock_products"),
    )


def restate_profit_after_cost_change(t: Tables) -> DataFrame:
    """Compare monthly profit per category at current costs and at the costs staged in `incoming_products`.

    Costs are not versioned, so loading a new cost changes all historical profit. A product's new cost comes
    from the last staged row with its SKU and a valid cost, even if other fields in that row are invalid.
    """
    new_costs = (
        t[STAGING_TABLES[PRODUCTS]]
        .select("line_id", "sku", parse(col("cost_price"), PRICE).alias("new_cost"))
        .where("new_cost >= 0")
        .groupBy("sku")
        .agg(max_by("new_cost", "line_id").alias("new_cost"))
    )
    tables_with_new_costs = t.replacing(
        PRODUCTS, lookup(t.products, new_costs, "sku", "left")
    )
    return (
        shelf_totals(tables_with_new_costs, month_start("sale_dt"))
        .groupBy("month_dt", "category")
        .agg(
            F.sum("gross_profit").alias("profit_before"),
            F.sum(gross_profit("coalesce(new_cost, cost_price)")).alias("profit_after"),
        )
        .withColumn("profit_change", expr("profit_after - profit_before"))
    )
