"""Promotion sales and profit reports. Sales are attributed by `promo_id`, regardless of the sale date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, unix_date, when

from tillbook.functions.money import (
    sum_amount,
    margin_pct,
    zero_if_null,
    percentage,
    ratio,
)
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.totals import sales_totals, sums

# Label for sales without a promotion: "no promo" in Russian.
NO_PROMO = "Без промо"

PROMO_MEASURES = ("sales_rows", "units_sold", "revenue")


def with_promo_name(
    totals: DataFrame, promotions: DataFrame, no_promo_label: str
) -> DataFrame:
    """Add `promo_name` by joining on `promo_id`, defaulting to `no_promo_label` if unmatched or null."""
    joined = totals.join(
        promotions.select("promo_id", "promo_name"), "promo_id", "left"
    )
    return joined.withColumn("promo_name", coalesce("promo_name", lit(no_promo_label)))


def _promo_name_totals(
    t: Tables, no_promo_label: str, **extra_aggregates: Column
) -> DataFrame:
    totals_by_id = sales_totals(
        t.sales, "promo_id", **extra_aggregates
    ).withColumnRenamed("total_qty", "units_sold")
    grouped_by_name = with_promo_name(
        totals_by_id, t.promotions, no_promo_label
    ).groupBy("promo_name")
    return grouped_by_name.agg(*sums(*PROMO_MEASURES, *extra_aggregates)).orderBy(
        desc("revenue")
    )


def promo_summary(t: Tables, no_promo_label: str = NO_PROMO) -> DataFrame:
    """Return line count, units and revenue per promotion name. Each sales line is counted exactly once."""
    return _promo_name_totals(t, no_promo_label)


def promo_effectiveness(t: Tables, no_promo_label: str = NO_PROMO) -> DataFrame:
    """Return `promo_summary` with the average sale price, not weighted by quantity."""
    totals = _promo_name_totals(
        t,
        no_promo_label,
        price_sum=sum_amount("1", "sale_price"),
        prices=count("sale_price"),
    )
    return totals.withColumn(
        "avg_sale_price", ratio(col("price_sum"), col("prices"))
    ).drop("price_sum", "prices")


def city_promo_revenue(t: Tables, no_promo_label: str = NO_PROMO) -> DataFrame:
    """Return revenue per city and promotion name, including sales without a promotion."""
    totals_by_id = sales_totals(t.sales, "store_id", "promo_id").join(
        t.stores, "store_id"
    )
    named_totals = with_promo_name(totals_by_id, t.promotions, no_promo_label)
    return (
        named_totals.groupBy("city", "promo_name")
        .agg(*sums("revenue"))
        .orderBy(desc("revenue"))
    )


def promo_profitability(t: Tables) -> DataFrame:
    """Return profit and margin per promotion and category, with the category's non-promotional margin."""
    sales_with_cost = lookup(
        t.sales, t.products.select("product_id", "category", "cost_price"), "product_id"
    )
    totals = sales_totals(
        sales_with_cost,
        "promo_id",
        "category",
        gross_profit=sum_amount("qty", "sale_price - cost_price"),
        rows_below_cost=expr("count_if(sale_price < cost_price)"),
    )
    regular_margin = F.max(expr("if(promo_id IS NULL, margin_pct, NULL)")).over(
        Window.partitionBy("category")
    )
    return (
        totals.join(
            t.promotions.selectExpr("promo_id", "true AS known"), "promo_id", "left"
        )
        .where("known OR promo_id IS NULL")
        .select("promo_id", "category", "revenue", "gross_profit", "rows_below_cost")
        .withColumn("margin_pct", margin_pct())
        .withColumn("regular_margin_pct", regular_margin)
        .where("promo_id IS NOT NULL")
    )


def promoted_shelves(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return the distinct store-product pairs sold under each promotion while it was active, with its dates."""
    promo_sales = sales.where(
        "promo_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return (
        lookup(
            promo_sales, promotions.select("promo_id", "start_dt", "end_dt"), "promo_id"
        )
        .where("sale_dt BETWEEN start_dt AND end_dt")
        .select("promo_id", *STORE_PRODUCT_KEY, "start_dt", "end_dt")
        .distinct()
    )


def promo_uplift(t: Tables) -> DataFrame:
    """Compare sales during each promotion with the immediately preceding period of the same length.

    Both periods include all sales of the promoted store-product pairs. Their totals are differences of
    running totals at three boundary dates per promotion, which avoids row explosion when many promotions
    overlap for the same store and product.
    """
    boundaries = (
        promoted_shelves(t.sales, t.promotions)
        .selectExpr(
            "promo_id",
            *STORE_PRODUCT_KEY,
            "unix_date(start_dt) - 1L AS eve",
            "bigint(unix_date(end_dt)) AS last",
        )
        .selectExpr(
            "promo_id",
            *STORE_PRODUCT_KEY,
            "stack(3, 'outset', 2 * eve - last, 'eve', eve, 'end', last) AS (reading, day)",
        )
    )
    valid_sales = t.sales.dropna(subset=[*STORE_PRODUCT_KEY, "sale_dt"])
    daily_sales = sales_totals(
        valid_sales, *STORE_PRODUCT_KEY, unix_date("sale_dt").alias("day")
    )
    cumulative_window = (
        Window.partitionBy(*STORE_PRODUCT_KEY)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    running_totals = union_by_name([daily_sales, boundaries]).select(
        "promo_id",
        "reading",
        zero_if_null(F.sum("total_qty").over(cumulative_window)).alias("units"),
        zero_if_null(F.sum("revenue").over(cumulative_window)).alias("revenue"),
    )

    def sum_between(measure: str, start: str, end: str) -> Column:
        return expr(
            f"sum(CASE reading WHEN '{end}' THEN {measure} WHEN '{start}' THEN -{measure} END)"
        )

    units_during = col("units_during")
    units_before = col("units_before")
    return (
        running_totals.where("reading IS NOT NULL")
        .groupBy("promo_id")
        .agg(
            expr("count_if(reading = 'end') AS n_shelves"),
            sum_between("units", "eve", "end").alias("units_during"),
            sum_between("revenue", "eve", "end").alias("revenue_during"),
            sum_between("units", "outset", "eve").alias("units_before"),
            sum_between("revenue", "outset", "eve").alias("revenue_before"),
        )
        .withColumn(
            "uplift_pct",
            when(
                units_before > 0, percentage(units_during - units_before, units_before)
            ),
        )
    )
