"""Approximate city metrics with stated error bounds: distinct products, line amount quantiles and best sellers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tillbook.functions.dates import month_start, in_date_range
from tillbook.functions.money import MONEY_TYPE, cents_sql
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.operators.joins import lookup
from tillbook.operators.totals import sales_totals, shelf_totals, sums

# Name of the warehouse table that stores the output of `product_sketches`.
SKETCHES = "product_sketches"

# 2^14 buckets give a standard error of 0.8%, so an error of 5% is extremely unlikely.
_SKETCH_BITS = 14

# A quantile's rank error is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Up to this quantity, a line amount in cents is exactly representable as a double at any price.
_ORDINARY_QTY = 9000


def product_sketches(t: Tables) -> DataFrame:
    """Return `sales_rows` and a HyperLogLog `sketch` of products sold per city and month."""
    sales_df = t.sales.where("sale_dt IS NOT NULL AND product_id IS NOT NULL")
    monthly_totals_df = sales_totals(
        sales_df, month_start("sale_dt"), *STORE_PRODUCT_KEY
    ).join(t.stores, "store_id")
    sketch = hll_sketch_agg("product_id", _SKETCH_BITS).alias("sketch")
    return monthly_totals_df.groupBy("city", "month_dt").agg(
        *sums("sales_rows"), sketch
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        *sums("sales_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("products_sold"),
    ]


def products_sold(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct products sold per city and `period`: each month (YYYY-MM) and overall ('all')."""
    period = explode(array(date_format("month_dt", "yyyy-MM"), lit("all")))
    return (
        sketches_df.withColumn("period", period)
        .groupBy("city", "period")
        .agg(*_sketch_merge_aggregates())
    )


def products_sold_between(
    sketches_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct products sold per city over a range of months, using only the sketches."""
    in_range_df = sketches_df.where(
        in_date_range("month_dt", first_month.replace(day=1), last_month)
    )
    return in_range_df.groupBy("city").agg(*_sketch_merge_aggregates())


def receipt_quantiles(t: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sales line amounts per city and month.

    Each result is an actual line amount, with a rank error of at most 0.1% of the group's row count.
    """
    sales_df = t.sales.where(
        "sale_dt IS NOT NULL AND qty IS NOT NULL AND sale_price IS NOT NULL"
    )
    amounts_df = lookup(
        sales_df, t.stores.select("store_id", "city"), "store_id"
    ).select(
        "city",
        month_start("sale_dt"),
        "qty",
        "sale_price",
        expr(f"double(qty) * {cents_sql('sale_price')} AS cents"),
    )
    approx_quantiles = percentile_approx(
        "cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles_df = (
        amounts_df.groupBy("city", "month_dt")
        .agg(count("*").alias("sales_rows"), approx_quantiles.alias("estimates"))
        .select(
            "city",
            "month_dt",
            "sales_rows",
            posexplode("estimates").alias("position", "cents"),
        )
    )

    # The quantile summary stores doubles, so look up the exact amount for lines large enough to lose precision.
    join_key = struct("city", "month_dt", "cents").alias("line")
    large_amounts_df = (
        amounts_df.where(~col("qty").between(-_ORDINARY_QTY, _ORDINARY_QTY))
        .groupBy(join_key)
        .agg(expr("min(qty * sale_price) AS exact"))
    )
    amount = expr("coalesce(exact, CAST(cents AS DECIMAL(30, 0)) * 0.01BD)").cast(
        MONEY_TYPE
    )
    pivot_exprs = [
        F.max(when(col("position") == index, amount)).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    joined_df = quantiles_df.select("*", join_key).join(
        large_amounts_df, "line", "left"
    )
    return joined_df.groupBy("city", "month_dt", "sales_rows").agg(*pivot_exprs)


def best_sellers(t: Tables, min_share: float = 0.0015) -> DataFrame:
    """Return product names that appear on at least `min_share` of a city's sales lines.

    Names are only available after joining to products. Pre-aggregating by store and product reduces
    the data as much as a frequent-items sketch would after the join, so `est_rows` is an exact count.
    """
    totals_df = shelf_totals(t).where("city IS NOT NULL AND product_name IS NOT NULL")
    name_counts_df = totals_df.groupBy("city", "product_name").agg(
        F.sum("sales_rows").alias("est_rows")
    )
    city_counts_df = name_counts_df.groupBy("city").agg(
        F.sum("est_rows").alias("city_rows")
    )
    frequent_df = name_counts_df.join(city_counts_df, "city").where(
        col("est_rows") >= col("city_rows") * min_share
    )
    return frequent_df.select("city", "product_name", "city_rows", "est_rows")
