"""Median price per product, used to distinguish data entry errors from markdowns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, log

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

# This ratio is larger than the deepest markdown but smaller than the error from a misplaced decimal point.
TYPO_FACTOR = 8


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Return the exact lower median of positive sale prices per `product_id` as `usual_price`.

    A histogram of a few thousand log-scale buckets, each 0.5% wide, locates the median. Only the distinct
    prices in that bucket are then sorted, so no task has to sort all of a best seller's sales lines.
    """
    counts = (
        sales.where("sale_price > 0 AND product_id IS NOT NULL")
        .groupBy("product_id", "sale_price")
        .count()
    )
    prices = materialize(counts).withColumn("band", floor(200 * log("sale_price")))
    product_window = Window.partitionBy("product_id")
    preceding_count = F.sum("in_band").over(product_window.orderBy("band")) - col(
        "in_band"
    )
    median_buckets = (
        prices.groupBy("product_id", "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn(
            "rank", ceil(F.sum("in_band").over(product_window) / 2) - preceding_count
        )
        .where("rank BETWEEN 1 AND in_band")
    )
    bucket_window = Window.partitionBy("product_id", "band").orderBy("sale_price")
    return materialize(
        prices.join(median_buckets, ["product_id", "band"])
        .withColumn("reached", F.sum("count").over(bucket_window) >= col("rank"))
        .where("reached")
        .groupBy("product_id")
        .agg(F.min("sale_price").alias("usual_price"))
    )


def with_median_price(sales: DataFrame, median_prices: DataFrame) -> DataFrame:
    """Add each product's `usual_price` to `sales`, or null if the product never sold at a positive price."""
    return lookup(sales, median_prices, "product_id", "left")


def is_mistyped(price: str = "sale_price", factor: int = TYPO_FACTOR) -> Column:
    """Check whether a positive price is above `usual_price * factor` or below `usual_price / factor`."""
    return expr(
        f"({price} > {factor} * usual_price OR {price} > 0 AND {factor} * {price} < usual_price) IS TRUE"
    )
