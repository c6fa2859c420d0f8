"""Products ranked by revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank, when

from tillbook.functions.money import percentage
from tillbook.model import Tables
from tillbook.operators.numbering import dense_rank_descending, with_running_sum
from tillbook.operators.sorting import ascending
from tillbook.operators.totals import product_totals, shelf_totals, sums


def top_products_by_city(t: Tables, n: int = 3) -> DataFrame:
    """Return each city's top `n` products by revenue, including ties. Products are grouped by name and category."""
    product_revenue = (
        shelf_totals(t)
        .groupBy("city", "product_name", "category")
        .agg(*sums("revenue"))
    )
    # Filter on the rank before casting it, so each task keeps only its local top n before the shuffle by city.
    return (
        product_revenue.withColumn(
            "revenue_rank",
            rank().over(Window.partitionBy("city").orderBy(desc("revenue"))),
        )
        .where(col("revenue_rank") <= n)
        .withColumn("revenue_rank", col("revenue_rank").cast("bigint"))
        .orderBy(ascending("city", "revenue_rank", "product_name"))
    )


def product_rank_in_category(t: Tables) -> DataFrame:
    """Return the dense rank by revenue of each sold product name within its category."""
    product_revenue = (
        product_totals(t).groupBy("category", "product_name").agg(*sums("revenue"))
    )
    ranked = dense_rank_descending(
        product_revenue, "category", "revenue", "category_rank"
    )
    return ranked.orderBy(ascending("category", "category_rank", "product_name"))


def product_abc_classes(t: Tables, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Classify products with positive revenue by the cumulative revenue share of higher-ranked products.

    A product is in class A if that share is below `a_pct`, in B if it is below `b_pct`, and otherwise in C.
    """
    product_revenue = (
        product_totals(t).where("revenue > 0").select("product_id", "revenue")
    )
    ranked = with_running_sum(
        product_revenue, [desc("revenue"), "product_id"], "revenue"
    )
    preceding_revenue_x100 = (col("running_sum") - col("revenue")) * 100
    total = col("total")
    return ranked.select(
        "product_id",
        "revenue",
        col("position").alias("revenue_position"),
        percentage(col("running_sum"), total).alias("cumulative_pct"),
        when(preceding_revenue_x100 < total * a_pct, "A")
        .when(preceding_revenue_x100 < total * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
