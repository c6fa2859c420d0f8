"""Replenishment planning, using transfers of surplus stock between stores where possible."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, lead, when

from tillbook.model import Tables
from tillbook.operators.shelves import stock_on_hand


def replenishment_plan(
    t: Tables, day: date, target_days: int = 14, max_count_age_days: int = 7
) -> DataFrame:
    """Return the `units` of each product to send to each store for `target_days` of cover from the end of `day`.

    Units are transferred from stores in the same region whose stock exceeds their last 28 days of sales,
    matching the largest surplus to the largest shortfall first. Any remaining shortfall has a null
    `from_store_id` and must be ordered. Stores without a region can only order. Store-product pairs with
    no snapshot in the last `max_count_age_days` are excluded.
    """
    demand_expr = "greatest(sold_28d, 0)"
    imbalances = (
        stock_on_hand(t, day, max_count_age_days)
        .join(t.stores, "store_id")
        .join(t.products, "product_id", "semi")
        .withColumn(
            "need", expr(f"({demand_expr} * {target_days} + 27) div 28 - on_hand")
        )
        .withColumn("surplus", expr(f"if(region IS NULL, 0, on_hand - {demand_expr})"))
        .selectExpr(
            "region",
            "product_id",
            "store_id",
            "need > 0 AS receives",
            "greatest(need, surplus) AS units",
        )
        .where("units > 0")
    )

    # Separate running sums map shortfalls and surpluses to ranges on a shared axis. Each interval between
    # consecutive endpoints has at most one receiver and one sender, which avoids a pairwise join of stores.
    cumulative_window = Window.partitionBy("region", "product_id", "receives").orderBy(
        desc("units"), "store_id"
    )
    allocation_window = Window.partitionBy("region", "product_id").orderBy(desc("end"))
    store_id = col("store_id")
    is_receiver = col("receives")
    return (
        imbalances.withColumn("end", F.sum("units").over(cumulative_window))
        .select(
            "product_id",
            last(when(is_receiver, store_id), ignorenulls=True)
            .over(allocation_window)
            .alias("to_store_id"),
            last(when(~is_receiver, store_id), ignorenulls=True)
            .over(allocation_window)
            .alias("from_store_id"),
            (col("end") - lead("end", default=0).over(allocation_window)).alias(
                "units"
            ),
        )
        .where("to_store_id IS NOT NULL AND units > 0")
    )
