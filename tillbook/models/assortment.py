"""Recommend products that a store has never carried but that sell well in similar stores."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tillbook.functions.dates import in_date_range
from tillbook.functions.money import MONEY_TYPE
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.models.history import deduplicate_valid_sales
from tillbook.models.segments import store_segments
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.numbering import with_row_number
from tillbook.operators.totals import sales_totals
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize


def assortment_recommendations(
    t: Tables, day: date, per_store: int = 10, recent_days: int = 56, min_peers: int = 2
) -> DataFrame:
    """Return the top `per_store` new products for each store, based on sales in its segment.

    `peer_share_pct` is the product's share of recent revenue across the `peer_stores` that sell it, which
    normalizes for store size. The share is smoothed by adding one peer with no sales, so a product selling
    in two stores ranks below one selling equally well in twenty. `expected_revenue` applies that share to
    the store's own revenue in the `recent_days` ending on `day`.
    """
    steps = [
        partial(store_segments, t),
        partial(_recent_store_product_revenue, t, day, recent_days),
    ]
    segments, recent_revenue = run_concurrently(t.sales.sparkSession, steps)
    store_revenue = recent_revenue.groupBy("store_id").agg(
        F.sum("revenue").alias("store_revenue")
    )
    stores = materialize(
        store_revenue.join(segments.select("store_id", "segment_id"), "store_id")
    )
    scores = (
        lookup(recent_revenue, stores, "store_id")
        .groupBy("segment_id", "product_id")
        .agg(
            expr("count(*) AS peer_stores"),
            expr(
                "double(sum(revenue)) / double(sum(store_revenue)) * count(*) / (count(*) + 1) AS share"
            ),
        )
        .where(col("peer_stores") >= min_peers)
    )
    ranking = with_row_number(
        scores, ["segment_id", desc("share"), "product_id"], "position"
    )
    carried = union_by_name(
        [t.sales.select(*STORE_PRODUCT_KEY), t.snapshots.select(*STORE_PRODUCT_KEY)]
    ).distinct()
    return (
        _top_n_not_carried(ranking, stores, carried, per_store)
        .join(t.products, "product_id")
        .join(stores.drop("segment_id"), "store_id")
        .select(
            "store_id",
            "segment_id",
            "suggestion_rank",
            "product_id",
            "sku",
            "product_name",
            "category",
            "peer_stores",
            expr("round(100 * share, 4) AS peer_share_pct"),
            expr("share * store_revenue").cast(MONEY_TYPE).alias("expected_revenue"),
        )
    )


def _recent_store_product_revenue(t: Tables, day: date, recent_days: int) -> DataFrame:
    """Return revenue by store and product for the `recent_days` ending on `day`, excluding unknown products."""
    in_period = in_date_range("sale_dt", day - timedelta(recent_days - 1), day)
    totals = sales_totals(
        deduplicate_valid_sales(
            t.sales.where(in_period).where("sale_price > 0"), "sale_price"
        ),
        *STORE_PRODUCT_KEY,
    )
    return materialize(
        totals.join(t.products, "product_id", "semi").select(
            *STORE_PRODUCT_KEY, "revenue"
        )
    )


def _top_n_not_carried(
    ranking: DataFrame, stores: DataFrame, carried: DataFrame, n: int
) -> DataFrame:
    """For each store, return the top `n` products in its segment's `ranking` that it has never carried.

    Avoids a cross join of stores and products. The positions a store does not carry form gaps, each
    starting at the top of the ranking or right after a carried position. Its top `n` positions lie within
    `n` places of the start of its first `n` gaps, so only those candidates are generated.
    """
    segment_members = stores.select("store_id", "segment_id")
    position_key = ["store_id", "segment_id", "position"]
    carried_positions = materialize(
        lookup(carried, segment_members, "store_id")
        .join(ranking, ["segment_id", "product_id"])
        .select(position_key)
    )
    top_positions = segment_members.join(
        ranking.groupBy("segment_id").agg(F.min("position").alias("position")),
        "segment_id",
    )

    def select_top_uncarried(positions: DataFrame) -> DataFrame:
        store_window = Window.partitionBy("store_id").orderBy("position")
        uncarried = positions.join(carried_positions, position_key, "anti").withColumn(
            "suggestion_rank", row_number().over(store_window)
        )
        return uncarried.where(col("suggestion_rank") <= n)

    gap_starts = select_top_uncarried(
        union_by_name(
            [
                top_positions,
                carried_positions.withColumn("position", col("position") + 1),
            ]
        )
    )
    candidates = gap_starts.withColumn(
        "position", expr(f"explode(sequence(position, position + {n - 1}))")
    )
    return select_top_uncarried(candidates.select(position_key).distinct()).join(
        ranking, ["segment_id", "position"]
    )
