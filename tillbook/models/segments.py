"""Segment stores by their category revenue mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, sort_array

from tillbook.model import SALES, Tables
from tillbook.operators.kmeans import kmeans
from tillbook.operators.totals import shelf_totals, sums
from tillbook.sources.scratch import materialize

# Profiles have one dimension per category, and each k-means iteration collects one centroid per segment.
_MAX_CATEGORIES = 10_000


def store_segments(t: Tables, n_segments: int = 4) -> DataFrame:
    """Cluster stores by each category's share of their revenue.

    `segment_id` is the segment's lowest `store_id`, and `distance` is the distance from the store's profile
    to the segment's centroid. Every store is assigned to its nearest centroid.
    """
    clustered = kmeans(_build_store_profiles(t), "profile", n_segments)
    segments = clustered.groupBy("cluster").agg(F.min("store_id").alias("segment_id"))
    return clustered.join(segments, "cluster").select(
        "store_id", "revenue", "segment_id", "distance"
    )


def _build_store_profiles(t: Tables) -> DataFrame:
    """Return each store's `revenue` and `profile` of category shares, from sales with positive quantity and price."""
    filtered_tables = t.replacing(SALES, t.sales.where("qty > 0 AND sale_price > 0"))
    category_revenue = materialize(
        shelf_totals(filtered_tables)
        .where("category IS NOT NULL")
        .groupBy("store_id", "category")
        .agg(*sums("revenue"))
    )
    if category_revenue.select("category").distinct().count() > _MAX_CATEGORIES:
        raise ValueError(
            f"Stores can be compared on {_MAX_CATEGORIES} categories at most; merge the small ones."
        )
    categories = category_revenue.agg(sort_array(collect_set("category"))).scalar()
    # Whole cents are exact as doubles, so stores with the same mix get identical profiles.
    share_sql = "coalesce(double(mix[category] * 100), 0) / double(revenue * 100)"
    return materialize(
        category_revenue.groupBy("store_id")
        .agg(
            expr("map_from_entries(collect_list(struct(category, revenue))) AS mix"),
            *sums("revenue"),
        )
        .withColumn("categories", categories)
        .selectExpr(
            "store_id",
            "revenue",
            f"transform(categories, category -> {share_sql}) AS profile",
        )
    )
