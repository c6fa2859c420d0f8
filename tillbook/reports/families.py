"""Product families: groups of size variants, duplicate entries and renamed versions of a product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillbook.functions.money import zero_if_null
from tillbook.functions.text import normalize_text
from tillbook.model import STYLE_KEY, Tables
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.totals import sales_totals
from tillbook.sources.scratch import materialize


def assign_family_ids(products_df: DataFrame) -> DataFrame:
    """Map each `product_id` to its `family_id`, the lowest product ID in its connected component.

    Two products are connected if they share a SKU or a style (name, category and brand). Matching ignores
    case, surrounding spaces and Unicode form, and missing values never match. Each style is first
    collapsed to one node, so the graph only has edges for the few SKUs that span styles.
    """
    normalized_df = materialize(
        products_df.select(
            "product_id", *(normalize_text(c).alias(c) for c in ["sku", *STYLE_KEY])
        )
    )
    styles_df = normalized_df.groupBy(*STYLE_KEY).agg(
        F.min("product_id").alias("lowest")
    )
    node_id = coalesce("lowest", "product_id").alias("node")
    nodes_df = materialize(
        lookup(normalized_df, styles_df, STYLE_KEY, "left").select(
            "product_id", "sku", node_id
        )
    )
    sku_bounds_df = nodes_df.groupBy("sku").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    components_df = connected_components(
        lookup(nodes_df, sku_bounds_df.where("lowest < highest"), "sku").select(
            "node", "lowest"
        )
    )
    return lookup(nodes_df, components_df, "node", "left").selectExpr(
        "product_id", "coalesce(root, node) AS family_id"
    )


def product_families(t: Tables) -> DataFrame:
    """Return every product with its family's ID, product count and revenue."""
    members_df = assign_family_ids(t.products)
    family_totals_df = (
        members_df.join(sales_totals(t.sales, "product_id"), "product_id", "left")
        .groupBy("family_id")
        .agg(
            count("*").alias("family_size"),
            zero_if_null(F.sum("revenue")).alias("family_revenue"),
        )
    )
    enriched_df = lookup(members_df, materialize(family_totals_df), "family_id")
    return enriched_df.select(
        "product_id", "family_id", "family_size", "family_revenue"
    )
