"""Estimate the price elasticity of daily unit sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.money import cents_sql
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.models.history import deduplicate_valid_sales


def price_elasticity(t: Tables) -> DataFrame:
    """Estimate each category's elasticity by regressing log units on log price with store-product fixed effects.

    Each observation is one store-product day. Only price variation within a pair is used, so cheap best sellers
    are not mistaken for a price response. Elasticity is null for categories with no such variation.
    """
    price_cents_sql = cents_sql("sale_price")
    # Clamp the weighted mean so a single-price day gets exactly that price despite floating-point error.
    avg_price_sql = f"least(greatest(sum(double(qty) * {price_cents_sql}) / sum(qty), min({price_cents_sql})), max({price_cents_sql}))"
    daily_sales = (
        deduplicate_valid_sales(t.sales.where("sale_price > 0"), "sale_price")
        .groupBy(*STORE_PRODUCT_KEY, "sale_dt")
        .agg(expr("sum(qty) AS units"), expr(f"{avg_price_sql} AS price"))
    )
    store_product_stats = daily_sales.groupBy(*STORE_PRODUCT_KEY).agg(
        expr("count(*) AS n_points"),
        expr("min(price) < max(price) AS repriced"),
        expr("regr_sxy(ln(units), ln(price)) AS xy"),
        expr("regr_sxx(ln(units), ln(price)) AS xx"),
    )
    return (
        store_product_stats.join(t.products, "product_id")
        .groupBy("category")
        .agg(
            expr("sum(n_points) AS n_points"),
            expr("count(*) AS n_shelves"),
            expr(
                "try_divide(sum(xy) FILTER (WHERE repriced), sum(xx) FILTER (WHERE repriced)) AS elasticity"
            ),
        )
    )
