"""Filter and deduplicate sales history for model training."""

from pyspark.sql import DataFrame

from tillbook.model import STORE_PRODUCT_KEY


def filter_valid_sales(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep sales with a date, store, product and positive quantity; select those, `sale_id` and `extra_columns`."""
    valid_sales = sales.where(
        "sale_dt IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND qty > 0"
    )
    return valid_sales.select(
        "sale_id", "sale_dt", *STORE_PRODUCT_KEY, "qty", *extra_columns
    )


def deduplicate_valid_sales(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct rows from `filter_valid_sales`."""
    return filter_valid_sales(sales, *extra_columns).distinct()
