"""Six data quality validations that detect implausible rows. Input tables do not need to be clean."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillbook.model import (
    FULL,
    SALE_BUSINESS_KEY,
    SALES,
    STORE_PRODUCT_KEY,
    SNAPSHOTS,
    Table,
    Tables,
)
from tillbook.operators.grouping import aggregate, compute_with_small_splits
from tillbook.operators.joins import flag_orphans
from tillbook.operators.shelves import join_daily_sales_and_stock
from tillbook.quality.screening import any_violation, rule_violations


def _find_duplicate_keys(
    t: Tables, table: Table, key_cols: tuple[str, ...]
) -> DataFrame:
    if key_cols in t.repeats:
        return t.repeats[key_cols]
    return compute_with_small_splits(
        aggregate(t[table], key_cols, count("*").alias("cnt")).where("cnt > 1"),
        t[table],
    )


def duplicate_sales(t: Tables) -> DataFrame:
    """Return duplicate business keys in sales. Nulls are treated as equal."""
    return _find_duplicate_keys(t, SALES, SALE_BUSINESS_KEY)


def orphan_sales(t: Tables) -> DataFrame:
    """Return the ID of each sales row with a null or unmatched store or product. Promotions are not checked."""
    flagged_df = flag_orphans(t.sales, t.stores, "store_id", "unknown_store")
    flagged_df = flag_orphans(flagged_df, t.products, "product_id", "unknown_product")
    return flagged_df.where(
        "unknown_store OR unknown_product OR store_id IS NULL OR product_id IS NULL"
    ).select("sale_id")


def invalid_promo_dates(t: Tables) -> DataFrame:
    """Return promotions that end before they start."""
    return t.promotions.where("start_dt > end_dt")


def invalid_sales_values(t: Tables) -> DataFrame:
    """Return sales with a non-positive quantity or a negative price. A price of zero is valid."""
    return t.sales.where(any_violation(rule_violations(SALES, FULL)))


def duplicate_snapshots(t: Tables) -> DataFrame:
    """Return store-product days with multiple snapshot rows. Nulls are treated as equal."""
    return _find_duplicate_keys(t, SNAPSHOTS, SNAPSHOTS.unique.columns)


def oversold_stock(t: Tables) -> DataFrame:
    """Return store-product days where units sold exceed that day's maximum snapshot quantity.

    Duplicate snapshots multiply `sold_qty`; `duplicate_snapshots` lists the affected days.
    """
    oversold_df = join_daily_sales_and_stock(t).where("sold_qty > stock_qty")
    return oversold_df.selectExpr(
        "day AS sale_dt", *STORE_PRODUCT_KEY, "sold_qty", "stock_qty"
    )


VALIDATIONS = (
    duplicate_sales,
    orphan_sales,
    invalid_promo_dates,
    invalid_sales_values,
    duplicate_snapshots,
    oversold_stock,
)
