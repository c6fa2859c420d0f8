"""Entry points for running checks, validations and audits on a directory of extracts or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import FULL, Profile
from tillbook.quality import audits, constraints, profiling, typos, validations
from tillbook.sources.warehouse import read_tables


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extract schemas, then compute row, null and distinct counts for each column."""
    return profiling.profile_tables(read_tables(spark, data_dir, verify=True))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return constraints.check_not_null(read_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys."""
    return constraints.check_primary_keys(read_tables(spark, data_dir))


def check_unique(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Find SKUs and snapshot keys that violate a unique constraint."""
    return constraints.check_unique(read_tables(spark, data_dir), profile)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in sales and snapshots with no match in the master tables."""
    return constraints.check_foreign_keys(read_tables(spark, data_dir))


def check_row_rules(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Find out-of-range costs, discounts, dates, quantities, prices and stock levels."""
    return constraints.check_row_rules(read_tables(spark, data_dir), profile)


def check_types(
    spark: SparkSession, data_dir: str, incoming_dir: str | None = None
) -> DataFrame:
    """Find values that are too long, are malformed or overflow their column's type."""
    return constraints.check_types(
        read_tables(spark, data_dir, incoming_dir=incoming_dir)
    )


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales by business key."""
    return validations.duplicate_sales(read_tables(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with no matching store or product."""
    return validations.orphan_sales(read_tables(spark, data_dir))


def invalid_promo_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions that end before they start."""
    return validations.invalid_promo_dates(read_tables(spark, data_dir))


def invalid_sales_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with an invalid quantity or price."""
    return validations.invalid_sales_values(read_tables(spark, data_dir))


def duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-product pairs with multiple snapshots on the same date."""
    return validations.duplicate_snapshots(read_tables(spark, data_dir))


def oversold_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-product pairs whose daily units sold exceed that day's opening stock."""
    return validations.oversold_stock(read_tables(spark, data_dir))


def oversold_last_known_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-product pairs whose units sold since the latest snapshot exceed its stock."""
    return audits.oversold_last_known_stock(read_tables(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue dropped from some reports by unmatched IDs and overstated in all by duplicates."""
    return audits.revenue_reconciliation(read_tables(spark, data_dir))


def sales_outside_promo_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales attributed to a promotion outside its date range."""
    return audits.sales_outside_promo_period(read_tables(spark, data_dir))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each store's stock snapshots cover its days with sales."""
    return audits.snapshot_coverage(read_tables(spark, data_dir))


def mistyped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far enough from the product's median to suggest a misplaced decimal point."""
    return typos.mistyped_prices(read_tables(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of names and codes, each with its canonical spelling."""
    return typos.spelling_variants(read_tables(spark, data_dir))
