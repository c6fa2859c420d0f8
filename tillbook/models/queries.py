"""Entry points that run the models against a directory of extracts or a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    assortment,
    demand,
    elasticity,
    promo_effect,
    segments,
    stockouts,
)
from tillbook.sources.warehouse import read_tables


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 24)
) -> DataFrame:
    """Return forecast, four-week baseline and actual units by store and product for the week after `cutoff`."""
    return demand.demand_forecast(read_tables(spark, data_dir), cutoff)


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    date_from: date = date(2026, 3, 1),
    date_to: date = date(2026, 3, 24),
) -> DataFrame:
    """Return the probability of a stockout within a week of each in-stock snapshot, and the actual outcome."""
    return stockouts.stockout_risk(read_tables(spark, data_dir), date_from, date_to)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in each category's daily units for a 1% price increase."""
    return elasticity.price_elasticity(read_tables(spark, data_dir))


def store_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 4
) -> DataFrame:
    """Cluster stores by their revenue mix across categories."""
    return segments.store_segments(read_tables(spark, data_dir), n_segments)


def promo_incremental_effect(
    spark: SparkSession, data_dir: str, longest_pause_days: int = 28
) -> DataFrame:
    """Estimate each promotion's incremental units, revenue and profit over a no-promotion baseline."""
    return promo_effect.promo_incremental_effect(
        read_tables(spark, data_dir), longest_pause_days
    )


def assortment_recommendations(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 3, 31),
    per_store: int = 10,
) -> DataFrame:
    """Recommend products each store has never carried that sold best in similar stores in the weeks up to `day`."""
    return assortment.assortment_recommendations(
        read_tables(spark, data_dir), day, per_store
    )
