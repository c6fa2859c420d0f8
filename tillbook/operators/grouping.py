"""Aggregation by high-cardinality keys, where there are nearly as many groups as rows.

By default, Spark runs a partial hash aggregation on each input split. A Parquet split holds tens of millions of
these narrow rows, so with such keys the hash table reduces nothing, exceeds task memory and spills. These
operators shuffle the raw rows first, with a partition count based on the row count, and aggregate afterwards.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, struct

from tillbook.model import STORE_PRODUCT_KEY
from tillbook.operators.joins import estimated_bytes, lookup
from tillbook.operators.skew import key_hash, estimate_size_and_heavy_keys
from tillbook.session import has_large_splits, use_small_splits, task_count
from tillbook.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    func: Transform,
    heavy_func: Transform | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to `df` in partitions of bounded size. `func` must process each key independently.

    Its aggregations and windows share one shuffle if they include `keys`. A preliminary job sizes that shuffle from
    `df`, or from `like`, a similar DataFrame that is cheaper to read. Heavy keys (too many rows for one task) bypass
    the shuffle and go to `heavy_func`, which defaults to `func`, so that Spark aggregates them map-side.
    """
    n_rows, heavy_keys = estimate_size_and_heavy_keys(
        df if like is None else like, keys
    )
    n_partitions = task_count(df.sparkSession, n_rows)
    if heavy_keys is None:
        return func(df.repartition(n_partitions, *keys))
    is_heavy = key_hash(df, keys) == col("_key_hash")
    regular_df, heavy_df = (
        df.join(broadcast(heavy_keys), is_heavy, how) for how in ("anti", "semi")
    )
    return func(regular_df.repartition(n_partitions, *keys)).unionByName(
        (heavy_func or func)(heavy_df)
    )


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    like: DataFrame | None = None
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)` using `transform_by_key`."""
    return transform_by_key(
        df,
        _choose_partition_keys(keys),
        lambda part: part.groupBy(*keys).agg(*aggregates),
        like=like,
    )


def compute_with_small_splits(result: DataFrame, *sources: DataFrame) -> DataFrame:
    """Materialize `result` under `use_small_splits` if its `sources` are large.

    Intended for results much smaller than their sources. Spark plans input splits only when an action runs, so a
    result returned lazily would be computed with large splits.
    """
    spark = result.sparkSession
    if not has_large_splits(spark, max(map(estimated_bytes, sources))):
        return result
    with use_small_splits(spark):
        return materialize(result)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    collapse: Transform = lambda df: df.distinct(),
) -> DataFrame:
    """Remove exact duplicates with `collapse` and add each group's `aggregates` to its remaining rows.

    Key comparison is null-safe. Only rows with heavy keys are joined back to their aggregates; the rest use a window.
    """

    def aggregate_with_window(part: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return collapse(part).withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def aggregate_with_join(part: DataFrame) -> DataFrame:
        deduplicated = materialize(collapse(part)).withColumn("_group", struct(*keys))
        aggregated = deduplicated.groupBy("_group").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return lookup(deduplicated, materialize(aggregated), "_group").drop("_group")

    return transform_by_key(
        df, _choose_partition_keys(keys), aggregate_with_window, aggregate_with_join
    )


def _choose_partition_keys(keys: Sequence[str]) -> Sequence[str]:
    """Prefer the store-product key: its rows are similar, so co-locating them greatly improves shuffle compression."""
    return STORE_PRODUCT_KEY if set(STORE_PRODUCT_KEY) <= set(keys) else keys
