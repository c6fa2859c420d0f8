"""Data skew detection: find keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, xxhash64

from tillbook.session import (
    ROWS_PER_TASK,
    MAX_SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
)

# Key frequencies are estimated from a 1% sample to avoid shuffling every key. The estimate
# affects only partitioning, never results.
_SAMPLE_FRACTION = 0.01
# A key with fewer rows cannot cause a straggler task, regardless of its share of the data.
_HOT_KEY_MIN_ROWS = 10_000
# Salt buckets are smaller than a task, because several may hash to the same partition.
_SALT_BUCKETS_PER_TASK = 8
# A key is heavy if it would fill at least this fraction of a task.
_HEAVY_KEY_MIN_TASK_FRACTION = 0.25


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash `keys` after casting them to their types in `df`, so that equal int and bigint values match."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's `_key_hash` and salt bucket count (`_pieces`), or None if there are no hot keys.

    The bucket count is proportional to the key's share of rows, so buckets are evenly sized on any cluster.
    The shares sum to one, which limits the result to eight rows per shuffle partition.
    """
    spark = df.sparkSession
    sample = df.select(key_hash(df, keys).alias("_key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = sample.groupBy("_key_hash").count()
    share = col("count") / counts.agg(F.sum("count")).scalar()
    bucket_counts = counts.withColumn(
        "_pieces", ceil(share * get_shuffle_partitions(spark) * _SALT_BUCKETS_PER_TASK)
    )
    hot_keys = bucket_counts.where(
        (col("_pieces") > 1) & (col("count") >= _HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
    )
    arrow_table = hot_keys.drop("count").toArrow()
    return spark.createDataFrame(arrow_table) if arrow_table.num_rows else None


def estimate_size_and_heavy_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, DataFrame | None]:
    """Return the estimated row count and each heavy key's `_key_hash` (None if there are no heavy keys).

    There are at most four heavy keys per task.
    """
    hashes = df.select(key_hash(df, keys).alias("_key_hash"))
    sample = hashes.sample(_SAMPLE_FRACTION, seed=0)
    key_sizes = sample.groupBy("_key_hash").agg(
        (count("*") / _SAMPLE_FRACTION).alias("n_rows")
    )
    n_rows, max_key_size = (
        int(size or 0)
        for size in key_sizes.agg(F.sum("n_rows"), F.max("n_rows")).first()
    )
    threshold = _HEAVY_KEY_MIN_TASK_FRACTION * max(
        ROWS_PER_TASK, n_rows / MAX_SHUFFLE_PARTITIONS
    )
    if max_key_size < threshold:
        return n_rows, None
    # Sampling can produce false positives, so verify the candidates with exact counts.
    candidates = hashes.join(
        broadcast(key_sizes.where(col("n_rows") >= threshold)), "_key_hash", "semi"
    )
    heavy_keys = (
        candidates.groupBy("_key_hash")
        .count()
        .where(col("count") >= threshold)
        .drop("count")
        .toArrow()
    )
    return n_rows, (
        df.sparkSession.createDataFrame(heavy_keys) if heavy_keys.num_rows else None
    )


def deduplicate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove exact duplicates among rows with a hot `key`, without shuffling the other rows."""
    hot_df = find_hot_keys(df, [key])
    if hot_df is None:
        return df
    is_hot = key_hash(df, [key]) == col("_key_hash")
    return df.join(broadcast(hot_df), is_hot, "anti").union(
        df.join(broadcast(hot_df), is_hot, "semi").distinct()
    )
