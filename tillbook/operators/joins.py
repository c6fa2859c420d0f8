"""Skew-aware joins against lookup tables of unknown size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from tillbook.operators.skew import find_hot_keys, key_hash
from tillbook.sources.scratch import materialize


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, and an overestimate for filters and joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` lie within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per join key. Supports inner, left, semi and anti joins.

    Small tables are broadcast; larger ones use `salted_join`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return (
        rows.join(broadcast(table), keys, how)
        if fits_broadcast(table)
        else salted_join(rows, table, keys, how)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Perform a `lookup` as a shuffle join, salting any hot keys found by a preliminary job.

    Rows with a hot key are spread across many tasks, and the matching lookup row is replicated to each. `hashed`
    requests a shuffle hash join, where each task holds its partition of a narrow table in memory to avoid sorting
    `rows`. Filters on the result are not pushed down to the preliminary job, so filter `rows` instead, as
    `Tables.during` does.
    """

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash") if hashed else df

    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(with_join_hint(table), keys, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash(rows, keys)).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    # Salt by partition ID. Unlike a row hash, it also spreads exact duplicates. Unlike a random number,
    # it is stable across task retries.
    n_buckets = coalesce("_pieces", lit(1))
    salted_rows = with_salt(rows, spark_partition_id() % n_buckets)
    replicated_table = with_salt(table, explode(sequence(lit(0), n_buckets - 1)))
    return salted_rows.join(
        with_join_hint(replicated_table), [*keys, "_salt"], how
    ).drop("_salt")


def flag_orphans(
    rows: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` that is true when `key` is non-null and missing from `parent`."""
    parent_keys = parent.select(key, lit(True).alias(flag_col))
    if fits_broadcast(parent_keys):
        flagged = rows.join(broadcast(parent_keys), key, "left")
        return flagged.withColumn(
            flag_col, expr(f"{key} IS NOT NULL AND {flag_col} IS NULL")
        )
    # Orphan keys are usually few. Finding them first from the key column alone avoids shuffling the full rows.
    orphan_keys = materialize(
        rows.select(key)
        .distinct()
        .join(parent, key, "anti")
        .withColumn(flag_col, lit(True))
    )
    return lookup(rows, orphan_keys, key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
