"""Resolve unique key conflicts between batches as if they were applied sequentially.

A batch wins if no earlier winner claimed any of its keys, and a losing batch blocks no others. The outcome
for one batch can therefore depend on an arbitrarily long chain of earlier batches. Only keys claimed by
multiple batches are considered, and conflicts are resolved in three steps:

1. Joins resolve batches that are first on all their keys, and those that conflict with them. This covers most cases.
2. The remaining batches are grouped into connected components, which share no keys and are resolved in parallel.
3. A component too large for one task is split once into slices in batch order. Slices are processed sequentially,
   each carrying forward only the keys that its winners acquired and a later slice also claims.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.numbering import with_running_sum
from tillbook.sources.scratch import (
    materialize,
    short_lived_scratch,
    make_iterative_materializer,
)

CLAIMS_PER_TASK = 1_000_000


def find_losing_batches(
    claims: DataFrame, key: Sequence[str], claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the `batch_id` of each losing batch, given one row per `batch_id` and claimed `key`."""
    with short_lived_scratch() as materialize_result:
        contested = _filter_contested_claims(
            claims.select("batch_id", to_json(struct(*key)).alias("key"))
        )
        if contested.isEmpty():
            return claims.select("batch_id").limit(0)
        winners = (
            contested.groupBy("batch_id")
            .agg(expr("every(batch_id = earliest) AS leads"))
            .where("leads")
        )
        later_claims = contested.where("batch_id > earliest")
        losing_claims = lookup(
            later_claims, winners.selectExpr("batch_id AS earliest"), "earliest", "semi"
        )
        losers = [materialize(losing_claims.select("batch_id").distinct())]

        unresolved = _filter_contested_claims(
            lookup(contested.drop("earliest"), losers[0], "batch_id", "anti")
        )
        n_claims = unresolved.count()
        if n_claims > claims_per_task:
            losers += _find_losers_by_group(
                unresolved, ceil(n_claims / claims_per_task), claims_per_task
            )
        elif n_claims:
            losers.append(_follow_chains(unresolved.withColumn("task", lit("only"))))
        return materialize_result(union_by_name(losers))


def _filter_contested_claims(claims: DataFrame) -> DataFrame:
    """Keep claims on keys shared by multiple batches, adding each key's lowest batch ID as `earliest`."""
    key_stats = claims.groupBy("key").agg(
        F.min("batch_id").alias("earliest"), count("*").alias("claimants")
    )
    return materialize(
        lookup(claims, key_stats.where("claimants > 1").drop("claimants"), "key")
    )


def _follow_chains(claims: DataFrame) -> DataFrame:
    """Resolve conflicts in batch order within each `task` and return the losing batches."""

    def resolve_conflicts(task_claims: pa.Table) -> pa.Table:
        task_claims = task_claims.sort_by("batch_id")
        key_ids = (
            task_claims["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        batch_ids, batch_offsets = np.unique(
            task_claims["batch_id"].to_numpy(), return_index=True
        )
        is_acquired = np.zeros(len(key_ids), bool)
        is_loser = []
        for batch_keys in np.split(key_ids, batch_offsets[1:]):
            is_loser.append(is_acquired[batch_keys].any())
            is_acquired[batch_keys] |= ~is_loser[-1]
        return pa.table({"batch_id": batch_ids[is_loser]})

    return (
        claims.select("task", "batch_id", "key")
        .groupBy("task")
        .applyInArrow(resolve_conflicts, "batch_id bigint")
    )


def _find_losers_by_group(
    claims: DataFrame, n_tasks: int, claims_per_task: int
) -> Iterator[DataFrame]:
    roots = connected_components(claims.select("batch_id", "earliest")).toDF(
        "batch_id", "group"
    )
    sizes = claims.groupBy("batch_id").agg(count("*").alias("n_claims"))
    batches = materialize(
        sizes.join(roots, "batch_id", "left").withColumn(
            "group", coalesce("group", "batch_id")
        )
    )
    group_sizes = batches.groupBy("group").agg(F.sum("n_claims").alias("in_group"))
    oversized = materialize(group_sizes.where(col("in_group") > claims_per_task))

    tasks = lookup(batches, oversized, "group", "anti").withColumn(
        "task", pmod(xxhash64("group"), lit(n_tasks))
    )
    yield _follow_chains(lookup(claims, tasks, "batch_id"))
    if not oversized.isEmpty():
        slices = _assign_slices(
            lookup(batches, oversized, "group", "semi"), claims_per_task
        )
        yield from _find_losers_by_slice(
            materialize(lookup(claims.drop("earliest"), slices, "batch_id"))
        )


def _assign_slices(batches: DataFrame, claims_per_task: int) -> DataFrame:
    """Assign each batch a `task` (its group) and a `slice` within it. An oversized batch gets its own slice."""
    cumulative = with_running_sum(batches, ["group", "batch_id"], "n_claims")
    batch_offsets = cumulative.withColumn("start", expr("running_sum - n_claims"))
    group_offsets = batch_offsets.groupBy("group").agg(F.min("start").alias("origin"))
    slice_expr = f"2 * ((start - origin) div {claims_per_task}) + int(n_claims > {claims_per_task}) AS slice"
    return lookup(batch_offsets, group_offsets, "group").selectExpr(
        "batch_id", "`group` AS task", slice_expr
    )


def _find_losers_by_slice(claims: DataFrame) -> Iterator[DataFrame]:
    slice_conflicts = claims.groupBy("key", "slice").agg(
        expr("count(*) > 1 AS has_rival_in_slice")
    )
    last_slices = claims.groupBy("key").agg(F.max("slice").alias("last_slice"))
    enriched_claims = lookup(
        claims, slice_conflicts.join(last_slices, "key"), ["key", "slice"]
    )
    sorted_claims = materialize(enriched_claims.orderBy("slice", "batch_id", "key"))

    acquired_keys = sorted_claims.select("key", "last_slice").limit(0)
    checkpoint = make_iterative_materializer()
    for (slice_id,) in sorted(sorted_claims.select("slice").distinct().collect()):
        slice_claims = sorted_claims.where(col("slice") == slice_id)
        blocked = (
            slice_claims.join(acquired_keys, "key", "semi")
            .select("batch_id")
            .distinct()
        )
        contested = slice_claims.where("has_rival_in_slice").join(
            blocked, "batch_id", "anti"
        )
        losers = materialize(union_by_name([blocked, _follow_chains(contested)]))
        new_keys = slice_claims.join(losers, "batch_id", "anti").select(
            acquired_keys.columns
        )
        acquired_keys = checkpoint(
            acquired_keys.union(new_keys).where(col("last_slice") > slice_id)
        )
        yield losers
