"""Mix sources by target weight into shuffled, equal-sized shards, using only DataFrame functions.

1. Each source's documents are arranged in a seeded random order, repeated once per epoch, and split into blocks with
   a fixed word count. The source's target determines an exact quota of blocks.
2. A tree of multivariate hypergeometric draws splits the quotas among the shards.
3. Each shard gets a range of ranks per source. A permutation maps ranks to blocks, so shards sample disjoint,
   scattered blocks without coordination.
4. Each shard shuffles its own documents.

No step collects a source in one place, and text is only shuffled when `MixPlan.documents` needs it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.hypergeometric import split_quotas
from tillbook.llm.permutation import integer_divide, permute
from tillbook.llm.rows import join_annotations, to_keyed_rows, from_keyed_rows
from tillbook.operators.numbering import with_running_sum
from tillbook.sources.scratch import condense, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Capped because the sources table is broadcast and each tree node holds one count per source.
_MAX_SOURCES = 100_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORDS_PER_SHARD = 2**23
_MIN_SHARDS = 8


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mixed corpus. `sources` has each `source`'s `weight`, and `source_size` and `target` in words."""

    sources: DataFrame
    n_shards: int
    _rows: DataFrame
    _sizes: DataFrame
    _draws: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy of a document, with its `epoch`, `shard` and `slot`.

        Each partition holds one shard, sorted by slot. Slots are consecutive and start at 0.
        """
        sampled = join_annotations(self._rows, self._draws).repartitionById(
            self.n_shards, "shard"
        )
        slot = (
            row_number().over(
                Window.partitionBy("shard").orderBy("lot", "key", "epoch")
            )
            - 1
        )
        return from_keyed_rows(
            sampled, epoch="epoch", shard="shard", slot=slot.cast("long")
        )

    def usage(self) -> DataFrame:
        """Return each input row's `size`, sampled word count (`taken`) and `shards`, with its source's size and target."""
        shards_by_doc = self._draws.groupBy("key").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        rows = _join_sources(self._sizes, self.sources).join(
            shards_by_doc, "key", "left"
        )
        shards = coalesce("shards", array())
        sampled_words = (col("size") * F.size(shards)).alias("taken")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            shards.alias("shards"),
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1,
    max_epochs: int = 1,
    n_shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a corpus with `volume` times the word count of `docs`, sampling each `source` in proportion to its weight.

    `weights` is either a mapping by source name (unlisted sources get 0) or a list cycled over the sources in code
    point order, nulls last. Each source is capped at `max_epochs` times its size, and any shortfall is redistributed
    to the others by weight. Documents are never split, so a source misses its target by at most half a document. No
    document repeats until its entire source has been sampled. By default, shards hold about eight million words.

    Words are split on ASCII whitespace. Null is treated as a regular source. Null, empty or blank text has size 0 and
    is never sampled. Rows with duplicate or null ids are treated as separate documents. Empty input returns an empty
    mix. Other columns pass through unless an output column overwrites them. The mix is deterministic for the same
    rows and seed.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or volume < 0 or max_epochs < 1:
        raise ValueError(
            "weights must be given, no weight or volume may be negative, and max_epochs is 1 or more"
        )
    rows = to_keyed_rows(docs)
    word_count = (
        regexp_count(coalesce("row.text", lit("")), lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(
        rows.select(
            "key",
            "row.doc_id",
            col("row.source").cast("string").alias("source"),
            word_count,
        )
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, volume, max_epochs)
    )
    n_words = sources.agg(F.sum("target")).first()[0] or 0
    n_shards = n_shards or max(math.ceil(n_words / _WORDS_PER_SHARD), _MIN_SHARDS)

    copies = _assign_copies_to_blocks(doc_sizes, sources, block_words, seed)
    blocks = _assign_blocks_to_shards(sources, n_shards, block_words, seed)
    sort_key = xxhash64(lit(seed), "key", "epoch").alias("lot")
    samples = copies.join(blocks, ["kind", "block"]).select(
        "key", "epoch", "shard", sort_key
    )
    return MixPlan(sources, n_shards, rows, doc_sizes, samples)


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    return df.join(source_lookup, col("source").eqNullSafe(col("name"))).drop("name")


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit(list(map(float, weights)))[col("kind") % len(weights)]
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    position = array_position(
        lit(list(named_weights)).cast("array<string>"), col("source")
    )
    return lit([0.0, *named_weights.values(), float(weights.get(None, 0))])[
        coalesce(position, lit(len(named_weights) + 1))
    ]


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's index (`kind`), `weight`, `source_size`, word offset (`words_before`) and `target`."""
    totals = condense(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if totals.count() > _MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {_MAX_SOURCES} sources; group the small ones first."
        )
    name_window = Window.orderBy(asc_nulls_last("source"))
    global_window = Window.partitionBy()
    size = col("source_size")
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    indexed_sources = totals.withColumns(
        {
            "kind": row_number().over(name_window) - 1,
            "words_before": F.sum(size).over(name_window) - size,
        }
    ).withColumn("weight", _source_weight(weights))

    # Water-filling: sources are exhausted in order of capacity per weight. For each source, assume all earlier ones are
    # exhausted and split the remaining words among it and the later ones. The true words-per-weight rate is the maximum.
    capacity_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "kind"
    )
    remaining_words = F.sum(size).over(global_window) * volume - (
        F.sum(capacity).over(capacity_window) - capacity
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(capacity_window) + weight
    )
    with_rates = indexed_sources.withColumn(
        "per_weight", when(weight > 0, remaining_words / remaining_weight)
    )
    uncapped_target = coalesce(
        weight * F.max("per_weight").over(global_window), lit(0.0)
    )
    return with_rates.withColumn(
        "target", least(capacity.cast("double"), uncapped_target)
    ).drop("per_weight")


def _assign_copies_to_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return each (`key`, `epoch`) copy whose midpoint is within its source's target, with the `block` it starts in."""
    non_empty = doc_sizes.where("size > 0").select(
        "key", "source", "size", xxhash64(lit(seed), "key").alias("lot")
    )
    with_offsets = _join_sources(
        with_running_sum(non_empty, [asc_nulls_last("source"), "lot", "key"], "size"),
        sources,
    )
    last_epoch = floor(try_divide("target", "source_size")).cast("int")
    copies = with_offsets.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    start_offset = expr("epoch * source_size + running_sum - size - words_before")
    sampled = copies.where(start_offset + col("size") / 2 < col("target"))
    return sampled.select(
        "key", "epoch", "kind", integer_divide(start_offset, block_words).alias("block")
    )


def _assign_blocks_to_shards(
    sources: DataFrame, n_shards: int, block_words: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` in each source's quota."""
    quotas = sources.select("kind", ceil(col("target") / block_words).alias("quota"))
    root_counts = quotas.agg(
        sort_array(collect_list(struct("kind", "quota")))["quota"].alias("counts")
    )
    shard_quotas = split_quotas(root_counts, n_shards, seed).join(
        broadcast(quotas), "kind"
    )
    ranks = shard_quotas.withColumn(
        "rank", explode(sequence("first", col("first") + col("count") - 1))
    )
    block = permute(col("rank"), col("quota"), xxhash64(lit(seed), "kind"))
    return materialize(ranks.select("kind", block.alias("block"), "shard"))
