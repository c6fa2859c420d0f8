"""Cluster similar documents from candidate buckets without materializing all pairs in a bucket.

The clusters match those of an all-pairs comparison within every bucket:

1. A bucket of two yields one candidate pair. Larger buckets are split into blocks. Within a block, small parity
   bitmaps prune pairs that cannot be similar, and only a spanning forest of the remaining pairs is emitted.
2. Candidate pairs are verified on the full sets and merged into groups (connected components). Each bucket is split
   differently, so a cluster of near-duplicates of any size merges here with constant work per member.
3. Buckets that still span several groups are searched exhaustively. Members of large buckets are first matched on
   their rarest elements (prefix filtering). This resolves all documents with enough distinctive elements, such as
   pages that only share a notice.
4. The rest are compared block against block, skipping pairs within a bucket's largest group. Pairs that pass the
   bitmap filter in steps 3 and 4 are also verified and merged.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    RaggedArray,
    overlap,
    split_batches,
    span_indices,
    rebatch_by_key,
)
from tillbook.llm.graphs import components, minimum_spanning_forest
from tillbook.llm.rows import join_annotations
from tillbook.llm.set_filters import (
    SetBuilder,
    as_fraction,
    hamming_distances,
    parity_bitmaps,
    select_prefix_elements,
)
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import condense, materialize, short_lived_scratch

# A larger set occupies multiple slots in a block, which bounds the block's byte size as well as its row count.
_ELEMENTS_PER_SLOT = 4096


def cluster_by_similarity(
    members: DataFrame,
    contents: DataFrame,
    to_sets: SetBuilder,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return each `key` linked directly or transitively to a lower key, with its component's lowest key as `root`.

    Two documents are linked if they share a bucket and the Jaccard similarity of their sets is at least `threshold`.
    `members` has `bucket`, `key` and the `size` of the document's set. `contents` has one row per `key`, and
    `to_sets` converts its `content` to a sorted set of 64-bit hashes. A task holds two blocks at a time.
    """
    min_similarity = as_fraction(threshold)
    with short_lived_scratch() as persist_result:
        direct_pairs, block_members = _split_buckets_by_size(members, block_size)
        pair_keys = direct_pairs.select(explode(array("low", "high")).alias("key"))
        candidate_keys = pair_keys.union(block_members.select("key")).distinct()
        candidates = materialize(
            _with_bitmaps(join_annotations(contents, candidate_keys), to_sets)
        )

        blocks = block_members.select(
            "key", col("key").alias("root"), _tile_id(_block_id(col("n_blocks")))
        )
        candidate_pairs = direct_pairs.union(
            _plausible_pairs(blocks, candidates, min_similarity, forest_only=True)
        )
        groups = components(
            _verify_pairs(candidate_pairs, candidates, to_sets, min_similarity)
        )

        grouped_members = block_members.join(groups, "key", "left").withColumn(
            "root", coalesce("root", "key")
        )
        tiles = _build_cross_group_tiles(
            grouped_members, candidates, to_sets, min_similarity, block_size
        )
        cross_group_pairs = condense(
            _plausible_pairs(tiles, candidates, min_similarity, forest_only=False)
        )
        if not cross_group_pairs.isEmpty():
            known_edges = groups.select(
                col("root").alias("low"), col("key").alias("high")
            )
            groups = components(
                known_edges.union(
                    _verify_pairs(
                        cross_group_pairs, candidates, to_sets, min_similarity
                    )
                )
            )
        return persist_result(groups)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "key"), n_blocks)


def _tile_id(*block_ids: Column) -> Column:
    return xxhash64("bucket", *block_ids).alias("tile")


def _split_buckets_by_size(
    members: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return two-slot buckets as (`low`, `high`) pairs, and the members of larger buckets with their `n_blocks`."""
    members = members.select(
        "bucket", "key", ceil(col("size") / _ELEMENTS_PER_SLOT).alias("places")
    )
    buckets = members.groupBy("bucket").agg(
        F.sum("places").alias("all_places"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    shared_buckets = condense(buckets.where("low < high"))
    block_counts = shared_buckets.where("all_places > 2").select(
        "bucket", ceil(col("all_places") / block_size).alias("n_blocks")
    )
    return shared_buckets.where("all_places = 2").select("low", "high"), condense(
        lookup(members, block_counts, "bucket")
    )


def _build_cross_group_tiles(
    grouped_members: DataFrame,
    candidates: DataFrame,
    to_sets: SetBuilder,
    least: Fraction,
    block_size: int,
) -> DataFrame:
    """Build comparison tiles that cover every similar pair of bucket members with different `root`s."""
    members = _filter_multi_group_buckets(grouped_members, block_size)
    single_block = members.where("n_blocks = 1")
    multi_block = members.where("n_blocks > 1").select(grouped_members.columns)
    if multi_block.isEmpty():
        return _pair_blocks(single_block)
    multi_block_docs = candidates.join(
        multi_block.select("key", "root").distinct(), "key"
    )
    prefixes = condense(select_prefix_elements(multi_block_docs, to_sets, least))
    is_common = col("holders") > block_size
    element_tiles = prefixes.where(~is_common).select(
        "key", "root", col("element").alias("tile")
    )
    unresolved = _filter_multi_group_buckets(
        condense(multi_block.join(prefixes.where(is_common), "key", "semi")), block_size
    )
    return element_tiles.union(_pair_blocks(single_block.unionByName(unresolved)))


def _filter_multi_group_buckets(
    grouped_members: DataFrame, block_size: int
) -> DataFrame:
    """Keep members of multi-group buckets, adding the `largest` group and the block counts inside and outside it."""
    group_sizes = grouped_members.groupBy("bucket", "root").agg(
        F.sum("places").alias("places")
    )
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("places", "root"))["root"].alias("largest"),
        ceil(F.max("places") / block_size).alias("n_inner"),
        ceil((F.sum("places") - F.max("places")) / block_size).alias("n_outer"),
    )
    return lookup(
        grouped_members, condense(bucket_stats.where("n_outer > 0")), "bucket"
    )


def _pair_blocks(members: DataFrame) -> DataFrame:
    """Pair outer blocks (numbered first) with all blocks, and inner blocks (the largest group) with outer blocks only."""
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    fits_one_block = col("n_blocks") == 1
    is_inner = col("root") == col("largest")
    block = (
        when(fits_one_block, 0)
        .when(is_inner, n_outer + _block_id(n_inner))
        .otherwise(_block_id(n_outer))
    )
    n_tiles = (
        when(fits_one_block, 1).when(is_inner, n_outer).otherwise(n_outer + n_inner)
    )
    tiles = transform(
        sequence(lit(0), n_tiles - 1),
        lambda other: _tile_id(F.least(block, other), greatest(block, other)),
    )
    return members.select("key", "root", explode(tiles).alias("tile"))


def _with_bitmaps(contents: DataFrame, to_sets: SetBuilder) -> DataFrame:
    def add_size_and_bitmap(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = to_sets(batch["content"])
            with_size = batch.append_column("size", pa.array(sets.lengths))
            yield with_size.append_column("bitmap", parity_bitmaps(sets).to_binary())

    schema = f"key long, content {dict(contents.dtypes)['content']}, size long, bitmap binary"
    return contents.select("key", "content").mapInArrow(add_size_and_bitmap, schema)


def _plausible_pairs(
    tiles: DataFrame, candidates: DataFrame, least: Fraction, forest_only: bool
) -> DataFrame:
    """Return pairs in the same `tile` that have different `root`s and pass the size and bitmap filters."""
    max_distance_ratio = (1 - least) / (1 + least)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(split_batches(batches, max_rows=1024), "tile"):
            tile, key, root, size = (
                batch[name].to_numpy() for name in ("tile", "key", "root", "size")
            )
            tile_offset = np.unique(tile, return_inverse=True)[1] << 48
            max_match_size = size * least.denominator // least.numerator
            next_index = np.arange(1, len(batch) + 1)
            n_pairs = (
                np.searchsorted(
                    tile_offset + size, tile_offset + max_match_size, "right"
                )
                - next_index
            )
            left = np.repeat(next_index - 1, n_pairs)
            right = span_indices(next_index, n_pairs)
            is_cross_group = root[left] != root[right]
            left = left[is_cross_group]
            right = right[is_cross_group]

            distance = hamming_distances(
                RaggedArray.of_bytes(batch["bitmap"], np.uint64), left, right
            )
            total_size = size[left] + size[right]
            selected = np.flatnonzero(
                distance * max_distance_ratio.denominator
                <= total_size * max_distance_ratio.numerator
            )
            if forest_only:
                node = np.unique(key, return_inverse=True)[1]
                cost = distance[selected] / total_size[selected]
                selected = selected[
                    minimum_spanning_forest(
                        len(batch), node[left[selected]], node[right[selected]], cost
                    )
                ]
            pair_keys = key[left[selected]], key[right[selected]]
            yield pa.record_batch(
                {"low": np.minimum(*pair_keys), "high": np.maximum(*pair_keys)}
            )

    tile_bitmaps = tiles.join(candidates.drop("content"), "key")
    sorted_tiles = tile_bitmaps.repartition("tile").sortWithinPartitions(
        "tile", "size", "key"
    )
    return sorted_tiles.mapInArrow(generate_pairs, "low long, high long")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, to_sets: SetBuilder, least: Fraction
) -> DataFrame:
    """Keep the pairs whose full sets have a Jaccard similarity of `least` or higher."""

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            low_sets = to_sets(batch["low_content"])
            high_sets = to_sets(batch["high_content"])
            intersection_size = np.fromiter(map(overlap, low_sets, high_sets), np.int64)
            union_size = low_sets.lengths + high_sets.lengths - intersection_size
            yield batch.select(["low", "high"]).filter(
                intersection_size * least.denominator >= union_size * least.numerator
            )

    pairs = pairs.distinct()
    for side in ("low", "high"):
        pairs = pairs.join(
            candidates.select(
                col("key").alias(side), col("content").alias(f"{side}_content")
            ),
            side,
        )
    return pairs.mapInArrow(filter_by_jaccard, "low long, high long")
