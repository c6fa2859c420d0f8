"""Bitmap and prefix filters that prune candidate pairs in set similarity joins, with no false negatives.

Bitmap filter: the Hamming distance between two parity bitmaps is at most the size of the sets' symmetric difference
(Sandes et al., "Bitmap filter", 2020). Prefix filter: under a global element order, the prefixes of two similar sets
must overlap (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from tillbook.llm.arrays import RaggedArray, split_batches
from tillbook.operators.joins import salted_join
from tillbook.sources.scratch import condense

SetBuilder = Callable[[pa.Array], RaggedArray]

_BITMAP_BITS_PER_ELEMENT = 4
_MIN_BITMAP_WORDS = 8


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a small-integer fraction, so rounding never drops a pair exactly at the threshold."""
    return Fraction(threshold).limit_denominator(10_000)


def select_prefix_elements(
    contents: DataFrame, to_sets: SetBuilder, threshold: Fraction
) -> DataFrame:
    """Select each set's prefix: just enough of its rarest elements that sets with `threshold` similarity share one.

    `contents` has `key`, `root` and `content`. The result has `key`, `root`, the set's `size`, the `element` and its
    frequency across sets (`holders`). Elements found under only one root cannot add new links and are excluded.
    """

    @arrow_udf("array<long>")
    def extract_elements(content: pa.Array) -> pa.Array:
        chunks = map(to_sets, split_batches([content]))
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(sets.bounds, sets.values.view(np.int64))
                for sets in chunks
            ]
        )

    sets_df = condense(
        contents.select("key", "root", extract_elements("content").alias("elements"))
    )
    postings = sets_df.select("key", "root", explode("elements").alias("element"))
    stats = postings.groupBy("element").agg(
        count("*").alias("holders"), expr("min(root) < max(root) AS is_shared")
    )
    shared = salted_join(postings, stats.where("is_shared"), ["element"], hashed=True)
    ranked = shared.groupBy("key").agg(
        sort_array(collect_list(struct("holders", "element"))).alias("ranked")
    )
    with_size = ranked.join(
        sets_df.select("key", "root", size("elements").cast("long").alias("size")),
        "key",
    )
    # A similar set shares at least `min_overlap` elements, so dropping the last `min_overlap - 1` still leaves a match.
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    prefix_length = greatest(size("ranked") - min_overlap + 1, lit(0)).cast("int")
    return with_size.select(
        "key", "root", "size", inline(F.slice("ranked", 1, prefix_length))
    )


def parity_bitmaps(sets: RaggedArray) -> RaggedArray:
    """Build a bitmap per set by toggling one bit per element. Each bitmap has a power-of-two number of 64-bit words."""
    min_words = np.maximum(
        sets.lengths * _BITMAP_BITS_PER_ELEMENT / 64, _MIN_BITMAP_WORDS
    )
    n_bits = 64 << np.ceil(np.log2(min_words)).astype(np.int64)
    bit_positions = sets.spread(np.cumsum(n_bits) - n_bits) + (
        sets.values.view(np.int64) & sets.spread(n_bits - 1)
    )
    parity_bits = (
        np.bincount(bit_positions, minlength=n_bits.sum()).astype(np.uint8) & 1
    )
    return RaggedArray(np.packbits(parity_bits).view(np.uint64), n_bits // 64)


def hamming_distances(
    bitmaps: RaggedArray, narrower_idx: np.ndarray, wider_idx: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance for each bitmap pair, XOR-folding the wider bitmap to the narrower one's width."""
    distances = np.empty(len(narrower_idx), np.int64)
    widths = bitmaps.lengths[narrower_idx]
    for width in np.unique(widths):
        pair_idx = np.flatnonzero(widths == width)
        is_selected = np.zeros(len(bitmaps), bool)
        is_selected[narrower_idx[pair_idx]] = is_selected[wider_idx[pair_idx]] = True
        unfolded = bitmaps.take(np.flatnonzero(is_selected))
        row_idx = np.cumsum(is_selected) - 1
        folded = np.bitwise_xor.reduceat(
            unfolded.values.reshape(-1, width), unfolded.bounds[:-1] // width
        )
        for batch in np.array_split(pair_idx, len(pair_idx) * width // 2**17 + 1):
            differing_bits = (
                folded[row_idx[narrower_idx[batch]]] ^ folded[row_idx[wider_idx[batch]]]
            )
            distances[batch] = np.bitwise_count(differing_bits).sum(axis=1)
    return distances
