"""Detect groups of near-duplicate documents with min-max hashing and verify them on full shingle sets.

For each random permutation of the shingles, the signature stores both the minimum and the maximum of a set. Each
matches between two sets with probability equal to their Jaccard similarity, so a signature needs half the hash
evaluations of plain MinHash, and its estimate has slightly lower variance (Ji et al., "Min-Max Hash for Jaccard
Similarity", 2013). Documents that match on an entire LSH band of the signature become candidates for `linking`.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, explode, when

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    split_batches,
    span_indices,
)
from tillbook.llm.linking import cluster_by_similarity
from tillbook.llm.rows import join_annotations, to_keyed_rows, from_keyed_rows
from tillbook.llm.words import hash_words, lower_ascii
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import condense, materialize, short_lived_scratch

_SET_DIGEST_COLUMNS = ["digest", "second_digest"]
# Use the longest band in which a pair at the threshold collides with at least this probability: six values at 0.8.
_BAND_COLLISION_PROBABILITY = 0.25
_MAX_BAND_LENGTH = 32


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    block_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the group's lowest `doc_id`) and `kept` (true for that document) to `docs`.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles of
    `shingle_words` words, or a single shingle of all its words if it has fewer. Two documents are linked if the
    Jaccard similarity of their sets is at least `threshold`; groups are the connected components. Every link is
    verified on the full sets of 64-bit shingle hashes. LSH misses a pair exactly at the threshold with probability
    `false_negative_rate`, and more similar pairs far less often. `block_size` only affects how work is partitioned.

    Texts are never truncated. Null, empty or blank text has no shingles and forms a singleton group. Rows with
    duplicate or null ids are treated as separate documents, and exactly one row per group is marked `kept`; null ids
    sort last. Empty input returns an empty result. Other columns pass through unless an output column overwrites them.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    rows = to_keyed_rows(docs)
    texts = rows.select("key", col("row.text").cast("string").alias("content"))
    with short_lived_scratch() as persist_result:
        sketches = materialize(
            _compute_sketches(
                texts,
                shingle_words,
                *choose_lsh_bands(threshold, false_negative_rate),
                seed
            )
        )
        # Deduplicate identical shingle sets, so only the lowest-key document of each enters the similarity search.
        unique_sets = materialize(
            sketches.where("size > 0")
            .groupBy(*_SET_DIGEST_COLUMNS, "size")
            .agg(
                F.min("key").alias("key"),
                count("*").alias("n_copies"),
                any_value("buckets").alias("buckets"),
            )
        )
        members = unique_sets.select("key", "size", explode("buckets").alias("bucket"))
        groups = cluster_by_similarity(
            members,
            texts,
            partial(shingle_sets, width=shingle_words),
            threshold,
            block_size,
        )

        duplicate_sets = unique_sets.join(groups, "key", "left").where(
            "n_copies > 1 OR root IS NOT NULL"
        )
        roots = duplicate_sets.select(
            *_SET_DIGEST_COLUMNS, coalesce("root", "key").alias("root")
        )
        root_ids = condense(
            roots.join(rows.selectExpr("key AS root", "row.doc_id AS root_id"), "root")
        )
        annotations = persist_result(
            lookup(
                sketches.drop("buckets"), root_ids, _SET_DIGEST_COLUMNS, "left"
            ).drop(*_SET_DIGEST_COLUMNS)
        )

    is_canonical = col("root").isNull() | (col("root") == col("key"))
    component_id = when(is_canonical, col("row.doc_id")).otherwise(col("root_id"))
    return from_keyed_rows(
        join_annotations(rows, annotations),
        n_shingles="size",
        component_id=component_id,
        kept=is_canonical,
    )


def choose_lsh_bands(threshold: float, false_negative_rate: float) -> tuple[int, int]:
    """Return the band count and length that miss a pair at `threshold` with probability at most `false_negative_rate`."""
    band_length = max(
        (
            n
            for n in range(1, _MAX_BAND_LENGTH + 1)
            if threshold**n >= _BAND_COLLISION_PROBABILITY
        ),
        default=1,
    )
    min_bands = (
        math.log(false_negative_rate) / math.log1p(-(threshold**band_length))
        if threshold < 1
        else 1
    )
    return 2 * math.ceil(min_bands / 2), band_length


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted hashes of each text's distinct shingles."""
    words, _ = hash_words(lower_ascii(RaggedArray.of_bytes(texts)))
    # Zero padding separates adjacent texts and completes the single shingle of a short text.
    text_starts = words.bounds[:-1] + np.arange(len(words)) * width
    padded = np.zeros(len(words.values) + len(words) * width, np.uint64)
    padded[span_indices(text_starts, words.lengths)] = words.values
    n_shingles = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    starts = span_indices(text_starts, n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[offset:][starts]
    return RaggedArray(mix64(hashes), n_shingles).distinct()


def min_max_signatures(sets: RaggedArray, n_permutations: int, seed: int) -> np.ndarray:
    """Return one signature column per set: its minima under all permutations, then its maxima. Empty sets get zeros."""
    random_values = mix64(
        np.arange(2 * n_permutations, dtype=np.uint64)
        + mix64(np.array([seed]))
        + GOLDEN_GAMMA
    )
    multipliers, offsets = random_values.astype(np.uint32).reshape(2, -1)
    elements = (sets.values >> np.uint64(32)).astype(np.uint32)
    non_empty = np.flatnonzero(sets.lengths)
    starts = sets.bounds[non_empty]
    permuted = np.empty_like(elements)
    signatures = np.zeros((2, n_permutations, len(sets)), np.uint32)
    for index, (multiplier, offset) in enumerate(zip(multipliers | 1, offsets)):
        np.add(np.multiply(elements, multiplier, out=permuted), offset, out=permuted)
        signatures[0, index, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, index, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(-1, len(sets))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, n_bands: int, band_length: int, seed: int
) -> DataFrame:
    """Compute each document's shingle set `size`, 128-bit set digest and LSH band hashes (`buckets`)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["content"], shingle_words)
            # A band holds either minima or maxima, so its values come from different permutations and are independent.
            bands = min_max_signatures(sets, n_bands * band_length // 2, seed).reshape(
                n_bands, band_length, -1
            )
            buckets = np.arange(n_bands, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            for position in range(band_length):
                buckets = mix64(buckets + bands[:, position])
            doc_buckets = pa.FixedSizeListArray.from_arrays(
                buckets.T.ravel().view(np.int64), n_bands
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": sets.lengths,
                    "digest": sets.sums(sets.values).view(np.int64),
                    "second_digest": sets.sums(mix64(sets.values)).view(np.int64),
                    "buckets": doc_buckets.cast(pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "key long, size long, digest long, second_digest long, buckets array<long>",
    )
