"""Fingerprint documents with spot signatures and cluster near-duplicates.

Based on Theobald et al., "SpotSigs" (2008). Stop words such as articles are common in prose but rare in menus and
tables. Each signature combines one such anchor word with the chain of content words that follows it, so a
fingerprint captures a document's main content and gives little weight to boilerplate.
"""

import base64
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    md5,
    octet_length,
    xxhash64,
)

from tillbook.llm.arrays import GOLDEN_GAMMA, RaggedArray, overlap, mix64, split_batches
from tillbook.llm.linking import cluster_by_similarity
from tillbook.llm.rows import join_annotations, to_keyed_rows, from_keyed_rows
from tillbook.llm.set_filters import as_fraction, select_prefix_elements
from tillbook.llm.words import LETTERS_AND_DIGITS, hash_words, lower_ascii
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize, short_lived_scratch

# Articles and forms of "to be", one line each for English, German, French and Spanish.
ANCHORS = """
    a an are is the was
    das der die ein eine ist
    est la le les un une
    el es las los una
""".split()

# Conjunctions, prepositions and pronouns of the same languages. Chains skip these words and the anchors.
FUNCTION_WORDS = """
    and as at be by for from in it of on or that this to with
    als auf dem den des für im mit nicht sich und von zu
    au avec dans de du en et par pas pour que qui sur
    al con del lo no para por se su y
""".split()

_SIGNATURE_DTYPE = np.dtype("<u8")
# Prevents floating-point error in a logarithm or product from pruning a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: an anchor followed by `chain_length` content words, `spot_distance` content words apart.

    For each window of `stretch` consecutive words without an anchor (e.g. a list or another language), the chain with
    the minimum hash that starts in the window is also selected (winnowing). Selection depends only on local content,
    so a copied passage keeps its signatures at any position. Set `stretch` to 0 to disable this. Texts with fewer than
    `min_signatures` anchor signatures are padded with their lowest-hash non-anchor chains to distinguish short texts.
    """

    anchors: Sequence[str] = tuple(ANCHORS)
    skipped: Sequence[str] = tuple(FUNCTION_WORDS)
    chain_length: int = 2
    spot_distance: int = 1
    min_signatures: int = 16
    stretch: int = 16

    def signatures(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit signatures of each text."""
        words = _tokenize_and_hash(texts)
        is_anchor = _is_in_word_list(words.values, self.anchors)
        is_content = ~is_anchor & ~_is_in_word_list(words.values, self.skipped)
        content_hashes = np.append(words.values[is_content], np.uint64(0))
        content_ranks = np.cumsum(is_content)
        content_ends = np.cumsum(words.sums(is_content))

        def hash_chains(is_start: np.ndarray) -> RaggedArray:
            starts = words.where(is_start)
            hashes = starts.values
            indices = content_ranks[is_start] - 1
            ends = starts.spread(content_ends)
            for _ in range(self.chain_length):
                indices += self.spot_distance
                hashes = (
                    hashes * GOLDEN_GAMMA
                    + content_hashes[np.where(indices < ends, indices, -1)]
                )
            return RaggedArray(mix64(hashes), starts.lengths)

        spot_sigs = hash_chains(is_anchor).distinct()
        n_missing = self.min_signatures - spot_sigs.lengths
        fallback_sigs = hash_chains(~is_anchor & words.spread(n_missing > 0)).distinct()
        if self.stretch:
            run_ids = np.cumsum(is_anchor) + words.spread(np.arange(len(words)))
            in_long_run = ~is_anchor & (
                np.bincount(run_ids, ~is_anchor)[run_ids] >= self.stretch
            )
            is_start = is_anchor.copy()
            is_start[in_long_run] = _is_window_minimum(
                hash_chains(in_long_run).values, run_ids[in_long_run], self.stretch
            )
            spot_sigs = hash_chains(is_start).distinct()
        return [
            np.union1d(sigs, fallback[:n]) if n > 0 else sigs
            for sigs, fallback, n in zip(spot_sigs, fallback_sigs, n_missing.tolist())
        ]


def _is_window_minimum(
    hashes: np.ndarray, run_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of hashes that are the minimum of any sliding window of size `width` within a single run."""
    n_windows = max(len(hashes) - width + 1, 0)
    shifts = [slice(offset, offset + n_windows) for offset in range(width)]
    window_minima = reduce(np.minimum, (hashes[shift] for shift in shifts))
    in_same_run = run_ids[shifts[0]] == run_ids[shifts[-1]]
    is_minimum = np.zeros(len(hashes), bool)
    for shift in shifts:
        is_minimum[shift] |= in_same_run & (hashes[shift] == window_minima)
    return is_minimum


def _tokenize_and_hash(texts: pa.Array) -> RaggedArray:
    return hash_words(lower_ascii(RaggedArray.of_bytes(texts)), LETTERS_AND_DIGITS)[0]


def _is_in_word_list(hashes: np.ndarray, word_list: Sequence[str]) -> np.ndarray:
    word_list_hashes = _tokenize_and_hash(pa.array([" ".join(word_list)])).values
    return pc.is_in(hashes, pa.array(word_list_hashes)).to_numpy(zero_copy_only=False)


def _decode_fingerprints(fingerprints: pa.Array) -> RaggedArray:
    decoded = [
        base64.b64decode(fingerprint or "") for fingerprint in fingerprints.to_pylist()
    ]
    return RaggedArray.of_bytes(pa.array(decoded, pa.large_binary()), _SIGNATURE_DTYPE)


def fingerprint(text: Column | str, scheme: SpotSigs = SpotSigs()) -> Column:
    """Return the base64-encoded sorted signatures of the full text. Identical texts have identical fingerprints.

    Words are runs of letters and digits, with ASCII letters lowercased. Texts that are null, empty or have no words get
    an empty fingerprint. Size grows with the text: a signature starts in every window of `scheme.stretch` words.
    """

    @arrow_udf("string")
    def spot_fingerprint(texts: pa.Array) -> pa.Array:
        signature_sets = (
            signatures
            for batch in split_batches([texts])
            for signatures in scheme.signatures(batch)
        )
        return pa.array(
            [
                base64.b64encode(signatures.astype(_SIGNATURE_DTYPE))
                for signatures in signature_sets
            ],
            pa.string(),
        )

    return spot_fingerprint(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def count_signatures(fingerprint: Column | str) -> Column:
    return floor(octet_length(fingerprint) / 4 * 3 / _SIGNATURE_DTYPE.itemsize)


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set's `size` to a partition. Pairs that meet `threshold` fall in the same or adjacent partitions."""
    return floor(
        log(greatest(size, lit(1))) / (_ROUNDING_TOLERANCE - math.log(threshold))
    )


def jaccard_similarity(
    first: Column | str, second: Column | str, at_least: float = 0
) -> Column:
    """Return the Jaccard similarity of two fingerprints: 0 if below `at_least`, and 1 if both are empty or null.

    Skips the intersection for pairs that can be pruned by length alone.
    """

    @arrow_udf("double")
    def pruned_jaccard(left_encoded: pa.Array, right_encoded: pa.Array) -> pa.Array:
        left = _decode_fingerprints(left_encoded)
        right = _decode_fingerprints(right_encoded)
        min_sizes = np.minimum(left.lengths, right.lengths)
        max_sizes = np.maximum(left.lengths, right.lengths)
        candidates = np.flatnonzero(
            (min_sizes > 0) & (min_sizes + _ROUNDING_TOLERANCE >= at_least * max_sizes)
        )
        n_shared = np.zeros(len(left))
        n_shared[candidates] = list(
            map(overlap, left.take(candidates), right.take(candidates))
        )
        similarity = np.divide(
            n_shared,
            min_sizes + max_sizes - n_shared,
            out=np.ones(len(left)),
            where=max_sizes > 0,
        )
        return pa.array(np.where(similarity >= at_least, similarity, 0))

    return pruned_jaccard(first, second)


def group_similar(
    docs: DataFrame,
    threshold: float = 0.8,
    scheme: SpotSigs = SpotSigs(),
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate `docs`, adding `n_signatures` and `group_id` (the lowest `doc_id` in the cluster).

    Clusters are the connected components of pairs with similarity of at least `threshold`, with no false negatives.
    Documents are partitioned by signature count and compared only within the same or adjacent partitions. Prefix
    filtering indexes just enough of each document's rarest signatures that any similar pair shares one. `linking`
    then verifies these candidate pairs; `block_size` only controls how that work is split.

    A text that is null, empty or has no words forms a singleton cluster. Texts are never truncated. Rows with
    duplicate or null ids are separate documents; null ids sort last. Empty input produces an empty result.
    Other columns pass through unless overwritten by an output column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = to_keyed_rows(docs)
    with short_lived_scratch() as persist_result:
        fingerprinted = rows.select(
            "key", fingerprint("row.text", scheme).alias("content")
        )
        fingerprints = materialize(
            fingerprinted.withColumns(
                {"size": count_signatures("content"), "digest": md5("content")}
            )
        )
        canonical_keys = materialize(
            fingerprints.where("size > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("key"))
        )
        distinct_fingerprints = materialize(
            fingerprints.drop("digest").join(canonical_keys, "key", "semi")
        )
        prefix_index = materialize(
            _build_prefix_index(distinct_fingerprints, threshold)
        )
        clusters = cluster_by_similarity(
            prefix_index,
            distinct_fingerprints,
            _decode_fingerprints,
            threshold,
            block_size,
        )

        roots = canonical_keys.join(clusters, "key", "left").select(
            "digest", coalesce("root", "key").alias("root")
        )
        root_ids = materialize(
            roots.join(rows.selectExpr("key AS root", "row.doc_id AS root_id"), "root")
        )
        annotations = persist_result(
            lookup(fingerprints.drop("content"), root_ids, "digest", "left").drop(
                "digest"
            )
        )
    return from_keyed_rows(
        join_annotations(rows, annotations),
        n_signatures="size",
        group_id=coalesce("root_id", "row.doc_id"),
    )


def _build_prefix_index(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Index each document by its rarest signatures, in both its own length partition and the next."""
    prefixes = select_prefix_elements(
        fingerprints.withColumn("root", col("key")),
        _decode_fingerprints,
        as_fraction(threshold),
    )
    partition = length_partition(col("size"), threshold)
    buckets = array(xxhash64(partition, "element"), xxhash64(partition + 1, "element"))
    return prefixes.select("key", "size", explode(buckets).alias("bucket"))
