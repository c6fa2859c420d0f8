"""Best-two-fit bin packing of tokenized documents into fixed-capacity sequences.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by two unpacked
pieces if that leaves less unused space (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991).
Pieces of equal length are interchangeable, so the algorithm runs on a histogram of piece lengths. The histogram has
at most `capacity` rows regardless of corpus size, and the result is as tight as packing every piece on a single
machine. Spark then assigns row numbers to the pieces and joins them to the packing plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import RaggedArray, split_batches, span_indices
from tillbook.llm.tokenizing import (
    TEXT_BYTES_PER_BATCH,
    TOKEN_ID_DTYPE,
    Encoder,
    broadcast_tokenizer,
)
from tillbook.operators.numbering import with_row_number
from tillbook.sources.scratch import materialize

# Document sort order. `doc_key` is arbitrary and only breaks ties between identical rows.
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash", "doc_key")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Split `docs` into pieces of at most `capacity` tokens and pack them into sequences using best-two-fit.

    Each document is tokenized and terminated with `end_id`. Only documents longer than `capacity` are split, and
    every piece after the first is full. Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (within
    the document), `length`, `sequence_id`, `offset` (within the sequence) and `ids` (binary, little-endian uint32).
    Sequence ids are contiguous from 0. Pieces of equal length are ordered by document id, so the output is
    deterministic.

    Null or empty text produces only `end_id`, and text is never truncated. Rows with duplicate or null ids are
    packed as separate documents, distinguished by `doc_key`. Empty input returns an empty result.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    compact_dtype = np.min_scalar_type(
        max(tokenizer.value.get_vocab_size() - 1, end_id)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer.value, end_id)
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            token_ids = encode(batch["text"])
            n_pieces = -(-token_ids.lengths // capacity)
            doc_idx, piece_idx = np.repeat(
                np.arange(len(token_ids)), n_pieces
            ), span_indices(0, n_pieces)
            end = (
                token_ids.lengths[doc_idx]
                - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            key_columns = {
                name: batch[name].take(doc_idx) for name in _DOCUMENT_KEY_COLUMNS
            }
            span_columns = {
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
            }
            compact_ids = RaggedArray(
                token_ids.values.astype(compact_dtype), end - start
            ).to_binary()
            yield pa.record_batch({**key_columns, **span_columns, "ids": compact_ids})

    @arrow_udf("binary")
    def upcast_token_ids(compact_ids: pa.Array) -> pa.Array:
        token_ids = RaggedArray.of_bytes(compact_ids, compact_dtype)
        return RaggedArray(
            token_ids.values.astype(TOKEN_ID_DTYPE), token_ids.lengths
        ).to_binary()

    text = col("text").cast("string")
    keyed_docs = docs.select(
        col("doc_id").cast("long"), xxhash64(text), monotonically_increasing_id(), text
    )
    texts = keyed_docs.toDF(*_DOCUMENT_KEY_COLUMNS, "text")
    schema = "doc_id long, text_hash long, doc_key long, piece int, start long, length long, ids binary"
    pieces = materialize(texts.mapInArrow(tokenize_and_split, schema))
    packed_df = pieces.join(
        _assign_sequence_offsets(pieces, capacity).hint("shuffle_hash"),
        ["doc_key", "piece"],
    )
    token_ids = upcast_token_ids("ids").alias("ids")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "sequence_id",
        "offset",
        token_ids,
        "doc_key",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_sequence_offsets(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece."""
    length_counts = dict(sorted(pieces.groupBy("length").count().collect()))
    next_row_number = dict(
        zip(length_counts, accumulate(length_counts.values(), initial=0))
    )
    # Each run maps consecutively numbered pieces to the same offset in consecutive sequences.
    runs, next_sequence_id = [], 0
    for lengths, repeats in best_two_fit(length_counts, capacity):
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            runs.append(
                (length, next_row_number[length], repeats, next_sequence_id, offset)
            )
            next_row_number[length] += repeats
        next_sequence_id += repeats
    columns = ["length", "first_number", "repeats", "first_sequence", "offset"]
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(np.array(runs, np.int64).reshape(-1, 5).T), columns)
    )

    sort_columns = ["length", *_DOCUMENT_KEY_COLUMNS, "piece"]
    numbered_df = with_row_number(
        pieces.select(sort_columns), sort_columns, "number", start=0
    )
    run_offset = col("number") - col("first_number")
    # Safe to broadcast: each packing pattern nearly exhausts one length, so the plan size is bounded by the
    # capacity rather than the corpus size.
    matched_df = numbered_df.join(broadcast(plan), "length").where(
        run_offset.between(0, col("repeats") - 1)
    )
    return matched_df.select(
        "doc_key",
        "piece",
        (col("first_sequence") + run_offset).alias("sequence_id"),
        "offset",
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns for a length histogram, as (piece lengths in a sequence, consecutive repeat count)."""
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(length_counts)] = list(length_counts.values())
    while unpacked.any():
        available = unpacked.copy()
        lengths = []
        free_space = capacity
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            longest = int(candidate_lengths[-1])
            n_selected = min(int(available[longest]), free_space // longest)
            lengths += [longest] * n_selected
            available[longest] -= n_selected
            free_space -= longest * n_selected

        considered_counts = Counter(lengths)
        pair = _find_best_fit_pair(available, free_space + lengths[-1])
        if sum(pair) > lengths[-1]:
            lengths[-1:] = pair
            considered_counts.update(pair)
        # The pattern repeats as long as every piece considered, including a swapped-out one, is still available.
        used_counts = Counter(lengths)
        repeats = 1 + min(
            int(unpacked[length] - considered_counts[length]) // n
            for length, n in used_counts.items()
        )
        for length, n in used_counts.items():
            unpacked[length] -= n * repeats
        yield lengths, repeats


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the lengths of the two available pieces that best fill `free_space`, or an empty list if no pair fits.

    Ties go to the most balanced pair, to conserve short pieces.
    """
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (available[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return []
    best_idx = np.flatnonzero(totals == totals.max())[-1]
    return [int(longer[best_idx]), int(shorter[best_idx])]
