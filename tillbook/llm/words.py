"""Split UTF-8 texts into words and hash them, one batch of documents at a time."""

import string
from collections.abc import Iterable

import numpy as np

from tillbook.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, span_indices


def byte_class(members: Iterable[int]) -> bytes:
    """Build a byte membership lookup table for `in_byte_class`."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(string.whitespace.encode()))
# All bytes of non-ASCII characters are treated as letters.
LETTERS = byte_class([*string.ascii_letters.encode(), *range(128, 256)])
LETTERS_AND_DIGITS = byte_class(
    [*string.ascii_letters.encode(), *string.digits.encode(), *range(128, 256)]
)

_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def in_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.lengths
    )


def hash_words(
    texts: RaggedArray, word_bytes: bytes = NOT_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Return 64-bit hashes of each text's words (runs of `word_bytes`) and their start offsets in `texts.values`."""
    in_word = np.pad(in_byte_class(texts.values, word_bytes), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    hashes = _hash_spans(texts.values, starts, ends - starts)
    return RaggedArray(hashes, np.diff(np.searchsorted(starts, texts.bounds))), starts


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte chunks, mixing each chunk with its distance from the end of the span."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    n_chunks = (lengths + 7) // 8
    chunk_offsets = RaggedArray(span_indices(0, n_chunks) * 8, n_chunks)
    remaining_bytes = chunk_offsets.spread(lengths) - chunk_offsets.values
    chunks = (
        uint64_view[chunk_offsets.spread(starts) + chunk_offsets.values]
        & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    )
    return chunk_offsets.sums(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    )
