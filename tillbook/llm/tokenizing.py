"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

import os
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import RaggedArray
from tillbook.llm.words import byte_class, in_byte_class

# Binary columns store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 2**22

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256

# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE_BYTES = byte_class(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xEF), *range(0xF0, 0xF5)]
)
_ASCII_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(b".,")


def default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer from a local file on the driver and broadcast it with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer)


class Encoder:
    """Produces the same ids as `tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    Byte-level tokens never cross the start of a word, so for these tokenizers texts are split into words and the
    ids are cached. Encoding each distinct word once per task is several times faster. Other tokenizers fall back
    to encoding the full texts.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        self.remembered: dict[bytes, bytes] = {}
        # Length in bytes of each token's text, populated lazily.
        self.token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        self.keeps_words_apart = _respects_word_boundaries(tokenizer)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, treating nulls as empty strings."""
        ids = (
            self._by_word(texts)
            if self.keeps_words_apart
            else self._encode(texts.fill_null("").to_pylist())
        )
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], self.end_id), ids.lengths + 1
        )

    def _encode(self, texts: list[str]) -> RaggedArray:
        # Encode one text per call so that `tokenizers` uses only the core assigned to this task.
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), list(map(len, ids))
        )

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = _token_boundaries(text_bytes.values)
        is_boundary[text_bytes.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = (
            RaggedArray(text_bytes.values, np.diff(word_bounds))
            .to_binary()
            .dictionary_encode()
        )

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = list(map(self.remembered.get, distinct_words))
        cache_misses = [index for index, ids in enumerate(encoded_words) if ids is None]
        cache_has_capacity = len(self.remembered) < _WORD_CACHE_SIZE
        for index, ids in zip(
            cache_misses,
            self._encode_words([distinct_words[index] for index in cache_misses]),
        ):
            encoded_words[index] = ids
            if (
                cache_has_capacity
                and len(distinct_words[index]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self.remembered[distinct_words[index]] = ids

        ids = RaggedArray.of_bytes(
            pa.array(encoded_words, pa.large_binary()), TOKEN_ID_DTYPE
        ).take(words.indices.to_numpy())
        return RaggedArray(
            ids.values,
            np.diff(ids.bounds[np.searchsorted(word_bounds, text_bytes.bounds)]),
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated batches, then split the ids by word using the token byte lengths."""
        joined = b"".join(words)
        bounds = np.cumsum([0, *map(len, words)])
        is_batch_start = ~_token_boundaries(np.frombuffer(joined, np.uint8))[bounds]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._encode(
            [
                joined[start:end].decode()
                for start, end in pairwise(bounds[is_batch_start].tolist())
            ]
        ).values
        for token_id in np.unique(ids[self.token_bytes[ids] == 0]).tolist():
            self.token_bytes[token_id] = len(self.tokenizer.id_to_token(token_id))
        token_counts = np.diff(
            np.searchsorted(np.cumsum(self.token_bytes[ids]), bounds, "right")
        )
        return (
            RaggedArray(ids, token_counts)
            .to_binary()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check that tokens never cross `_token_boundaries` and that each token character maps to one byte of text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or not isinstance(model, BPE)
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii() and set(token.content).isdisjoint(" .,")
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed byte-level token boundaries: before a word's leading space and between a letter and `.` or `,`."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & in_byte_class(data[1:], _VISIBLE_BYTES)
    is_boundary[1:-1] |= in_byte_class(data[:-1], _ASCII_LETTERS) & in_byte_class(
        data[1:], _PUNCTUATION
    )
    return is_boundary
