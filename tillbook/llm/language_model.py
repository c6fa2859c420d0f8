"""A naive Bayes language classifier over hashed byte trigrams, fitted on a bounded sample of labelled texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from tillbook.llm.arrays import RaggedArray, split_batches
from tillbook.llm.words import LETTERS

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# Caps the model at 128 MB, since it is broadcast to every executor.
_MAX_LANGUAGES = 256
# Minimum fraction of a text assumed to be noise that matches no language, such as names, typos or quotations.
_MIN_NOISE = 0.1
_LETTERS_OR_ZERO = bytes(byte if LETTERS[byte] else 0 for byte in range(256))


class LanguageModel(NamedTuple):
    """Log-likelihood ratios per language and trigram bucket, relative to random bytes."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def hash_trigrams(texts: pa.Array) -> RaggedArray:
    """Return each text's hash buckets for the trigrams centered on a letter byte. All non-letters map to zero."""
    data = RaggedArray.of_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(data.values.tobytes().translate(_LETTERS_OR_ZERO), np.uint8)
    padded = np.pad(np.insert(letters, data.bounds[1:], 0), 1).astype(np.uint32)
    buckets = (
        (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(0x9E3779B1)
    ) >> (32 - _BUCKET_BITS)
    return RaggedArray(buckets, data.lengths + 1).where(padded[1:-1] > 0)


def log_likelihoods(log_ratios: np.ndarray, trigrams: RaggedArray) -> np.ndarray:
    """Return each text's log-likelihood ratio per language, plus a final zero column for the no-language baseline.

    Scores are divided by three because each byte appears in three trigrams.
    """
    buckets = trigrams.values.astype(np.intp)
    scores = [
        trigrams.sums(language_ratios.take(buckets)) / 3
        for language_ratios in log_ratios
    ]
    return np.column_stack([*scores, np.zeros(len(trigrams))])


def fit_language_model(
    labelled_docs: DataFrame, texts_per_language: int = 2000
) -> LanguageModel:
    """Fit the model on a hash-based sample of about `texts_per_language` full texts for each `lang` label.

    Rows with a null or empty label or text are ignored. If there are no labelled rows, the model has no languages.
    """
    docs = labelled_docs.select(
        "doc_id", col("lang").cast("string"), col("text").cast("string")
    ).where("lang != ''")
    doc_counts = dict(
        docs.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"Column lang has more than {_MAX_LANGUAGES} values.")
    n_languages = len(doc_counts)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            trigrams = hash_trigrams(batch["text"])
            cells = (
                trigrams.spread(batch["language"].to_numpy() * _BUCKETS)
                + trigrams.values
            )
            yield pa.record_batch(
                list(np.unique(cells, return_counts=True)), ["cell", "n"]
            )

    language_index = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    n_labelled = get(
        lit(list(doc_counts.values())).cast("array<long>"), language_index.cast("int")
    )
    sample = docs.where(
        pmod(xxhash64("doc_id", "text"), n_labelled) < texts_per_language
    )
    partial_counts = sample.select(language_index.alias("language"), "text").mapInArrow(
        count_trigrams, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((n_languages, _BUCKETS), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    n_total = counts.sum(axis=1, keepdims=True)
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    # Witten-Bell smoothing: a higher share of distinct trigrams reserves more probability mass for unseen ones.
    noise = np.maximum((n_distinct + 1) / (n_distinct + n_total + 1), _MIN_NOISE)
    ratios = (1 - noise) * counts * _BUCKETS / np.maximum(n_total, 1) + noise
    return LanguageModel(tuple(doc_counts), np.log(ratios).astype(np.float32))
