"""Bayesian language identification that combines evidence from a document's text, markup and URL.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | suffix, domain, host)

Only the text model is fitted on labels. Each document's text-only probabilities then serve as soft votes, which are
aggregated to estimate the other two factors. A declared language is therefore weighted by how often that declaration
agrees with the text, and the prior for a host with few pages backs off to its domain and then to its suffix.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from tillbook.llm.arrays import split_batches
from tillbook.llm.language_model import LanguageModel, log_likelihoods, hash_trigrams
from tillbook.llm.rows import join_annotations, to_keyed_rows, from_keyed_rows
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import condense, materialize, short_lived_scratch

UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
COUNTRY_SUFFIXES = {
    "de": ["at", "de", "li"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe", "uy", "ve"],
    "fr": ["fr", "mc", "sn"],
    "it": ["it", "sm"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}
# Assumed accuracy of a country suffix or declared language before observing the corpus.
_INITIAL_HINT_ACCURACY = 0.8

_HOST_LEVELS = ("suffix", "domain", "host")
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,32};"
)
_HTML_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_SUFFIX_PATTERN = r"\.([^.0-9][^.]*)$"


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the visible `text`, `declared` language and `host` for each `page_id` from its `html` and `url`."""

    def extract_first_match(column: str, pattern: str) -> Column:
        return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))

    return pages.select(
        "page_id",
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        coalesce(
            extract_first_match("html", _HTML_LANGUAGE_PATTERN),
            extract_first_match("html", _META_LANGUAGE_PATTERN),
        ).alias("declared"),
        extract_first_match("url", _HOST_PATTERN).alias("host"),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    host: str | None = None,
    declared: str | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 5,
    id_column: str = "doc_id",
) -> DataFrame:
    """Annotate `docs` with the most likely `language`, its probability as `confidence`, and an `accepted` flag.

    `host` and `declared` optionally name the columns holding a document's host or source and its declared language.
    `smoothing` is the pseudocount of votes that each level of the host hierarchy inherits from its parent. A document
    is accepted if it contains letters and is classified as a `wanted` language (default: all model languages) with at
    least `min_confidence`. Text that matches no model language is labelled "und". Ties go to the first language.

    A null host or declared language contributes no evidence. Null or empty text is classified from the other evidence,
    contributes no votes and is rejected. Texts are never truncated. Rows with duplicate or null ids are treated as
    separate documents. Empty input gives an empty result. Other columns are preserved unless an output overwrites them.
    """
    rows = to_keyed_rows(docs, id_column)
    classes = (*model.languages, UNDETERMINED)

    def get_field(name: str | None) -> Column:
        return coalesce(col("row")[name].cast("string"), lit("")) if name else lit("")

    # Encode the declared language as a class index: the last class if unknown, or -1 if missing.
    position = array_position(
        lit([name.lower() for name in classes]), lower(get_field(declared))
    )
    declared_index = (
        when(get_field(declared) == "", -1)
        .when(position > 0, position - 1)
        .otherwise(len(classes) - 1)
    )
    inputs = rows.select(
        "key", lower(get_field(host)), declared_index, get_field("text")
    )
    inputs = inputs.toDF("key", "host", "declared", "text")
    with short_lived_scratch() as persist_result:
        scored = materialize(_score_texts(inputs, model))
        declared_votes = np.zeros((len(classes) + 1, len(classes)))
        for class_index, votes in _sum_votes(
            scored, "declared", len(classes)
        ).collect():
            declared_votes[class_index] = votes
        evidence = lookup(
            scored,
            materialize(_aggregate_host_votes(scored, len(classes))),
            "host",
            "left",
        )
        predictions = persist_result(
            _combine_evidence(evidence, classes, declared_votes, smoothing)
        )

    is_wanted = col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    accepted = col("has_letters") & is_wanted & (col("confidence") >= min_confidence)
    return from_keyed_rows(
        join_annotations(rows, predictions),
        language="language",
        confidence="confidence",
        accepted=accepted,
    )


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _score_texts(inputs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each text with its log `likelihoods`, the soft `votes` derived from them and a `has_letters` flag."""
    log_ratios = inputs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**18):
            trigrams = hash_trigrams(batch["text"])
            likelihoods = log_likelihoods(log_ratios.value, trigrams)
            has_letters = trigrams.lengths > 0
            # Quantize votes to multiples of 1/1024 so their sums are exact regardless of aggregation order.
            votes = np.round(_softmax(likelihoods) * has_letters[:, None] * 1024) / 1024
            scores = {
                "has_letters": has_letters,
                "likelihoods": to_list_array(likelihoods),
                "votes": to_list_array(votes),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("key", "host", "declared")} | scores
            )

    schema = "key long, host string, declared long, has_letters boolean, likelihoods array<double>, votes array<double>"
    return inputs.mapInArrow(score_batches, schema)


def _sum_votes(df: DataFrame, group_column: str, n_classes: int) -> DataFrame:
    return df.groupBy(group_column).agg(
        array(*(F.sum(col("votes")[i]) for i in range(n_classes))).alias("votes")
    )


def _aggregate_host_votes(scored: DataFrame, n_classes: int) -> DataFrame:
    """Return each `host` with its `suffix` and its host, domain and suffix vote totals (null for a missing level)."""
    levels = {
        "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": regexp_extract("host", _SUFFIX_PATTERN, 1),
    }
    hosts = condense(
        _sum_votes(scored.where("host != ''"), "host", n_classes).withColumns(levels)
    )
    host_votes = hosts.withColumnRenamed("votes", "host_votes")
    for level in levels:
        level_votes = _sum_votes(hosts.where(col(level) != ""), level, n_classes)
        host_votes = lookup(
            host_votes,
            level_votes.withColumnRenamed("votes", f"{level}_votes"),
            level,
            "left",
        )
    return host_votes.drop("domain")


def _combine_evidence(
    evidence: DataFrame,
    classes: tuple[str, ...],
    declared_votes: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Predict each document's class. `declared_votes` has one row per declared class and a last row for undeclared."""
    n = len(classes)
    corpus_prior = (declared_votes.sum(axis=0) + smoothing / n) / (
        declared_votes.sum() + smoothing
    )
    hint_weights = _INITIAL_HINT_ACCURACY * np.eye(n)
    confusion = declared_votes[:n] + smoothing * (
        hint_weights + (1 - _INITIAL_HINT_ACCURACY) / n
    )
    # In both matrices, row -1 represents missing evidence.
    declared_likelihoods = np.vstack([confusion / confusion.sum(axis=0), np.ones(n)])
    country_priors = np.vstack(
        [hint_weights + (1 - _INITIAL_HINT_ACCURACY) * corpus_prior, corpus_prior]
    )
    suffix_to_class = {
        suffix: i
        for i, name in enumerate(classes)
        for suffix in COUNTRY_SUFFIXES.get(name, [])
    }

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            names = [
                *(f"{level}_votes" for level in _HOST_LEVELS),
                "votes",
                "likelihoods",
            ]
            columns = (batch[name].fill_null([0.0] * n) for name in names)
            *votes, likelihoods = (
                column.flatten().to_numpy().reshape(-1, n) for column in columns
            )
            prior = country_priors[
                [
                    suffix_to_class.get(suffix, -1)
                    for suffix in batch["suffix"].to_pylist()
                ]
            ]
            # Subtract the child level's votes at each level to avoid double counting.
            for level_votes, child_votes in zip(votes, votes[1:]):
                other_votes = np.maximum(level_votes - child_votes, 0)
                prior = (other_votes + smoothing * prior) / (
                    other_votes.sum(axis=1, keepdims=True) + smoothing
                )
            posterior = _softmax(
                likelihoods
                + np.log(prior * declared_likelihoods[batch["declared"].to_numpy()])
            )
            language = pa.array(classes).take(posterior.argmax(axis=1))
            predictions = {"language": language, "confidence": posterior.max(axis=1)}
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "has_letters": batch["has_letters"],
                    **predictions,
                }
            )

    return evidence.mapInArrow(
        predict_batches,
        "key long, has_letters boolean, language string, confidence double",
    )
