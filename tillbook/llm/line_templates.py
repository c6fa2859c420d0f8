"""Remove lines whose template recurs across documents: menus, notices, log lines and other boilerplate.

Lines are parsed with the fixed-depth tree used by log parsers (He et al., "Drain", 2017). The first level splits on
token count and the next levels on the prefix tokens, so only lines in the same leaf are compared. Tokens containing
a digit, `@` or `/` are masked as variable fields up front. Other fields are learned per leaf from token support: the
number of distinct lines with a given token at a given position. Unlike incremental merging, these counts are
independent of input order and can be aggregated across tasks, so the templates are the same for any leaf size.
Lines matching a leaf's largest templates are then removed and the rest are recounted. When no more templates are
found, lines that share a core (a set of tokens exclusive to them) move to a new leaf and are processed independently.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    log,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    split_batches,
    span_indices,
    rebatch_by_key,
)
from tillbook.llm.rows import join_annotations, to_keyed_rows, from_keyed_rows
from tillbook.llm.words import byte_class, hash_words, in_byte_class
from tillbook.operators.joins import lookup, salted_join, union_by_name
from tillbook.sources.scratch import condense, materialize, short_lived_scratch

_FIELD_MARKER_BYTES = byte_class(b"0123456789@/")
_WILDCARD = 0
_PLACEHOLDER = 1
# Tokens are only compared within the same leaf and position, so a 16-bit code is enough.
_TOKEN_CODE = np.dtype("<u2")
_CANDIDATE_SCHEMA = "leaf long, shape long, leaf_size long, template long, rarest long, log_expected double, is_core boolean"
# Upper bound on word frequency in ordinary prose. A higher frequency within a leaf is not due to chance.
_MAX_WORD_FREQUENCY = 0.1


@dataclass(frozen=True)
class TemplateTree:
    """Fixed-depth parse tree for mining line templates.

    The first `depth` tokens select the leaf. Fields are generalised only while at least a `similarity` fraction of
    the tokens stays constant. A learned template also needs two constant tokens after the prefix. To avoid matching
    prose with a few common words at the same positions, lines form a template only if the probability of that many
    matching at random is below `chance`. This significance test is skipped for a template that has an exclusive token
    or covers at least `evident_share` of its leaf's distinct lines. Leaves with more than `lines_per_task` distinct
    lines are aggregated across tasks; that setting does not affect the result.
    """

    depth: int = 2
    similarity: float = 0.5
    evident_share: float = 0.01
    lines_per_task: int = 200
    chance: float = 1e-4

    def parse(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
        """Return each line's leaf, shape (a hash of the line with rule-based fields masked) and token codes.

        A line that is mostly fields is masked only if a word remains, so purely numeric rows stay distinct. If its
        prefix contains a word, its masked fields count as constant, since no further field could be learned otherwise.
        """
        line_bytes = RaggedArray.of_bytes(lines)
        tokens, starts = hash_words(line_bytes)
        is_field = np.zeros(len(starts), bool)
        is_field[
            np.searchsorted(
                starts,
                np.flatnonzero(in_byte_class(line_bytes.values, _FIELD_MARKER_BYTES)),
                "right",
            )
            - 1
        ] = True
        mostly_fields = tokens.sums(~is_field) < self.similarity * tokens.lengths
        is_word = ~is_field & tokens.spread(mostly_fields)
        is_word[is_word] = _contains_letters(line_bytes, starts, is_word)
        is_field &= tokens.spread(~mostly_fields | (tokens.sums(is_word) > 0))

        positions = tokens.positions()
        is_labelled = tokens.sums(is_word & (positions < self.depth)) > 0
        token_hashes = _hash_with_position(
            np.where(is_field, _WILDCARD, tokens.values), positions
        )
        leaves = mix64(2 * tokens.lengths + is_labelled) + tokens.sums(
            np.where(positions < self.depth, token_hashes, 0)
        )
        mask_codes = tokens.spread(
            np.where(is_labelled, _PLACEHOLDER, _WILDCARD).astype(_TOKEN_CODE)
        )
        codes = np.where(
            is_field, mask_codes, np.maximum(tokens.values.astype(_TOKEN_CODE), 1)
        )
        return (
            leaves.view(np.int64),
            tokens.sums(token_hashes).view(np.int64),
            RaggedArray(codes, tokens.lengths),
        )

    def candidates(
        self, shapes: pa.RecordBatch, tokens: RaggedArray, support: np.ndarray
    ) -> pa.RecordBatch:
        """Generate candidate templates for each distinct line, plus a candidate core to regroup it by.

        A token's `support` is the number of lines in its leaf with that token at that position. The initial reference
        support is the line's k-th highest, where k tokens must stay constant; a token with at most half of it is a
        field. The highest field support becomes the next reference, in case the constants so far are just common words.
        Fields can also contain common words, so each candidate is retried without the tokens that have at least twice
        the reference support. `rarest` is the minimum support of a constant token, and `log_expected` is the log of
        the expected number of lines with all constant tokens, assuming independence.
        """
        leaves = shapes["leaf"].to_numpy().view(np.uint64)
        positions = tokens.positions()
        line_starts = tokens.bounds[:-1]
        line_columns = {
            "leaf": shapes["leaf"],
            "shape": shapes["shape"],
            "leaf_size": support[line_starts],
        }
        log_freqs = np.log(
            np.minimum(
                support / tokens.spread(support[line_starts]), _MAX_WORD_FREQUENCY
            )
        )
        support = np.where(tokens.values == _WILDCARD, 0, support)
        is_prefix = positions < self.depth
        n_constant = np.clip(
            np.ceil(self.similarity * tokens.lengths).astype(np.int64),
            self.depth + 2,
            tokens.lengths,
        )
        sorted_support = support[
            np.lexsort((support, tokens.spread(np.arange(len(tokens)))))
        ]
        ref_support = sorted_support[tokens.bounds[1:] - n_constant]
        candidate_batches = []

        def add_candidates(
            is_field: np.ndarray,
            min_support: np.ndarray,
            row_mask: np.ndarray,
            is_core: bool = False,
        ) -> None:
            templates = leaves + tokens.sums(
                _hash_with_position(
                    np.where(is_field, _WILDCARD, tokens.values), positions
                )
            )
            log_prob = tokens.sums(np.where(is_field | is_prefix, 0, log_freqs))
            candidate_columns = {
                "template": (mix64(templates) if is_core else templates).view(np.int64),
                "rarest": min_support,
                "log_expected": np.log(line_columns["leaf_size"]) + log_prob,
                "is_core": np.full(len(tokens), is_core),
            }
            candidate_batches.append(
                pa.record_batch({**line_columns, **candidate_columns}).filter(row_mask)
            )

        n_core, core_support = _most_common_support(
            RaggedArray(support, tokens.lengths), line_columns["leaf_size"]
        )
        add_candidates(
            support != tokens.spread(core_support),
            core_support,
            n_core > 1,
            is_core=True,
        )
        while np.any(ref_support > 1):
            is_rare = 2 * support <= tokens.spread(ref_support)
            is_common = ~is_prefix & (support >= 2 * tokens.spread(ref_support))
            n_rare = tokens.sums(is_rare)
            n_common = tokens.sums(is_common)
            min_support = sorted_support[
                line_starts + np.minimum(n_rare, tokens.lengths - 1)
            ]
            add_candidates(is_rare, min_support, (ref_support > 1) & (n_rare > 0))
            has_enough_constants = tokens.lengths - n_rare - n_common >= n_constant
            add_candidates(
                is_rare | is_common,
                min_support,
                (ref_support > 1) & (n_common > 0) & has_enough_constants,
            )
            ref_support = np.where(
                n_rare > 0, sorted_support[line_starts + n_rare - 1], 0
            )
        return pa.concat_batches(candidate_batches)

    def is_established(
        self, candidates: pd.DataFrame | DataFrame, log_fn: Callable
    ) -> pd.Series | Column:
        """Check whether each candidate's `n_lines` is significant, using the Chernoff bound (e * expected / n) ** n."""
        n_lines = candidates["n_lines"]
        is_frequent = n_lines >= candidates["leaf_size"] * self.evident_share
        is_significant = n_lines * (
            1 + candidates["log_expected"] - log_fn(n_lines)
        ) < math.log(self.chance)
        return (n_lines > 1) & (
            (n_lines == candidates["rarest"])
            | (~candidates["is_core"] & (is_frequent | is_significant))
        )

    def generalise(self, shapes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Learn templates iteratively from complete leaves, yielding each pass's accepted (`shape`, `template`) pairs."""
        while len(shapes):
            _, inverse, counts = np.unique(
                _hash_leaf_tokens(shapes).values,
                return_inverse=True,
                return_counts=True,
            )
            candidates = self.candidates(
                shapes,
                RaggedArray.of_bytes(shapes["tokens"], _TOKEN_CODE),
                counts[inverse],
            ).to_pandas()
            candidates["n_lines"] = candidates.groupby("template")["shape"].transform(
                "size"
            )
            candidates = candidates[self.is_established(candidates, np.log)]
            templates = candidates[~candidates["is_core"]]
            yield pa.record_batch(
                {
                    name: templates[name].to_numpy(np.int64)
                    for name in ("shape", "template")
                }
            )

            finalised = templates[
                _is_template_final(
                    templates, templates.groupby("leaf")["n_lines"].transform("max")
                )
            ]
            regrouped = candidates[~candidates["leaf"].isin(templates["leaf"])]
            remaining = shapes.filter(
                np.isin(shapes["leaf"], candidates["leaf"])
                & ~np.isin(shapes["shape"], finalised["shape"])
            )
            cores = pa.array(regrouped["template"]).take(
                pc.index_in(remaining["shape"], pa.array(regrouped["shape"]))
            )
            shapes = remaining.drop_columns("leaf").append_column(
                "leaf", pc.coalesce(cores, remaining["leaf"])
            )


def _contains_letters(
    lines: RaggedArray, starts: np.ndarray, token_mask: np.ndarray
) -> np.ndarray:
    """Check whether each token selected by `token_mask` contains a Unicode letter."""
    lengths = np.diff(starts, append=len(lines.values))[token_mask]
    tokens = (
        RaggedArray(lines.values[span_indices(starts[token_mask], lengths)], lengths)
        .to_binary()
        .view(pa.string())
    )
    return pc.match_substring_regex(tokens, r"\pL").to_numpy(zero_copy_only=False)


def _most_common_support(
    support: RaggedArray, leaf_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (token count, support) for each line's most common support value above 1 and below the leaf size."""
    shared = support.where(
        (support.values > 1) & (support.values < support.spread(leaf_sizes))
    )
    base = leaf_sizes.max()
    best = np.zeros(len(support), np.int64)
    pairs, n_tokens = np.unique(
        shared.spread(np.arange(len(shared))) * base + shared.values, return_counts=True
    )
    np.maximum.at(best, pairs // base, n_tokens * base + pairs % base)
    return np.divmod(best, base)


def _is_template_final(
    templates: pd.DataFrame | DataFrame, max_lines: pd.Series | Column
) -> pd.Series | Column:
    """Check whether a template can skip later passes. One far below `max_lines` cannot if larger ones may mask its lines."""
    return (2 * templates["n_lines"] > max_lines) | (
        templates["n_lines"] == templates["rarest"]
    )


def _hash_leaf_tokens(shapes: pa.RecordBatch) -> RaggedArray:
    """Hash each line's tokens together with their leaf and position."""
    tokens = RaggedArray.of_bytes(shapes["tokens"], _TOKEN_CODE)
    token_hashes = _hash_with_position(tokens.values, tokens.positions()).view(np.int64)
    return RaggedArray(
        tokens.spread(shapes["leaf"].to_numpy()) ^ token_hashes, tokens.lengths
    )


def _hash_with_position(tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return mix64(tokens + (positions + 1).view(np.uint64) * GOLDEN_GAMMA)


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Drop lines whose template occurs in at least `min_documents` documents, listing their numbers in `dropped_lines`.

    Lines are split on line feeds and numbered from 0; tokens are split on ASCII whitespace. With `keep_first`,
    each template's lines are retained in the document with the lowest id, preserving one copy of heavily duplicated
    content. Repeats within a document count once. All other lines are preserved byte for byte.

    Blank lines are never dropped, so empty text stays empty and null text stays null. A text with all lines dropped
    becomes empty. Texts and lines are never truncated. Rows with duplicate or null ids are treated as separate
    documents. Empty input returns an empty result. Other columns pass through, except that `n_chars` is
    recomputed and `dropped_lines` is overwritten.
    """
    if min_documents < 2 or tree.depth < 1:
        raise ValueError(
            "min_documents must be at least 2, and the tree's depth at least 1"
        )
    rows = to_keyed_rows(docs)
    with short_lived_scratch(condense) as persist_result:
        lines = materialize(
            _parse_lines(
                rows.select("key", col("row.text").cast("string").alias("text")), tree
            )
        )
        shape_templates = condense(_learn_templates(lines, min_documents, tree))
        matched = lookup(
            lines.select("key", "line", "shape"), shape_templates, "shape", "left"
        )
        template = explode(coalesce("templates", array("shape")))
        line_templates = materialize(
            matched.select("key", "line", template.alias("template"))
        )

        template_docs = line_templates.select("template", "key").distinct()
        doc_counts = template_docs.groupBy("template").agg(
            count("*").alias("n_documents"), F.min("key").alias("first_key")
        )
        recurring = lookup(
            line_templates,
            condense(doc_counts.where(col("n_documents") >= min_documents)),
            "template",
        )
        dropped = recurring.where("key != first_key") if keep_first else recurring
        dropped_by_doc = persist_result(
            dropped.groupBy("key").agg(sort_array(collect_set("line")).alias("dropped"))
        )

    text = when(col("dropped").isNull(), col("row.text")).otherwise(
        _remove_lines("row.text", "dropped")
    )
    cleaned = join_annotations(rows, dropped_by_doc, "left").withColumn("text", text)
    return from_keyed_rows(
        cleaned,
        text="text",
        n_chars=length("text").cast("long"),
        dropped_lines=coalesce("dropped", array()),
    )


def _remove_lines(text_col: str, dropped_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_col)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the split to a lambda argument so it runs once. As a column, a downstream filter would rerun it for each line.
    return transform(array(split(text_col, "\n")), join_remaining_lines)[0]


def _parse_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
            n_lines = lines.value_lengths().to_numpy()
            leaves, shapes, tokens = tree.parse(lines.flatten())
            id_columns = {
                "key": np.repeat(batch["key"].to_numpy(), n_lines),
                "line": span_indices(0, n_lines).astype(np.int32),
            }
            parsed = pa.record_batch(
                {
                    **id_columns,
                    "leaf": leaves,
                    "shape": shapes,
                    "tokens": tokens.to_binary(),
                }
            )
            yield parsed.filter(tokens.lengths > 0)

    return texts.mapInArrow(
        parse_batches, "key long, line int, leaf long, shape long, tokens binary"
    )


def _learn_templates(
    lines: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Return the `templates` of each `shape` that shares at least one template with another shape."""
    leaf_stats = lines.groupBy("leaf").agg(
        count("*").alias("n_lines"), (F.min("shape") < F.max("shape")).alias("varies")
    )
    eligible_leaves = condense(
        leaf_stats.where(col("varies") & (col("n_lines") >= min_documents)).select(
            "leaf"
        )
    )
    shapes = condense(
        salted_join(
            lines.select("leaf", "shape", "tokens"),
            eligible_leaves,
            ["leaf"],
            hashed=True,
        ).distinct()
    )

    def generalise_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for leaf_batch in rebatch_by_key(split_batches(batches), "leaf"):
            yield from tree.generalise(leaf_batch)

    # Each pass shrinks every large leaf that has a template or a core, and is the final pass for all other leaves.
    small_leaf_shapes = []
    large_leaf_templates = []
    is_template = ~col("is_core")
    while True:
        large_leaves = condense(
            shapes.groupBy("leaf")
            .count()
            .where(col("count") > tree.lines_per_task)
            .select("leaf")
        )
        small_leaf_shapes.append(lookup(shapes, large_leaves, "leaf", "anti"))
        if large_leaves.isEmpty():
            break
        accepted = _learn_large_leaf_templates(
            lookup(shapes, large_leaves, "leaf", "semi"), tree
        )
        large_leaf_templates.append(
            accepted.where(is_template).select("shape", "template")
        )
        max_lines = condense(
            accepted.groupBy("leaf").agg(
                F.max(when(is_template, col("n_lines"))).alias("largest")
            )
        )
        with_max = lookup(accepted, max_lines, "leaf")
        finalised = with_max.where(
            is_template & _is_template_final(with_max, col("largest"))
        ).select("shape")
        regrouped = with_max.where("largest IS NULL").select(
            "shape", col("template").alias("core")
        )
        remaining = (
            lookup(shapes, max_lines, "leaf", "semi")
            .join(finalised, "shape", "anti")
            .join(regrouped, "shape", "left")
        )
        shapes = condense(
            remaining.select(coalesce("core", "leaf").alias("leaf"), "shape", "tokens")
        )

    by_leaf = (
        union_by_name(small_leaf_shapes)
        .repartition("leaf")
        .sortWithinPartitions("leaf")
    )
    templates = union_by_name(
        [
            by_leaf.mapInArrow(generalise_leaves, "shape long, template long"),
            *large_leaf_templates,
        ]
    )
    return templates.groupBy("shape").agg(collect_set("template").alias("templates"))


def _learn_large_leaf_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Run one pass of `TemplateTree.generalise` with distributed counts, so no task has to hold an entire leaf."""

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes = _hash_leaf_tokens(batch)
            shape_ids = hashes.spread(batch["shape"].to_numpy())
            yield pa.record_batch(
                {
                    "shape": shape_ids,
                    "position": hashes.positions(),
                    "cell": hashes.values,
                }
            )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = RaggedArray.of_bytes(batch["tokens"], _TOKEN_CODE)
            shared_tokens = batch["shared"].flatten()
            line_starts = np.repeat(
                tokens.bounds[:-1], batch["shared"].value_lengths().to_numpy()
            )
            support = np.ones(len(tokens.values), np.int64)
            support[line_starts + shared_tokens.field("position").to_numpy()] = (
                shared_tokens.field("support").to_numpy()
            )
            yield tree.candidates(batch, tokens, support)

    with short_lived_scratch(condense) as persist_result:
        token_hashes = shapes.mapInArrow(
            explode_tokens, "shape long, position long, cell long"
        )
        token_support = condense(
            token_hashes.groupBy("cell")
            .agg(count("*").alias("support"))
            .where("support > 1")
        )
        shared_tokens = collect_list(struct("position", "support")).alias("shared")
        with_support = shapes.join(
            lookup(token_hashes, token_support, "cell")
            .groupBy("shape")
            .agg(shared_tokens),
            "shape",
        )
        candidates = condense(
            with_support.mapInArrow(generate_candidates, _CANDIDATE_SCHEMA)
        )

        agg_exprs = [
            F.max(name).alias(name)
            for name in ("leaf_size", "rarest", "log_expected", "is_core")
        ]
        template_stats = candidates.groupBy("template").agg(
            count("*").alias("n_lines"), *agg_exprs
        )
        accepted = condense(
            template_stats.where(tree.is_established(template_stats, log)).select(
                "template", "n_lines"
            )
        )
        return persist_result(
            lookup(candidates, accepted, "template").drop("leaf_size", "log_expected")
        )
