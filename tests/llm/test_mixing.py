from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
)
from tillbook.llm.hypergeometric import hypergeometric, split_quotas
from tillbook.llm.mixing import mix_sources


def make_corpus(spark, documents_per_source: dict):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = Counter(documents_per_source).elements()
    return documents(
        spark,
        [
            (i, " ".join(random_words(i, 10)), source)
            for i, source in enumerate(sources)
        ],
        ", source string",
    )


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(
        population: int, n_successes: int, n_draws: int, n_samples: int
    ) -> np.ndarray:
        params = (
            lit(value).cast("long") for value in (population, n_successes, n_draws)
        )
        return np.ravel(
            collect_rows(
                spark.range(n_samples).select(hypergeometric(*params, col("id")))
            )
        )

    expected_pmf = [comb(6, k) * comb(4, 7 - k) / comb(10, 7) for k in range(7)]
    assert np.bincount(draw_samples(10, 6, 7, 20_000)) / 20_000 == pytest.approx(
        expected_pmf, abs=0.012
    )
    samples = draw_samples(40_000, 10_000, 20_000, 500)
    assert samples.mean() == pytest.approx(
        5000, abs=8
    ) and samples.std() == pytest.approx(43.3, rel=0.12)


@pytest.mark.parametrize("n_shards", [1, 37])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, n_shards):
    quotas = [900, 0, 3, 400]
    root_df = spark.range(1).select(lit(quotas).cast("array<long>").alias("counts"))
    ranks, shard_totals = defaultdict(list), Counter()
    for shard, category, first_rank, count in collect_rows(
        split_quotas(root_df, n_shards, seed=0)
    ):
        ranks[category] += range(first_rank, first_rank + count)
        shard_totals[shard] += count
    assert [sorted(ranks[category]) for category in range(4)] == [
        list(range(quota)) for quota in quotas
    ]
    assert (
        sorted(shard_totals) == list(range(n_shards))
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_targets_are_capped_redistributed_and_met(spark):
    docs = make_corpus(spark, {"B": 20, "a": 500, "b": 80, None: 400})
    with settings(spark, LARGE_DATA_CONF):
        mix = mix_sources(
            docs, (3, 1, 2), volume=1.5, max_epochs=2, n_shards=5, block_words=50
        )
        usage = mix.usage().collect()
        mixed_rows = mix.documents().collect()
    # Sources "B", "b" and null hit the epoch cap, so "a" supplies the rest of the 15,000-word budget.
    targets = {"B": 400, "a": 5000, "b": 1600, None: 8000}
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert Counter(row.source for row in mixed_rows) == {
        source: target // 10 for source, target in targets.items()
    }
    assert Counter(row.doc_id for row in mixed_rows) == {
        row.doc_id: row.taken // 10 for row in usage
    }

    assert [(row.shard, row.slot) for row in mixed_rows] == [
        (shard, slot) for shard in range(5) for slot in range(300)
    ]
    assert sum(
        row.source != next_row.source
        for row, next_row in zip(mixed_rows, mixed_rows[1:])
    ) > 0.5 * len(mixed_rows)
    repartitioned_mix = mix_sources(
        docs.repartition(7),
        (3, 1, 2),
        volume=1.5,
        max_epochs=2,
        n_shards=5,
        block_words=50,
    )
    assert repartitioned_mix.documents().collect() == mixed_rows
    assert not any(
        operator in get_physical_plan(repartitioned_mix.documents())
        for operator in ("EvalPython", "MapIn", "Cartesian")
    )


def test_named_weights_exclude_unlisted_sources(spark):
    mix = mix_sources(
        make_corpus(spark, {"a": 100, "b": 100, None: 100}),
        {"a": 3, None: 1, "absent": 5},
        volume=0.301,
    )
    totals_df = (
        mix.usage()
        .groupBy("source")
        .agg(F.max("target"), F.sum("taken"), F.max("taken"))
    )
    assert_same_rows(
        collect_rows(totals_df),
        [("a", 677.25, 680, 10), ("b", 0.0, 0, 0), (None, 225.75, 230, 10)],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, "blank" if doc_id in (1, 2) else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    mix = mix_sources(
        with_conflicting_columns(documents(spark, rows, ", source string")),
        [1],
        volume=9,
        max_epochs=2,
    )
    assert_columns_pass_through(mix.documents(), replaced=["shard"])
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_rows(mix.usage().select("doc_id", "size", "taken")),
        [(i, n, 2 * n) for i, n in word_counts],
    )
    assert_same_rows(
        collect_rows(mix.documents().select("doc_id", "text")), EDGE_CASE_ROWS[3:] * 2
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(make_corpus(spark, {}), [1])
    assert collect_rows(mix.usage()) == collect_rows(mix.documents()) == []
