import re

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    apply_random_edits,
    brute_force_components,
    is_80_percent_alike,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
)
from tillbook.llm.arrays import overlap
from tillbook.llm.spot_signatures import (
    ANCHORS,
    FUNCTION_WORDS,
    SpotSigs,
    fingerprint,
    group_similar,
    jaccard_similarity,
    count_signatures,
)


def reference_spot_signatures(text: str, length: int, distance: int) -> set[tuple]:
    tokens = re.findall(r"\w+", text.lower())
    signatures = set()
    for i, word in enumerate(tokens):
        if word in ANCHORS:
            content_words = [
                token for token in tokens[i:] if token not in ANCHORS + FUNCTION_WORDS
            ]
            signatures.add((word, *content_words[distance - 1 :: distance][:length]))
    return signatures


@pytest.mark.parametrize("length, distance", [(2, 1), (3, 2)])
def test_signatures_are_content_word_chains_after_anchors(length, distance):
    texts = [
        "The old mill is by the river, and a path leads from it to the town square.",
        "HOME | NEWS | the old mill is on the river; a path leads to town",
        "the town square",
        "Der Weg zu der alten Mühle ist weit",
        "no anchor here",
        "",
    ]
    actual = SpotSigs(
        chain_length=length, spot_distance=distance, min_signatures=0
    ).signatures(pa.array(texts))
    expected = [reference_spot_signatures(text, length, distance) for text in texts]
    assert [[overlap(a, b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_every_passage_without_anchors_contributes_a_signature():
    words = random_words(1, 1700)
    (doc_signatures,) = SpotSigs().signatures(pa.array([" ".join(words)]))
    passages = pa.array(
        [" ".join(words[start : start + 18]) for start in range(len(words) - 17)]
    )
    assert all(
        overlap(doc_signatures, signatures)
        for signatures in SpotSigs(min_signatures=18).signatures(passages)
    )


def test_shared_boilerplate_does_not_make_texts_without_anchors_similar():
    bodies = [
        random_words(1, 1000),
        random_words(2, 1000),
        random_words(3, 5) + random_words(1, 1000),
    ]
    base, unrelated, shifted = SpotSigs().signatures(
        pa.array([" ".join([random_text(4, 48), *body]) for body in bodies])
    )
    assert overlap(base, unrelated) < 0.2 * len(base)
    assert overlap(base, shifted) > 0.95 * len(base)


def test_jaccard_similarity_reflects_shared_content(spark):
    text = random_text(1, 300)
    other_text = random_text(2, 300)
    cases = [
        (text, f"Home | News | Contact\n{text.upper()}", 1),
        (text, random_text(1, 270), 0.9),
        (text, f"{random_text(1, 150)} {random_text(2, 150)}", 1 / 3),
        (text, other_text, 0),
        ("red green blue", "red green blue", 1),
        ("red green blue", "one two three", 0),
        (None, "", 1),
        (None, text, 0),
    ]
    pairs_df = create_df(spark, "a string, b string", [case[:2] for case in cases])
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    actual = collect_rows(
        fingerprints_df.select(
            jaccard_similarity("a", "b"),
            jaccard_similarity("a", "b", at_least=0.9),
            count_signatures("a"),
        )
    )
    assert [row[:2] for row in actual] == [
        (score, score if score >= 0.9 else 0) for *_, score in cases
    ]
    assert [row[2] for row in actual] == [100] * 4 + [3, 3, 0, 0]


def test_grouping_with_partitioning_and_pruning_matches_brute_force(spark):
    texts = [
        *(
            apply_random_edits(random_text(seed % 4, 150), seed, 1 + seed % 9)
            for seed in range(100)
        ),
        # Prefixes of one text, some of them exactly at the threshold and in different length partitions.
        *(random_text(9, 3 * n) for n in (16, 20, 25, 32, 40, 51, 64, 80, 100, 126)),
        *[random_text(10, 60)] * 20,
    ]
    signature_sets = dict(
        enumerate(
            set(signatures) for signatures in SpotSigs().signatures(pa.array(texts))
        )
    )
    with settings(spark, LARGE_DATA_CONF):
        grouped_df = group_similar(
            documents(spark, enumerate(texts)), block_size=4
        ).select("doc_id", "group_id")
        assert dict(collect_rows(grouped_df)) == brute_force_components(
            signature_sets, is_80_percent_alike
        )


def test_group_similar_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, EDGE_CASE_ROWS[3][1]), (None, random_text(5, 40))]
    grouped_df = group_similar(with_conflicting_columns(documents(spark, rows)))
    assert_columns_pass_through(grouped_df)
    expected = [*((doc_id, doc_id) for doc_id, _ in EDGE_CASE_ROWS), (9, 4), (None, 5)]
    assert_same_rows(collect_rows(grouped_df.select("doc_id", "group_id")), expected)


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(group_similar(documents(spark, []))) == []
