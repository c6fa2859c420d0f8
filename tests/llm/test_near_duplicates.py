import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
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
from tillbook.llm import linking
from tillbook.llm.arrays import RaggedArray, overlap, mix64
from tillbook.llm.near_duplicates import (
    choose_lsh_bands,
    mark_near_duplicates,
    min_max_signatures,
    shingle_sets,
)
from tillbook.llm.set_filters import as_fraction, hamming_distances, parity_bitmaps


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def test_shingle_set_sizes_and_overlaps_match_reference():
    texts = [
        "",
        "a",
        "A b",
        "a\tB ",
        "a b c",
        "a b c d",
        "a b c a b c a",
        "É x",
        "é x",
        "b a",
    ]
    sets = list(shingle_sets(pa.array(texts), 3))
    expected = [shingles(text, 3) for text in texts]
    assert [[overlap(a, b) for a in sets] for b in sets] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    hashes = mix64(np.arange(1, 30001)).reshape(-1, 6)
    # Each pair of sets shares three of its six elements, so the Jaccard similarity is 0.5.
    left, right = (
        RaggedArray(subset.ravel(), [subset.shape[1]] * len(hashes))
        for subset in (hashes[:, :5], hashes[:, 2:])
    )
    estimates = (
        min_max_signatures(left, 16, seed=0) == min_max_signatures(right, 16, seed=0)
    ).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.9 * 0.25 / 32


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.99, 1])
def test_lsh_bands_bound_false_negative_rate(threshold):
    n_bands, rows_per_band = choose_lsh_bands(threshold, 1e-6)
    assert (1 - threshold**rows_per_band) ** n_bands <= 1e-6


def test_thresholds_convert_to_small_exact_fractions():
    assert [
        as_fraction(threshold).as_integer_ratio() for threshold in (0.8, 2 / 3, 1)
    ] == [(4, 5), (2, 3), (1, 1)]


def test_bitmap_hamming_distance_is_a_close_lower_bound_on_symmetric_difference():
    hashes = mix64(np.arange(1, 3000))
    sets = [
        hashes[start : start + size]
        for size in (100, 128, 129, 500, 520, 2000)
        for start in (0, 10)
    ]
    smaller_idx, larger_idx = np.triu_indices(len(sets), 1)
    estimated = hamming_distances(
        parity_bitmaps(RaggedArray(np.concatenate(sets), list(map(len, sets)))),
        smaller_idx,
        larger_idx,
    )
    exact = np.array(
        [len(set(sets[a]) ^ set(sets[b])) for a, b in zip(smaller_idx, larger_idx)]
    )
    assert (estimated <= exact).all() and (
        estimated[exact < 50] >= 0.75 * exact[exact < 50]
    ).all()


def test_clusters_match_brute_force(spark):
    shared_passage = random_text(1, 90)
    base_text = random_text(2, 90)
    edit_chain = [random_text(3, 90)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    boundary_words = random_words(4, 104)
    texts = [
        *edit_chain,
        *(apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(120)),
        *(f"{shared_passage} {random_text(seed, 12)}" for seed in range(100, 160)),
        *[random_text(5, 30)] * 40,
        random_text(5, 30).upper(),
        # Sharing 80 of 100 shingles meets the similarity threshold; 63 of 80 falls just below it.
        *(" ".join(boundary_words[:n]) for n in (104, 84, 67)),
        "two words",
        "Two  WORDS",
        "words two",
    ]
    rows = [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    roots = brute_force_components(sets, is_80_percent_alike)
    with settings(spark, LARGE_DATA_CONF):
        marked_df = mark_near_duplicates(
            documents(spark, rows).repartition(4), block_size=8
        ).drop("text")
        assert_same_rows(
            collect_rows(marked_df),
            [(i, len(sets[i]), roots[i], roots[i] == i) for i in sets],
        )


def cluster_single_bucket(spark, texts: list[list[str]]) -> dict[int, int]:
    contents_df = create_df(
        spark, "key long, content string", list(enumerate(map(" ".join, texts)))
    )
    members_df = contents_df.selectExpr("key", "0L AS bucket", "20L AS size")
    clusters_df = linking.cluster_by_similarity(
        members_df,
        contents_df,
        lambda content: shingle_sets(content, 1),
        0.8,
        block_size=4,
    )
    return {key: key for key in range(len(texts))} | dict(collect_rows(clusters_df))


def test_finds_matches_across_blocks_of_a_large_bucket(spark):
    common_word_texts = [random_words(seed, 16, vocabulary=20) for seed in range(70)]
    rare_word_texts = [
        text + random_words(seed // 2, 3)
        for seed, text in enumerate(sorted(common_word_texts[:15] * 2))
    ]
    texts = common_word_texts + rare_word_texts
    expected = brute_force_components(
        dict(enumerate(map(set, texts))), is_80_percent_alike
    )
    assert 30 < len(set(expected.values())) < 85
    assert cluster_single_bucket(spark, texts) == expected


def test_prunes_candidate_pairs_that_only_share_a_passage(spark, monkeypatch):
    tile_row_counts = []
    original_plausible_pairs = linking._plausible_pairs

    def spy_plausible_pairs(tiles_df, *args, **kwargs):
        tile_row_counts.append(tiles_df.count())
        return original_plausible_pairs(tiles_df, *args, **kwargs)

    monkeypatch.setattr(linking, "_plausible_pairs", spy_plausible_pairs)
    texts = [
        random_words(-1, 30) + random_words(seed % 100 + 2, 20)[: 20 - seed // 100]
        for seed in range(120)
    ]
    assert cluster_single_bucket(spark, texts) == {key: key % 100 for key in range(120)}
    assert max(tile_row_counts) < 4 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, None),
        (9, apply_random_edits(LONG_TEXT, 0, 500)),
        (None, random_text(6, 40)),
    ]
    marked_df = mark_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_columns_pass_through(marked_df, replaced=["kept"])
    actual = collect_rows(
        marked_df.select("doc_id", "component_id", "kept", "n_shingles")
    )
    assert_same_rows(
        [row[:2] for row in actual if not row[2]], [(5, 5), (9, 4), (None, 6)]
    )
    assert_same_rows(
        [row for row in actual if row[3] == 0], [(i, i, True, 0) for i in (1, 2, 3, 8)]
    )
    assert len(actual) == len(rows)


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(mark_near_duplicates(documents(spark, []))) == []
