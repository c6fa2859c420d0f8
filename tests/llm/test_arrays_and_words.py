import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.arrays import RaggedArray, split_batches, rebatch_by_key
from tillbook.llm.graphs import label_components, minimum_spanning_forest
from tillbook.llm.words import hash_words

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("ab é\n\x00\x1c", max_size=30), min_size=1))
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, _ = hash_words(
        RaggedArray.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    expected = [(text or "").encode().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 3))))
def test_distinct_deduplicates_within_each_row(rows):
    ragged = RaggedArray(
        np.array([value for row in rows for value in row]), list(map(len, rows))
    )
    assert [row.tolist() for row in ragged.distinct()] == [
        sorted(set(row)) for row in rows
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatch_never_splits_a_key_across_batches(keys, max_rows):
    batch = pa.record_batch({"key": pa.array(keys, pa.int64())})
    chunks = [
        chunk["key"].to_pylist()
        for chunk in rebatch_by_key(split_batches([batch], max_rows=max_rows), "key")
    ]
    assert [key for chunk in chunks for key in chunk] == keys
    assert all(chunks) and sum(len(set(chunk)) for chunk in chunks) == len(set(keys))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 11), st.integers(0, 11), st.integers(0, 5)), min_size=1
    )
)
def test_minimum_spanning_forest_matches_kruskal(edges):
    left, right, weights = map(np.array, zip(*edges))
    roots, expected = list(range(12)), []
    for index in np.argsort(weights, kind="stable"):
        low, high = sorted((roots[left[index]], roots[right[index]]))
        if low != high:
            roots = [low if root == high else root for root in roots]
            expected.append(index)
    assert np.flatnonzero(
        minimum_spanning_forest(12, left, right, weights)
    ).tolist() == sorted(expected)
    assert label_components(12, left, right).tolist() == roots
