from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows
from tillbook.llm.packing import assemble_sequences, best_two_fit, pack_documents
from tillbook.llm.tokenizing import default_tokenizer_path


def naive_pack(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (
                    Counter([*remaining, current_bin.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        bins.append(current_bin)
    return bins


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9)))
def test_histogram_packing_matches_naive_packing(counts):
    actual = [
        lengths for lengths, repeats in best_two_fit(counts, 24) for _ in range(repeats)
    ]
    assert actual == naive_pack(list(Counter(counts).elements()), 24)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    actual = [
        lengths
        for lengths, repeats in best_two_fit({4: 2, 3: 4}, 10)
        for _ in range(repeats)
    ]
    assert actual == [[4, 3, 3], [4, 3, 3]]


def test_packing_plan_stays_small_for_trillions_of_pieces():
    counts = {length: 10**9 + length**3 for length in range(1, 1025)}
    plan = list(best_two_fit(counts, 1024))
    assert len(plan) < 4 * 1024
    assert sum(len(lengths) * repeats for lengths, repeats in plan) == sum(
        counts.values()
    )


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, random_text(doc_id, doc_id % 60)) for doc_id in range(10, 300)),
        (9, " a" * 255),
    ]
    with support.settings(spark, LARGE_DATA_CONF):
        pieces_df = pack_documents(
            with_conflicting_columns(documents(spark, rows)),
            default_tokenizer_path(),
            128,
            end_id=2,
        )
        pieces = pieces_df.orderBy("doc_key", "piece").toArrow().to_pylist()
        sequences = dict(
            collect_rows(assemble_sequences(pieces_df).select("sequence_id", "ids"))
        )

    reconstructed = defaultdict(bytes)
    for piece in pieces:
        assert (
            len(reconstructed[piece["doc_key"], piece["doc_id"]]) == 4 * piece["start"]
        )
        assert piece["length"] == 128 or piece["piece"] == 0
        assert (
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
            == piece["ids"]
        )
        reconstructed[piece["doc_key"], piece["doc_id"]] += piece["ids"]
    assert_same_rows(
        [(i, ids) for (_, i), ids in reconstructed.items()],
        [(i, encode_token_ids(text, 2)) for i, text in rows],
    )

    n_tokens = sum(piece["length"] for piece in pieces)
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        sum(map(len, sequences.values())) == 4 * n_tokens
        and max(map(len, sequences.values())) == 4 * 128
    )
    assert len(sequences) <= n_tokens / 128 + 4


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(
            pack_documents(
                documents(spark, []), default_tokenizer_path(), 128, end_id=2
            )
        )
        == []
    )
