from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_token_ids,
    random_text,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows
from tillbook.llm import patched_blocks
from tillbook.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tillbook.llm.tokenizing import Encoder, default_tokenizer_path

FRAGMENTS = [
    *" .,'\n\t\r\x00\x1c\x85\xa0 　é語😀1",
    "  ",
    "the",
    "A",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoder = Encoder(tokenizer(), end_id=2)
    assert encoder.keeps_words_apart
    for _ in ("new words", "remembered words"):
        assert [ids.tobytes() for ids in encoder(pa.array(texts, pa.string()))] == [
            encode_token_ids(text, 2) for text in texts
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    texts = ["Some  Text, and more.", None]
    encoded = Encoder(tokenizer("word_bpe_49k.json"), end_id=1)(pa.array(texts))
    assert [ids.tobytes() for ids in encoded] == [
        encode_token_ids(text, 1, "word_bpe_49k.json") for text in texts
    ]


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_blocks_round_trip_with_full_and_range_decoding(n, percentile):
    rng = np.random.default_rng(n)
    mixed_width_values = rng.integers(0, 2**31, n) >> rng.integers(0, 32, n)
    cases = [np.full(n, 7), rng.integers(0, 2**32, n), 5000 + mixed_width_values]
    for values in cases:
        encoded = patched_blocks.encode(values.astype(np.uint32), percentile)
        assert patched_blocks.decode(encoded).tolist() == values.tolist()
        assert (
            patched_blocks.decode(encoded, n // 3, n // 2 + 1).tolist()
            == values[n // 3 : n // 2 + 1].tolist()
        )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.random.default_rng(0).integers(0, 16, 25600).astype(
        np.uint32
    )
    values[::64] += 500_000
    assert len(patched_blocks.encode(values)) * 8 < 5 * len(values)


def test_token_files_round_trip_documents_in_id_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, random_text(doc_id, doc_id % 50)) for doc_id in range(300, 10, -1)),
    ]
    with support.settings(spark, LARGE_DATA_CONF):
        write_token_files(
            with_conflicting_columns(documents(spark, rows)),
            str(tmp_path),
            default_tokenizer_path(),
            end_id=0,
        )
    assert len(list(tmp_path.glob("*.pfor"))) > 1
    stored_rows = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert_same_rows(
        [(doc_id, ids) for doc_id, _, _, ids in stored_rows],
        [(i, encode_token_ids(text, 0)) for i, text in rows],
    )
    assert [row[0] for row in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]

    stream = b"".join(ids for *_, ids in stored_rows)
    assert all(
        stream[4 * start : 4 * (start + n_tokens)] == ids
        for _, start, n_tokens, ids in stored_rows
    )
    stop = len(stream) // 4 - 900
    chunks = sorted(collect_rows(read_token_range(spark, str(tmp_path), 777, stop)))
    assert b"".join(ids for _, ids in chunks) == stream[4 * 777 : 4 * stop]


def test_detects_corruption_and_refuses_to_overwrite(spark, tmp_path):
    docs_df = documents(spark, [(1, random_text(1, 99))])
    output_dir = str(tmp_path / "with space")
    write_token_files(docs_df, output_dir, default_tokenizer_path(), end_id=0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, default_tokenizer_path(), end_id=0)
    # Deliberately corrupt the file.
    (part_file,) = Path(output_dir).glob("*.pfor")
    part_file.write_bytes(part_file.read_bytes()[:-3] + b"xyz")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), default_tokenizer_path(), end_id=0
    )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
