"""Validate query results on the sample tables against DuckDB SQL or plain Python reference implementations."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import encode_token_ids
from tests.support import assert_same_rows, collect_rows
from tillbook.llm import queries
from tillbook.sql_text import sql_for


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.nearest_vectors, queries.archived_pages],
)
def test_queries_match_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{medium_dir}/{table}.parquet')"
            )
        expected = connection.sql(sql_for(query))
        result_df = query(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected.fetchall())


def test_shards_report_size_and_checksum_per_document(spark, small_dir, texts):
    actual = collect_rows(queries.shuffled_shards(spark, small_dir))
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for i, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert sorted(slot * 24 + shard for *_, shard, slot, _ in actual) == list(
        range(len(texts))
    )


def test_stored_and_packed_token_checksums_match_tokenizer_output(
    spark, small_dir, texts
):
    token_ids = {doc_id: encode_token_ids(text, 0) for doc_id, text in texts.items()}
    expected = [
        (
            i,
            sum(len(token_ids[j]) for j in token_ids if j < i) // 4,
            len(token_ids[i]) // 4,
            zlib.crc32(token_ids[i]),
        )
        for i in token_ids
    ]
    assert_same_rows(collect_rows(queries.stored_tokens(spark, small_dir)), expected)
    for doc_id, _, start, length, checksum, _, _ in collect_rows(
        queries.packed_pieces(spark, small_dir)
    ):
        assert checksum == zlib.crc32(
            encode_token_ids(texts[doc_id], 2)[4 * start : 4 * (start + length)]
        )


def test_each_source_is_within_half_a_document_of_its_target(spark, small_dir, texts):
    rows = queries.mixed_sources(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        i: len(text.encode().split()) for i, text in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    sampled_words = Counter()
    max_doc_size = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
        sampled_words[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(
        abs(sampled_words[source] - target) <= max_doc_size[source] / 2
        for source, target in targets.items()
    )
