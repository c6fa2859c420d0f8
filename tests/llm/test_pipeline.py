from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    encode_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
BOILERPLATE_LINE = "the notice that the pages share"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(doc_id, random_text(doc_id, 150)) for doc_id in range(100, 130)]
    boilerplate_rows = [
        (doc_id, f"{BOILERPLATE_LINE}\n{random_text(doc_id, 150)}")
        for doc_id in range(200, 206)
    ]
    duplicate_rows = [(doc_id, random_text(300, 150)) for doc_id in range(300, 308)]
    rows = [
        *EDGE_CASE_ROWS,
        *clean_rows,
        *boilerplate_rows,
        *duplicate_rows,
        (400, apply_random_edits(clean_rows[0][1], 0, 2)),
        (500, "погода была хорошая"),
    ]
    sources = [None, "a", "b"]
    labelled_rows = [
        (i, text, "xx" if i in range(102, 130) else None, sources[(i or 0) % 3], None)
        for i, text in rows
    ]
    docs = with_conflicting_columns(documents(spark, labelled_rows, EXTRA_COLUMNS_DDL))
    outputs = {}
    for name, stage in STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert (
                docs.columns == DOCUMENT_COLUMNS
                and docs.where("lang IS DISTINCT FROM 'xx'").isEmpty()
            )
            outputs[name] = collect_rows(docs.select("doc_id", "text"))
            docs = with_conflicting_columns(docs)

    assert_same_rows(
        outputs["language_id"],
        [row for row in rows if row[0] not in (1, 2, 3, -7, 500)],
    )
    unchanged_rows = [
        row
        for row in outputs["language_id"]
        if row[0] not in range(201, 206) and row[0] not in range(301, 308)
    ]
    assert_same_rows(
        outputs["line_dedup"],
        [*unchanged_rows, *((i, random_text(i, 150)) for i in range(201, 206))],
    )
    assert_same_rows(
        outputs["near_dedup"], {row for row in outputs["line_dedup"] if row[0] != 400}
    )
    assert (
        set(outputs["mixing"]) <= set(outputs["near_dedup"])
        and max(Counter(outputs["mixing"]).values()) == 2
    )
    token_counts = Counter()
    for doc_id, text in outputs["mixing"]:
        token_counts[doc_id] += len(encode_token_ids(text, 2)) // 4
    assert dict(collect_rows(docs.groupBy("doc_id").sum("length"))) == token_counts


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "mixing", "packing"])
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, name):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(*row, None, None, None) for row in EDGE_CASE_ROWS],
            EXTRA_COLUMNS_DDL,
        )
    )
    result_df = dict(STAGES)[name](spark, docs, str(tmp_path))
    if name == "packing":
        assert_same_rows(
            collect_rows(result_df.where("piece = 0").select("doc_id")),
            [row[:1] for row in EDGE_CASE_ROWS],
        )
    elif name == "mixing":
        assert set(collect_rows(result_df.select("doc_id", "text"))) == set(
            EDGE_CASE_ROWS[3:]
        )
    else:
        assert_same_rows(
            collect_rows(result_df.select("doc_id", "text")),
            EDGE_CASE_ROWS if name == "line_dedup" else set(EDGE_CASE_ROWS),
        )


def test_sample_corpus_packs_into_nearly_full_sequences(spark, small_dir):
    lengths = [
        length
        for _, length in collect_rows(
            run(spark, small_dir).groupBy("sequence_id").sum("length")
        )
    ]
    assert (
        len(lengths) > 200
        and max(lengths) == 1024
        and sum(lengths) > 0.97 * 1024 * len(lengths)
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(run(spark, str(tmp_path))) == []
