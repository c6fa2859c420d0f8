"""Tests for language identification. All pages and URLs are synthetic."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, create_df, collect_rows, settings
from tillbook.llm.language_model import fit_language_model
from tillbook.llm.languages import identify_languages, extract_page_features
from tillbook.llm.recipe import read_table

ENGLISH = "the weather was fine and they walked through the woods with their children"
GERMAN = "das wetter war schön und sie gingen mit ihren kindern durch den tiefen wald"
AMBIGUOUS_TEXT = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{ENGLISH} {AMBIGUOUS_TEXT} " * 20, "en"),
        (2, f"{GERMAN} {AMBIGUOUS_TEXT} " * 20, "de"),
    ]
    rows += [(3, None, "en"), (4, "x", None)]
    return fit_language_model(documents(spark, rows, ", lang string"))


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    model = fit_language_model(docs.where("doc_id % 2 = 0"), texts_per_language=40)
    classified_df = identify_languages(
        docs.where("doc_id % 2 = 1"), model, host="source"
    )
    assert (
        classified_df.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        >= 0.99
    )


def test_extracts_page_features_from_html_and_url(spark):
    rows = [
        (
            1,
            "HTTPS://me@WWW.Example.co.UK:80/a",
            "<HTML class=x LANG='en-GB'><script>a<b</script><!-- c -->Hi&nbsp;",
        ),
        (
            2,
            "//example.de./",
            '<meta content="de" http-equiv="Content-Language"><p lang="fr">Tag<style>open',
        ),
        (3, "no address", "a < b"),
        (4, None, None),
    ]
    actual = collect_rows(
        extract_page_features(
            create_df(spark, "page_id long, url string, html string", rows)
        )
    )
    assert [
        (text and text.strip(), declared, host) for _, text, declared, host in actual
    ] == [
        ("Hi", "en", "www.example.co.uk"),
        ("Tag", "de", "example.de"),
        ("a < b", None, None),
        (None, None, None),
    ]


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    background_rows = [
        (GERMAN, "a.one.org", "de"),
        (ENGLISH, "b.one.org", "en"),
        (GERMAN, "a.two.org", None),
    ]
    background_rows += [
        (ENGLISH, "a.three.org", None),
        (GERMAN, "four.test", None),
        (ENGLISH, "five.example", None),
    ]
    cases = {
        "host": [
            (AMBIGUOUS_TEXT, "a.one.org", None),
            (AMBIGUOUS_TEXT, "b.one.org", None),
        ],
        "domain": [
            (AMBIGUOUS_TEXT, "new.two.org", None),
            (AMBIGUOUS_TEXT, "new.three.org", None),
        ],
        "learnt suffix": [
            (AMBIGUOUS_TEXT, "new.test", None),
            (AMBIGUOUS_TEXT, "new.example", None),
        ],
        "country suffix": [
            (AMBIGUOUS_TEXT, "new.at", None),
            (AMBIGUOUS_TEXT, "new.co.uk", None),
        ],
        "declaration": [(AMBIGUOUS_TEXT, None, "DE"), (AMBIGUOUS_TEXT, None, "en")],
        "clear text": [(GERMAN, "b.one.org", "en"), (ENGLISH, "a.one.org", "de")],
    }
    rows = [(*row, None) for row in background_rows * 30] + [
        (*row, case) for case, pair in cases.items() for row in pair
    ]
    docs = documents(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        ", site string, says string, case string",
    )
    with settings(spark, LARGE_DATA_CONF):
        classified_df = identify_languages(
            docs, model, host="site", declared="says", wanted=["de"], min_confidence=0.7
        )
        actual = collect_rows(
            classified_df.where("case IS NOT NULL")
            .orderBy("doc_id")
            .select("case", "language", "accepted")
        )
    assert actual == [
        row for case in cases for row in ((case, "de", True), (case, "en", False))
    ]


def test_handles_edge_case_rows_and_unknown_languages(spark):
    model = fit_language_model(
        documents(
            spark,
            [(1, random_text(1, 3000), "xx"), (2, GERMAN * 20, "de")],
            ", lang string",
        )
    )
    rows = [*EDGE_CASE_ROWS, (8, "погода была хорошая"), (9, "12 345 ?!")]
    classified_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert_columns_pass_through(classified_df, replaced=["language"])
    actual = collect_rows(
        classified_df.orderBy("doc_id").select("doc_id", "language", "accepted")
    )
    assert [doc_id for doc_id, _, accepted in actual if accepted] == [
        None,
        4,
        5,
        5,
        6,
        6,
    ]
    assert [doc_id for doc_id, language, _ in actual if language == "und"] == [-7, 8]
    assert len(actual) == len(rows)


def test_model_without_labels_accepts_nothing_and_handles_empty_input(spark):
    empty_df = documents(spark, [], ", lang string")
    model = fit_language_model(empty_df)
    assert collect_rows(identify_languages(empty_df, model)) == []
    assert collect_rows(identify_languages(documents(spark, [(1, "a")]), model)) == [
        (1, "a", "und", 1.0, False)
    ]
