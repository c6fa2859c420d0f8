from itertools import product

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings
from tillbook.llm.line_templates import TemplateTree, drop_recurring_lines


def make_page(n: int) -> list[tuple[str, bool]]:
    """Build a synthetic page as a list of (line, is_boilerplate) pairs."""
    name, forum, *other_words = random_words(n, 8)
    return [
        ("All  rights reserved." if n % 2 else "All rights reserved.\r", True),
        (random_text(n, 12), False),
        ("", False),
        (f"Page {n} of 30", True),
        (f"Posted by {name} in the {forum} forum today", True),
        (f"Posted by {' '.join(other_words)}", False),
        (f"{n} {n + 1} {n * n}", False),
        (f"Write to {name}@example.org", True),
        ("Only four pages say this" if n < 4 else f"It is {name}", False),
        *[(f"Repeated within {name} only", False)] * 6 * (n == 0),
    ]


@pytest.mark.parametrize("lines_per_task", [1000, 3])
def test_drops_boilerplate_and_keeps_content_regardless_of_task_size(
    spark, lines_per_task
):
    pages = {n: make_page(n) for n in range(30)}
    docs = documents(
        spark, [(n, "\n".join(line for line, _ in lines)) for n, lines in pages.items()]
    )
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_rows(
            drop_recurring_lines(
                docs.repartition(3), tree=TemplateTree(lines_per_task=lines_per_task)
            )
        )
    expected = []
    for n, lines in pages.items():
        text = "\n".join(line for line, is_boilerplate in lines if not is_boilerplate)
        expected.append(
            (
                n,
                text,
                len(text),
                [i for i, (_, is_boilerplate) in enumerate(lines) if is_boilerplate],
            )
        )
    assert sorted(actual) == expected


def get_texts_with_dropped_lines(spark, texts: list[str], **tree_options) -> set[str]:
    cleaned_df = drop_recurring_lines(
        documents(spark, enumerate(texts)), tree=TemplateTree(**tree_options)
    )
    return {
        texts[doc_id]
        for (doc_id,) in collect_rows(
            cleaned_df.where("size(dropped_lines) > 0").select("doc_id")
        )
    }


@pytest.mark.parametrize("lines_per_task", [10_000, 200])
def test_drops_rare_templates_alongside_a_frequent_template(spark, lines_per_task):
    # Synthetic bylines. Within the leaf, the frequent authors' names occur more often than the rare templates' fixed words.
    frequent_authors = random_words(1, 10)
    rare_authors = random_words(2, 5)
    frequent_lines = [
        f"Posted by {name} in the {forum} forum today"
        for name in frequent_authors
        for forum in random_words(3, 300)
    ]
    rare_lines = [
        f"Posted by {name} on our members only board" for name in rare_authors
    ]
    rare_lines += [
        f"Posted by {name} in the old reading room" for name in frequent_authors[:5]
    ]
    rare_lines += [
        f"Posted by {name} from a small mobile phone"
        for name in [frequent_authors[0], *rare_authors[:4]]
    ]
    rare_lines += [
        f"Posted by {name} {' '.join(random_words(100 + n, 5))}"
        for n in range(150)
        for name in frequent_authors[5:]
    ]
    below_threshold_lines = [
        f"Posted by {name} under an assumed pen name" for name in rare_authors[:4]
    ]
    assert get_texts_with_dropped_lines(
        spark,
        frequent_lines + rare_lines + below_threshold_lines,
        lines_per_task=lines_per_task,
    ) == {*frequent_lines, *rare_lines}


def test_detects_template_with_five_occurrences_in_a_large_leaf(spark):
    texts = [f"It is {' '.join(random_words(n, 4))}" for n in range(700)]
    templated = ["It is a {} of {}".format(*random_words(n, 2)) for n in range(5)]
    assert get_texts_with_dropped_lines(spark, texts + templated) == set(templated)


@pytest.mark.parametrize("lines_per_task", [10_000, 200])
def test_ignores_chance_cooccurrences_in_a_large_leaf(spark, lines_per_task):
    # Each stopword pair occurs in six lines, exactly as often as the individual word frequencies predict.
    stopwords = "a of the to in and for on with as at by from or not".split()
    pairs = list(product(stopwords, repeat=2)) * 6
    texts = [
        "It is {} {} {} {} {}".format(*pair, *random_words(n, 3))
        for n, pair in enumerate(pairs)
    ]
    templated = [f"It is not for {name} anymore, sorry" for name in random_words(-1, 5)]
    assert get_texts_with_dropped_lines(
        spark, texts + templated, lines_per_task=lines_per_task
    ) == set(templated)


def test_masks_variable_fields_if_at_least_one_word_remains(spark):
    # Synthetic timestamps, log lines and table rows.
    templated = [
        f"{word} 2026-01-0{n} 12:3{n}"
        for word in ("Updated", "Обновлено")
        for n in range(1, 6)
    ]
    templated += [f"2026-01-0{n} 12:3{n} [saved]" for n in range(1, 6)]
    templated += [
        f"GET /page/{n} HTTP/1.1 200 {name}"
        for n, name in enumerate(random_words(1, 5))
    ]
    content = [f"{n} {separator} {n + 1}" for separator in "|–" for n in range(5)]
    content += [
        f"{n} {n + 1} {n + 2} {n + 3} {name}"
        for n, name in enumerate(random_words(2, 5))
    ]
    assert get_texts_with_dropped_lines(spark, templated + content) == set(templated)


def test_handles_edge_case_rows_with_keep_first(spark):
    rows = [*EDGE_CASE_ROWS, (8, f"A line of its own\n{LONG_TEXT}\n")]
    cleaned_df = drop_recurring_lines(
        with_conflicting_columns(documents(spark, rows)),
        min_documents=2,
        keep_first=True,
    )
    assert_columns_pass_through(cleaned_df)
    expected = [*dict.fromkeys(EDGE_CASE_ROWS), (5, ""), (8, "A line of its own\n")]
    assert_same_rows(collect_rows(cleaned_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_recurring_lines(documents(spark, []))) == []
