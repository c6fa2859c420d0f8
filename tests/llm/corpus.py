"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size root lot number content lines shard kept language a.b".split()
)


def random_words(seed: int, n_words: int, vocabulary: int = 10**6) -> list[str]:
    """Generate `n_words` random alphabetic words."""
    rng = random.Random(seed)
    return [
        str(rng.randrange(vocabulary)).translate(
            str.maketrans("0123456789", "bakomirute")
        )
        for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    """Generate random text with "the" inserted before every third word."""
    return " ".join(
        f"the {word}" if i % 3 == 0 else word
        for i, word in enumerate(random_words(seed, n_words))
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split(" ")
    for index, replacement in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        random_words(seed + 10**6, n_edits),
    ):
        words[index] = replacement
    return " ".join(words)


LONG_TEXT = "\n".join(random_text(seed, 50) for seed in range(1000, 2500))

# Covers null, empty, blank and very long texts, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, random_text(5, 40)),
    (5, random_text(5, 40)),
    (6, random_text(6, 40)),
    (6, random_text(7, 40)),
    (-7, "Ünïcödé 😀 слово x \x00 " + "z" * 3000),
    (None, random_text(8, 40)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    return create_df(spark, f"doc_id long, text string{extra_columns_ddl}", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_pass_through(
    result_df: DataFrame, replaced: Sequence[str] = ()
) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert [name for name in CONFLICTING_COLUMNS if row[name] != "mine"] == list(
        replaced
    )


def brute_force_components(
    sets: Mapping[int, set], is_similar: Callable[[set, set], bool]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, using an all-pairs comparison."""
    roots = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id in combinations(sets, 2):
        if (
            roots[left_id] != roots[right_id]
            and sets[left_id]
            and is_similar(sets[left_id], sets[right_id])
        ):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


def is_80_percent_alike(one: set, other: set) -> bool:
    return 100 * len(one & other) >= 80 * len(one | other)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()
