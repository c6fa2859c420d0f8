from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import collect_formatted_rows, create_df, collect_rows, settings
from tillbook.functions.money import sum_amount, percentage, ratio
from tillbook.functions.parsing import parse, parse_error_reason
from tillbook.functions.text import normalize_text
from tillbook.model import COUNT, DATE, PRICE

RATIO_INPUT_SCHEMA = "n decimal(38,2), d decimal(38,2)"


def cents_to_decimal(cents: int) -> Decimal:
    return Decimal(f"{cents}e-2")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_sum_amount_is_exact_at_every_magnitude(any_mode):
    rng = Random(1)
    rows = [
        (
            group,
            rng.randint(-(2**bits), 2**bits - 1),
            rng.randint(1 - 10**digits, 10**digits - 1),
        )
        for group, (bits, digits) in enumerate(
            (bits, digits) for bits in (3, 16, 31) for digits in range(1, 13)
        )
        for _ in range(100)
    ]
    df = create_df(
        any_mode,
        "g int, qty int, price decimal(12,2)",
        [(g, qty, cents_to_decimal(c)) for g, qty, c in rows],
    )
    totals = dict(collect_rows(df.groupBy("g").agg(sum_amount("qty", "price"))))
    assert totals == {
        group: cents_to_decimal(sum(q * c for g, q, c in rows if g == group))
        for group in range(36)
    }


def test_sum_amount_does_not_overflow_on_millions_of_max_value_rows(any_mode):
    df = any_mode.range(3_000_000).selectExpr(
        "2147483647 AS qty", "9999999999.99 AS price"
    )
    assert df.agg(sum_amount("qty", "price")).first()[0] == cents_to_decimal(
        3_000_000 * 2147483647 * 999999999999
    )


def test_sum_amount_skips_nulls_and_returns_null_if_all_terms_are_null(spark):
    df = create_df(
        spark,
        "g int, qty int, price decimal(12,2)",
        [(1, 2, "3"), (1, None, "5"), (2, 4, None)],
    )
    assert dict(
        collect_formatted_rows(df.groupBy("g").agg(sum_amount("qty", "price")))
    ) == {1: "6.00", 2: None}


def test_percentage_avoids_double_rounding(any_mode):
    cases = {
        ("1234499.99", "10000000"): "12.34",
        ("201", "20000"): "1.01",
        ("1", "800"): "0.13",
        ("-1", "800"): "-0.13",
        ("1", "-800"): "-0.13",
        ("5", "0"): None,
        (None, "1"): None,
        ("-21474836469978525163.53", "0.01"): "-214748364699785251635300.00",
    }
    result = create_df(any_mode, RATIO_INPUT_SCHEMA, cases).select(
        percentage(col("n"), col("d"))
    )
    assert [value for (value,) in collect_formatted_rows(result)] == list(
        cases.values()
    )


def test_ratio_matches_exact_fractions_near_rounding_ties(spark):
    rng = Random(2)
    divisors = [
        200 * rng.randint(1, 10**digits) for digits in range(1, 18) for _ in range(5)
    ]
    pairs = [
        (d * (2 * rng.randint(-999, 999) + 1) // 200 + offset, d)
        for d in divisors
        for offset in (-1, 0, 1)
    ]

    def divide_half_up(n: int, d: int) -> Decimal:
        return cents_to_decimal(
            int(Fraction(100 * n, d) + Fraction(1 if n > 0 else -1, 2))
        )

    result = create_df(
        spark,
        RATIO_INPUT_SCHEMA,
        [(cents_to_decimal(n), cents_to_decimal(d)) for n, d in pairs],
    ).select(ratio(col("n"), col("d")))
    assert collect_rows(result) == [(divide_half_up(n, d),) for n, d in pairs]


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    "data_type, good, malformed, overflow",
    [
        (
            DATE,
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2025-02-29",
                "0000-01-01",
                "2026-4-1",
                "2026-04",
                "2026-04-01\n",
                "2026-04-01 10:00",
                "",
            ],
            [],
        ),
        (
            COUNT,
            {"+007": 7, "-2147483648": -(2**31), "0" * 50 + "1": 1},
            ["1.0", "1e3", "\t1", "1 000", "١", "+", ""],
            ["2147483648", "-2147483649", "9" * 60],
        ),
        (
            PRICE,
            {
                "1.005": cents_to_decimal(101),
                "-1.005": cents_to_decimal(-101),
                "-0.004": 0,
                "1.00" + "4" + "9" * 60: 1,
            },
            ["1,50", ".5", "5.", "1e2", "NaN", ""],
            ["9999999999.995", "-10000000000", "9" * 60],
        ),
    ],
)
def test_parsing_is_strict(any_mode, data_type, good, malformed, overflow):
    expected = {
        None: (None, None),
        **{text: (value, None) for text, value in good.items()},
        **dict.fromkeys(malformed, (None, "malformed")),
        **dict.fromkeys(overflow, (None, "overflow")),
    }
    text_col = col("text")
    df = create_df(any_mode, "text string", [(text,) for text in expected])
    assert collect_rows(
        df.select(parse(text_col, data_type), parse_error_reason(text_col, data_type))
    ) == list(expected.values())


def test_normalize_text_lowercases_trims_spaces_and_normalizes_unicode(spark):
    df = create_df(
        spark,
        "text string",
        [(" ЁЛКА ",), ("е\u0308лка",), ("a  b\t",), ("  ",), (None,)],
    )
    assert collect_rows(df.select(normalize_text("text"))) == [
        ("ёлка",),
        ("ёлка",),
        ("a  b\t",),
        (None,),
        (None,),
    ]
