"""Test reports and audits against hand-calculated results, covering nulls, ties and boundary values."""

from tests.sample import SAMPLE, sample_with
from tests.support import collect_formatted_rows, assert_same_rows, tables
from tillbook.quality import audits, profiling, validations
from tillbook.reports import estimates, promotions, sales, stock, trends

MASTER_DATA = sample_with(
    stores=[(5, "Kiosk", None, None, "mall")],
    products=[(8, None, "Sock", None, "Kite", None)],
)


def write_retail_extracts(spark, sales_rows=(), counted=(), **overrides):
    """Write the master data plus the given sales and inventory snapshot rows, generating their ids."""
    facts = {"store_sales": sales_rows, "inventory_snapshots": counted}
    facts_with_ids = {
        name: [(n, *row) for n, row in enumerate(rows)] for name, rows in facts.items()
    }
    return tables(spark, **{**MASTER_DATA, **facts_with_ids, **overrides})


def test_only_reversed_promotion_dates_are_invalid(spark):
    periods = [
        ("2024-01-02", "2024-01-01"),
        ("2024-01-01", "2024-01-01"),
        (None, "2024-01-01"),
        ("2024-01-02", None),
    ]
    t = tables(
        spark,
        promotions=[(n, None, *period, "150") for n, period in enumerate(periods)],
    )
    assert collect_formatted_rows(validations.invalid_promo_dates(t)) == [
        (0, None, "2024-01-02", "2024-01-01", "150.00")
    ]


def test_zero_price_or_null_alone_is_not_flagged_as_invalid(spark):
    invalid = [
        (1, 0, "1.00"),
        (2, 1, "-0.01"),
        (3, -1, "-1.00"),
        (4, None, "-1.00"),
        (5, 0, None),
        (5, 0, None),
    ]
    valid = [(6, 1, "0.00"), (7, None, "1.00"), (8, None, None)]
    rows = [
        (sale_id, None, 1, 1, qty, price, None)
        for sale_id, qty, price in invalid + valid
    ]
    assert_same_rows(
        collect_formatted_rows(
            validations.invalid_sales_values(tables(spark, store_sales=rows))
        ),
        rows[: len(invalid)],
    )


def test_subtotals_are_distinguished_from_null_region(spark):
    included = [
        ("2024-01-01", 1, 1, 2, "10"),
        ("2024-01-31", 2, 1, -1, "10"),
        ("2024-01-09", 5, 8, 3, "2"),
    ]
    excluded = [
        (None, 1, 1, 1, "10"),
        ("2024-01-01", 9, 1, 1, "10"),
        ("2024-01-01", 1, 9, 1, "10"),
    ]
    result = sales.region_city_store_totals(
        write_retail_extracts(spark, [(*row, None) for row in included + excluded])
    )
    expected = [
        ("store", "N", "Aria", 1, 2, "20.00", "12.00"),
        ("store", "N", "Aria", 2, -1, "-10.00", "-6.00"),
        ("store", None, None, 5, 3, "6.00", None),
        ("city", "N", "Aria", None, 1, "10.00", "6.00"),
        ("city", None, None, None, 3, "6.00", None),
        ("region", "N", None, None, 1, "10.00", "6.00"),
        ("region", None, None, None, 3, "6.00", None),
        ("chain", None, None, None, 4, "16.00", "6.00"),
    ]
    assert_same_rows(
        collect_formatted_rows(result), [("2024-01-01", *row) for row in expected]
    )


def test_scorecard_ranks_ties_equally_and_null_revenue_last(spark):
    january = [("2024-01-05", 1, 1, 1, "10", promo_id) for promo_id in (99, None, None)]
    january += [("2024-01-05", 2, 2, 1, "30", None), ("2024-01-05", 3, 1, 1, "0", None)]
    february = [
        ("2024-02-01", 1, 1, 1, None, None),
        ("2024-02-01", 2, 1, -1, "8", None),
    ]
    counts = [(1, 10), (1, 0), (2, 11), (3, None), (9, 0)]
    t = write_retail_extracts(
        spark, january + february, [("2024-01-31", 1, *count) for count in counts]
    )
    expected = [
        ("2024-01-01", 1, "Aria", "30.00", "18.00", "60.00", "33.33", 1, 1),
        ("2024-01-01", 2, "Aria", "30.00", "25.00", "83.33", "0.00", 1, 0),
        ("2024-01-01", 3, "Brill", "0.00", "-4.00", None, "0.00", 1, 0),
        ("2024-02-01", 1, "Aria", None, None, None, "0.00", 2, 0),
        ("2024-02-01", 2, "Aria", "-8.00", "-4.00", "50.00", "0.00", 1, 0),
    ]
    assert_same_rows(collect_formatted_rows(sales.store_monthly_scorecard(t)), expected)


def test_restated_profit_uses_latest_valid_cost_for_exact_sku(spark):
    costs = [
        ("A-1", "9"),
        ("A-1", " +4.505 "),
        ("A-1", "-1"),
        ("A-1", "4,6"),
        ("a-2", "1"),
        (None, "1"),
    ]
    t = write_retail_extracts(
        spark,
        [
            ("2024-01-05", 1, 1, 2, "10", None),
            (None, 1, 2, 1, "10", None),
            ("2024-01-05", 1, 8, 1, "10", None),
        ],
        incoming_products=[
            (n, 1, sku, None, None, None, cost) for n, (sku, cost) in enumerate(costs)
        ],
    )
    expected = [
        ("2024-01-01", "Hats", "12.00", "10.98", "-1.02"),
        (None, "Hats", "5.00", "5.00", "0.00"),
        ("2024-01-01", None, None, None, None),
    ]
    assert_same_rows(
        collect_formatted_rows(sales.restate_profit_after_cost_change(t)), expected
    )


def test_growth_requires_exact_prior_period_and_positive_baseline(spark):
    months = [
        ("2024-01-31", "3"),
        ("2024-02-01", "0"),
        ("2024-03-01", "5"),
        ("2025-01-01", "5"),
    ]
    t = write_retail_extracts(
        spark, [(sale_date, 5, 8, 1, price, None) for sale_date, price in months]
    )
    expected = [
        ("2024-01-01", None, None, "3.00", None, None, None, None),
        ("2024-02-01", None, None, "0.00", "3.00", None, "-100.00", None),
        ("2024-03-01", None, None, "5.00", "0.00", None, None, None),
        ("2025-01-01", None, None, "5.00", None, "3.00", None, "66.67"),
    ]
    assert_same_rows(
        collect_formatted_rows(trends.category_monthly_growth(t)), expected
    )


def test_promotions_with_same_name_have_separate_margins(spark):
    lines = [
        (1, "4", 1),
        (1, "3.99", 1),
        (1, "0", 2),
        (4, "60", 2),
        (1, "12", None),
        (1, "99", 9),
    ]
    t = write_retail_extracts(
        spark,
        [(None, 9, product, 1, price, promo_id) for product, price, promo_id in lines],
    )
    expected = [
        (1, "Hats", "7.99", "-0.01", 1, "-0.13", "66.67"),
        (2, "Hats", "0.00", "-4.00", 1, None, "66.67"),
        (2, "Shoes", "60.00", "30.00", 0, "50.00", None),
    ]
    assert_same_rows(
        collect_formatted_rows(promotions.promo_profitability(t)), expected
    )


SNAPSHOT_ROWS = [
    ("2024-01-10", 1, 1, 9),
    ("2024-01-20", 1, 1, 2),
    ("2024-01-20", 1, 1, 3),
    ("2024-01-31", 1, 1, None),
    ("2024-01-31", 1, 2, -1),
    ("2024-01-31", 1, 8, 4),
    ("2024-03-01", 1, 1, 0),
    ("2024-03-01", 9, 1, 5),
]


def test_stock_valuation_uses_max_quantity_on_latest_snapshot_date(spark):
    expected = [
        ("2024-01-01", 1, "Hats", 2, 2, "7.00"),
        ("2024-01-01", 1, None, 1, 4, None),
        ("2024-03-01", 1, "Hats", 1, 0, "0.00"),
    ]
    assert_same_rows(
        collect_formatted_rows(
            stock.stock_valuation(write_retail_extracts(spark, counted=SNAPSHOT_ROWS))
        ),
        expected,
    )


def test_turnover_includes_only_products_with_snapshots_and_cost(spark):
    units = [(1, 4), (1, None), (2, -2), (3, 50), (8, 1)]
    sales_rows = [("2024-01-05", 1, product, qty, "1", None) for product, qty in units]
    expected = [
        ("2024-01-01", 1, "Hats", 24.0, "6.00", 0.25),
        ("2024-03-01", 1, "Hats", 0.0, "0.00", None),
    ]
    assert_same_rows(
        collect_formatted_rows(
            stock.inventory_turnover(
                write_retail_extracts(spark, sales_rows, SNAPSHOT_ROWS)
            )
        ),
        expected,
    )


def test_best_sellers_groups_by_name_and_applies_min_share(spark):
    line_counts = {
        (1, 1): 1000,
        (2, 2): 496,
        (1, 3): 3,
        (1, 4): 1,
        (5, 1): 7,
        (1, 9): 7,
    }
    t = write_retail_extracts(
        spark,
        [
            (None, *store_product, None, None, None)
            for store_product, n in line_counts.items()
            for _ in range(n)
        ],
    )
    assert_same_rows(
        collect_formatted_rows(estimates.best_sellers(t)),
        [("Aria", "Cap", 1500, 1496), ("Aria", "Beret", 1500, 3)],
    )


def test_profile_distinguishes_empty_string_from_null_and_includes_empty_tables(spark):
    cities = ["Aria", "Aria", "aria", "Aria ", "", None]
    profile = collect_formatted_rows(
        profiling.profile_tables(
            tables(spark, stores=[(1, None, city, "N", "mall") for city in cities])
        )
    )
    assert len(profile) == 28 and ("store_sales", "qty", 0, 0, 0) in profile
    expected = [
        ("store_id", 0, 1),
        ("store_name", 6, 0),
        ("city", 1, 4),
        ("region", 0, 1),
        ("format", 0, 1),
    ]
    assert_same_rows(
        [row for row in profile if row[2]],
        [("stores", name, 6, *counts) for name, *counts in expected],
    )


def test_promotion_period_includes_start_and_end_dates(spark):
    days = ["2024-01-29", "2024-01-30", "2024-01-31", "2024-02-01", None]
    excluded_promos = [
        (4, "Backwards", "2024-02-02", "2024-02-01", "5"),
        (5, "Open", "2024-02-02", None, "5"),
    ]
    sales_rows = [(sale_date, 9, 9, 2, "1.50", 1) for sale_date in days] + [
        ("2025-01-01", 1, 1, None, "9", n) for n in (1, 4, 5)
    ]
    t = write_retail_extracts(
        spark, sales_rows, promotions=SAMPLE["promotions"][:2] + excluded_promos
    )
    expected = [(1, "Launch", 5, 1, 2, "6.00"), (2, "Launch", 0, 0, 0, "0.00")]
    assert_same_rows(
        collect_formatted_rows(audits.sales_outside_promo_period(t)), expected
    )


def test_coverage_counts_days_and_duplicate_snapshots_do_not_inflate_units(spark):
    lines = [
        ("2024-01-20", 1, 2),
        ("2024-01-20", 1, 3),
        ("2024-01-21", 1, -1),
        ("2024-01-31", 1, 1),
    ]
    lines += [("2024-02-01", 1, None), ("2024-01-20", None, 7), (None, 1, 7)]
    t = write_retail_extracts(
        spark,
        [(sale_date, 1, product, qty, "1", None) for sale_date, product, qty in lines],
        SNAPSHOT_ROWS,
    )
    expected = [("2024-01-01", 1, 3, 1, 1, 5, -1), ("2024-02-01", 1, 1, 1, 0, 0, 0)]
    assert_same_rows(collect_formatted_rows(audits.snapshot_coverage(t)), expected)
