import pytest

from tests.sample import SAMPLE, sample_with
from tests.support import collect_formatted_rows, assert_same_rows, collect_rows, tables
from tillbook.model import LITE
from tillbook.quality import constraints, typos, validations

# Each of these synthetic rows violates at least one constraint.
INVALID_ROWS = {
    "stores": [(None, "Gate", "", "r" * 81, "👗" * 30)],
    "products": [
        (8, "A-1", "Cap", "Hats", "Kite", "-0.01"),
        (9, "a-1", "Cap", "Hats", None, "0"),
    ],
    "promotions": [(4, "Backwards", "2024-02-02", "2024-02-01", "100.01")],
    "store_sales": [
        *[(11, "2024-03-01", 99, 98, 0, "1", None)] * 2,
        (12, "2024-03-01", None, 1, None, "1", None),
        (13, "2024-03-01", 1, 1, 1, "0", 97),
    ],
    "inventory_snapshots": [
        (8, "2024-03-01", 1, 1, -1),
        (9, None, 1, 1, 1),
        (10, None, 1, 1, 1),
    ],
    "incoming_sales": [(1, 1, "2024-02-30", 1, 1, "2147483648", "-5", None)],
}

EXPECTED_VIOLATIONS = {
    constraints.check_not_null: [
        ("products", "brand", "9", 1),
        ("store_sales", "store_id", "12", 1),
        ("store_sales", "qty", "12", 1),
        ("inventory_snapshots", "snapshot_dt", "9", 1),
        ("inventory_snapshots", "snapshot_dt", "10", 1),
    ],
    constraints.check_primary_keys: [
        ("stores", "store_id", None, 1),
        ("store_sales", "sale_id", "11", 2),
    ],
    constraints.check_unique: [
        ("products", "sku", "A-1", 2),
        ("inventory_snapshots", "day_store_product", "2024-03-01|1|1", 2),
    ],
    constraints.check_foreign_keys: [
        ("store_sales", "store_id", "11", 2),
        ("store_sales", "product_id", "11", 2),
        ("store_sales", "promo_id", "13", 1),
    ],
    constraints.check_row_rules: [
        ("products", "cost_price", "8", 1),
        ("promotions", "discount_pct", "4", 1),
        ("promotions", "date_order", "4", 1),
        ("store_sales", "qty", "11", 2),
        ("inventory_snapshots", "stock_qty", "8", 1),
    ],
    constraints.check_types: [
        ("stores", "region:too_long", None, 1),
        ("incoming_sales", "sale_dt:malformed", "1", 1),
        ("incoming_sales", "qty:overflow", "1", 1),
    ],
}


@pytest.fixture(scope="module")
def dirty(spark):
    return tables(spark, **sample_with(**INVALID_ROWS))


@pytest.mark.parametrize("check", EXPECTED_VIOLATIONS)
def test_clean_tables_pass(spark, check):
    assert collect_rows(check(tables(spark, **SAMPLE))) == []


@pytest.mark.parametrize("check", EXPECTED_VIOLATIONS)
def test_detects_constraint_violations(dirty, check):
    assert_same_rows(collect_rows(check(dirty)), EXPECTED_VIOLATIONS[check])


@pytest.mark.parametrize(
    "check", [constraints.check_unique, constraints.check_row_rules]
)
def test_lite_profile_skips_date_order_and_snapshot_uniqueness(dirty, check):
    expected = [
        row
        for row in EXPECTED_VIOLATIONS[check]
        if row[1] not in ("date_order", "day_store_product")
    ]
    assert_same_rows(collect_rows(check(dirty, LITE)), expected)


def test_orphan_sales_include_null_keys_and_duplicates_but_ignore_promotions(dirty):
    assert sorted(collect_rows(validations.orphan_sales(dirty))) == [
        (11,),
        (11,),
        (12,),
    ]


def test_snapshots_with_null_dates_count_as_duplicates(dirty):
    assert (None, 1, 1, 2) in collect_rows(validations.duplicate_snapshots(dirty))


def test_flags_misplaced_decimal_points_but_not_markdowns_or_free_items(spark):
    prices = ["1999", "1999", "1999", "499", "0", "199900", "199.90", "249", "15950"]
    source = tables(
        spark,
        store_sales=[
            (n, "2024-01-01", 1, 1, 1, price, None) for n, price in enumerate(prices)
        ],
    )
    flagged_df = typos.mistyped_prices(source).select("sale_price", "usual_price")
    assert_same_rows(
        collect_formatted_rows(flagged_df),
        [("199900.00", "1999.00"), ("199.90", "1999.00"), ("249.00", "1999.00")],
    )


def test_usual_price_is_exact_lower_median_for_close_prices(spark):
    prices = [f"1000.0{cents}" for cents in (4, 1, 3, 2, 2, 5, 6)] + ["1"]
    source = tables(
        spark,
        store_sales=[
            (n, "2024-01-01", 1, 1, 1, price, None) for n, price in enumerate(prices)
        ],
    )
    assert collect_formatted_rows(
        typos.mistyped_prices(source).select("sale_price", "usual_price")
    ) == [("1.00", "1000.02")]


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    source = tables(spark, **sample_with(stores=[(0, "Mill", "ARIA ", "N", "mall")]))
    assert collect_rows(typos.spelling_variants(source)) == [
        ("stores", "city", "ARIA ", "Aria", 1, 0)
    ]
