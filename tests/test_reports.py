"""Test the reports against manually calculated results. List comparisons are order-sensitive."""

from datetime import date

import pytest

from tests.sample import SAMPLE, sample_with
from tests.support import collect_formatted_rows, day, tables
from tillbook.quality import audits, validations
from tillbook.reports import (
    families,
    promotions,
    rankings,
    replenishment,
    sales,
    stock,
    trends,
)

JAN_1 = date(2024, 1, 1)
JAN_31 = date(2024, 1, 31)
FEB_29 = date(2024, 2, 29)


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, **SAMPLE)


def test_daily_store_sales(t):
    assert collect_formatted_rows(
        sales.daily_store_sales(t).drop("store_name", "city")
    ) == [
        ("2024-01-31", 1, 9, "90.00", "54.00"),
        ("2024-01-31", 2, 3, "30.00", "15.00"),
        ("2024-02-01", 1, 8, "80.00", "32.00"),
        ("2024-02-01", 3, 3, "0.00", "-3.00"),
        ("2024-02-29", 1, 2, "80.01", "0.01"),
        ("2024-02-29", 2, 1, "60.00", "30.00"),
        ("2024-03-01", 1, 1, "10.00", "6.00"),
    ]


def test_monthly_sales_are_ordered_by_month_city_and_name(t):
    names = [
        name
        for (name,) in collect_formatted_rows(
            sales.monthly_sales(t).select("product_name")
        )
    ]
    assert names == ["Cap", "Cap", "Beret", "Boot", "Clog", "Mule", "Pin", "Cap"]


def test_profit_period_includes_end_date(t):
    assert collect_formatted_rows(sales.store_category_profit(t, JAN_1, JAN_31)) == [
        (1, "Aria", "Hats", 9, "90.00", "54.00"),
        (2, "Aria", "Hats", 3, "30.00", "15.00"),
    ]


def test_promo_effectiveness_groups_by_name_and_uses_unweighted_mean_price(t):
    assert collect_formatted_rows(promotions.promo_effectiveness(t)) == [
        ("Launch", 6, 13, "240.01", "28.34"),
        ("Без промо", 4, 14, "110.00", "5.00"),
    ]


def test_city_promo_revenue_keeps_sales_without_a_promotion(t):
    assert collect_formatted_rows(
        promotions.city_promo_revenue(t, no_promo_label="none")
    ) == [
        ("Aria", "Launch", "240.01"),
        ("Aria", "none", "110.00"),
        ("Brill", "none", "0.00"),
    ]


def test_category_shares(t):
    shares = collect_formatted_rows(sales.category_revenue_share(t).drop("revenue"))
    assert shares == [("Hats", "60.00"), ("Shoes", "40.00"), ("Gifts", "0.00")]


def test_category_shares_are_null_when_total_revenue_is_zero(spark):
    gifts_only = tables(spark, **{**SAMPLE, "store_sales": SAMPLE["store_sales"][7:9]})
    assert collect_formatted_rows(sales.category_revenue_share(gifts_only)) == [
        ("Gifts", "0.00", None)
    ]


def test_margin_may_be_negative_and_is_null_without_revenue(t):
    assert collect_formatted_rows(
        sales.product_margin(t).select("sku", "margin_pct")
    ) == [
        ("A-1", "60.00"),
        ("A-3", "40.00"),
        ("A-4", "50.00"),
        ("A-2", "50.00"),
        ("A-7", "50.02"),
        ("A-6", None),
        ("A-5", "-16.67"),
    ]


def test_average_receipt_is_per_line_item(t):
    assert collect_formatted_rows(sales.city_avg_receipt(t)) == [
        ("Aria", 8, "350.01", "43.75"),
        ("Brill", 2, "0.00", "0.00"),
    ]


def test_top_products_group_by_name_and_keep_ties(t):
    assert collect_formatted_rows(
        rankings.top_products_by_city(t).drop("category")
    ) == [
        ("Aria", "Cap", "130.00", 1),
        ("Aria", "Beret", "80.00", 2),
        ("Aria", "Boot", "60.00", 3),
        ("Aria", "Clog", "60.00", 3),
        ("Brill", "Pin", "0.00", 1),
    ]


def test_product_rank_in_category_uses_dense_rank(t):
    ranks = collect_formatted_rows(
        rankings.product_rank_in_category(t).select("product_name", "category_rank")
    )
    assert ranks == [
        ("Pin", 1),
        ("Cap", 1),
        ("Beret", 2),
        ("Boot", 1),
        ("Clog", 1),
        ("Mule", 2),
    ]


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(spark):
    sales_rows = [
        (n, "2024-01-01", 1, n, 1, price, None)
        for n, price in enumerate(["80", "14.99", "2.51", "2.5", "0"], 1)
    ]
    classes_df = rankings.product_abc_classes(
        tables(spark, **{**SAMPLE, "store_sales": sales_rows})
    )
    assert sorted(
        collect_formatted_rows(
            classes_df.select("revenue_position", "cumulative_pct", "abc_class")
        )
    ) == [
        (1, "80.00", "A"),
        (2, "94.99", "B"),
        (3, "97.50", "B"),
        (4, "100.00", "C"),
    ]


def test_running_revenue_and_deltas_skip_days_without_sales(t):
    running_totals = collect_formatted_rows(
        trends.running_revenue(t).select("running_revenue")
    )
    assert running_totals == [
        ("120.00",),
        ("200.00",),
        ("340.01",),
        ("350.01",),
        ("0.00",),
    ]
    assert collect_formatted_rows(
        trends.revenue_delta(t).select("prev_revenue", "revenue_delta")
    ) == [
        (None, "120.00"),
        ("120.00", "-40.00"),
        ("80.00", "60.01"),
        ("140.01", "-130.01"),
        (None, "0.00"),
    ]


def test_anomalies_require_two_weeks_of_history_and_more_than_twofold_change(spark):
    prices = ["100"] * 13 + ["900", "200", "50", "200.01", "49.99"]
    sales_rows = [(n, day(n), 1, 1, 1, price, None) for n, price in enumerate(prices)]
    assert sorted(
        collect_formatted_rows(
            trends.city_revenue_anomalies(
                tables(spark, **{**SAMPLE, "store_sales": sales_rows})
            )
        )
    ) == [
        ("Aria", "2026-01-17", "200.01", 16, "100.000", "spike"),
        ("Aria", "2026-01-18", "49.99", 17, "100.000", "drop"),
    ]


def test_store_revenue(t):
    assert collect_formatted_rows(sales.store_revenue(t, 1, JAN_31, FEB_29)) == [
        ("2024-01-31", "90.00"),
        ("2024-02-01", "80.00"),
        ("2024-02-29", "80.01"),
    ]


@pytest.mark.parametrize(
    "arguments",
    [(None, JAN_1, FEB_29), (1, None, FEB_29), (1, FEB_29, JAN_1), (9, JAN_1, FEB_29)],
)
def test_store_revenue_is_empty_for_invalid_arguments(t, arguments):
    assert sales.store_revenue(t, *arguments).isEmpty()


def test_low_stock_includes_threshold_and_keeps_duplicate_rows(spark):
    with_duplicate = tables(
        spark, **sample_with(inventory_snapshots=[(8, "2024-02-29", 2, 5, 10)])
    )
    assert collect_formatted_rows(
        stock.low_stock_products(with_duplicate).select("city", "sku", "stock_qty")
    ) == [
        ("Aria", "A-1", 8),
        ("Aria", "A-4", 1),
        ("Aria", "A-5", 10),
        ("Aria", "A-5", 10),
        ("Cove", "A-1", 0),
        ("Aria", "A-1", 2),
    ]


def test_low_stock_on_date_does_not_fall_back_to_earlier_snapshots(t):
    assert collect_formatted_rows(
        stock.low_stock_on(t, 10, FEB_29).select("stock_qty")
    ) == [(0,), (1,), (10,)]
    assert stock.low_stock_on(t, 10, date(2024, 3, 2)).isEmpty()
    assert stock.low_stock_on(t, None, FEB_29).isEmpty()


def test_current_stock_uses_max_quantity_not_latest_snapshot(t):
    assert collect_formatted_rows(stock.low_stock_high_sales(t)) == [
        ("Aria", "A-1", "Cap", 10, 8),
        ("Aria", "A-3", "Beret", 8, 15),
    ]


def test_duplicate_snapshot_fans_out_same_day_sales(spark, t):
    with_duplicate = tables(
        spark, **sample_with(inventory_snapshots=[(8, "2024-01-31", 1, 1, None)])
    )
    assert stock.low_stock_high_sales(with_duplicate).first().sold_qty == 19
    assert collect_formatted_rows(validations.oversold_stock(t)) == [
        ("2024-01-31", 1, 1, 9, 8)
    ]
    assert collect_formatted_rows(validations.oversold_stock(with_duplicate)) == [
        ("2024-01-31", 1, 1, 18, 8)
    ]


def test_reconciliation_explains_why_report_totals_differ(spark):
    orphan_sales = [
        (11, "2024-03-01", 99, 1, 1, "1000", None),
        (12, "2024-03-01", 1, 99, 1, "20000", None),
    ]
    t = tables(spark, **sample_with(store_sales=orphan_sales))

    def sum_revenue(report_df):
        return str(sum(row.revenue for row in report_df.collect()))

    reconciliation_df = audits.revenue_reconciliation(t)
    assert (
        sum_revenue(sales.daily_store_sales(t))
        == sum_revenue(reconciliation_df.where("link_status = 'complete'"))
        == "350.01"
    )
    assert (
        sum_revenue(sales.product_margin(t))
        == sum_revenue(reconciliation_df.where("link_status != 'no_product'"))
        == "1350.01"
    )
    assert (
        sum_revenue(sales.city_avg_receipt(t))
        == sum_revenue(reconciliation_df.where("link_status != 'no_store'"))
        == "20350.01"
    )
    assert (
        sum_revenue(promotions.promo_summary(t))
        == sum_revenue(reconciliation_df)
        == "21350.01"
    )


def test_uplift_handles_promotion_spanning_min_to_max_date(spark):
    table_rows = {
        **SAMPLE,
        "promotions": [(1, "Forever", "0001-01-01", "9999-12-31", "1")],
    }
    assert collect_formatted_rows(
        promotions.promo_uplift(tables(spark, **table_rows))
    ) == [(1, 1, 10, "100.00", 0, "0.00", None)]


def test_product_families_link_transitively_by_sku_and_style(spark):
    products = [
        (5, "X-1", "Ёлка", "Toys", "Kite", "1"),
        (4, "X-2", " Е\u0308ЛКА", "toys", "Kite ", "1"),
        (3, "x-2 ", "Fir", "Toys", "Kite", "1"),
        (2, "", "Fir", "Toys", "", "1"),
        (1, "", "Fir", "Toys", "", "1"),
    ]
    assert sorted(
        collect_formatted_rows(
            families.product_families(tables(spark, **{**SAMPLE, "products": products}))
        )
    ) == [
        (1, 1, 1, "100.00"),
        (2, 2, 1, "30.00"),
        (3, 3, 3, "200.00"),
        (4, 3, 3, "200.00"),
        (5, 3, 3, "200.00"),
    ]


def test_replenishment_uses_regional_surplus_before_ordering(spark):
    # Stock on hand and recent units sold per store. Store 5 is in another region, and store 7's snapshot is stale.
    store_data = {1: (2, 24), 2: (-1, 9), 3: (8, 1), 4: (5, 0), 5: (99, 0), 6: (6, 10)}
    t = tables(
        spark,
        stores=[
            (n, "Shop", "Aria", "N" if n != 5 else "S", "mall") for n in range(1, 8)
        ],
        products=SAMPLE["products"],
        inventory_snapshots=[
            (7, day(3), 7, 1, 99),
            *(
                (n, day(10), n, 1, stock_qty)
                for n, (stock_qty, _) in store_data.items()
            ),
        ],
        store_sales=[
            (n, day(0), n, 1, sold_qty, "10", None)
            for n, (_, sold_qty) in store_data.items()
        ],
    )
    plan_df = replenishment.replenishment_plan(t, day(10)).select(
        "from_store_id", "to_store_id", "units"
    )
    assert set(collect_formatted_rows(plan_df)) == {
        (3, 1, 7),
        (4, 1, 3),
        (4, 2, 2),
        (None, 2, 3),
    }


def test_replenishment_transfers_only_remaining_stock_within_a_known_region(spark):
    # Per store: region, stock on hand on day 5, and units sold on days 0, 5 and 11.
    store_data = {
        1: ("N", 0, 20, 0, 0),
        2: ("N", 10, 0, 10, 0),
        3: ("N", 10, 0, 4, 6),
        4: (None, 50, 0, 0, 0),
    }
    store_data[5] = (None, 0, 2, 0, 0)
    t = tables(
        spark,
        stores=[
            (n, "Shop", "Aria", store[0], "mall") for n, store in store_data.items()
        ],
        products=SAMPLE["products"],
        inventory_snapshots=[
            (n, day(5), n, 1, store[1]) for n, store in store_data.items()
        ],
        store_sales=[
            (0, day(offset), n, 1, sold_qty, "10", None)
            for n, store in store_data.items()
            for offset, sold_qty in zip((0, 5, 11), store[2:])
        ],
    )
    plan_df = replenishment.replenishment_plan(t, day(10)).select(
        "from_store_id", "to_store_id", "units"
    )
    assert set(collect_formatted_rows(plan_df)) == {
        (3, 1, 2),
        (None, 1, 8),
        (None, 2, 5),
        (None, 5, 1),
    }


class TestOneShelf:
    """Tests for one store-product pair with gaps between snapshots, two stockouts and one same-day recount."""

    @pytest.fixture
    def t(self, spark):
        stock_levels = [
            (0, 5),
            (1, 1),
            (1, 2),
            (2, 0),
            (4, -1),
            (5, None),
            (6, 9),
            (8, 0),
        ]
        daily_sales = [(0, 3), (1, 2), (3, 1), (6, 4), (7, 4)]
        table_rows = {
            "inventory_snapshots": [
                (n, day(offset), 1, 1, units)
                for n, (offset, units) in enumerate(stock_levels)
            ],
            "store_sales": [
                (n, day(offset), 1, 1, units, "10", None)
                for n, (offset, units) in enumerate(daily_sales)
            ],
        }
        return tables(spark, **{**SAMPLE, **table_rows})

    def test_missing_snapshots_do_not_end_a_stockout_episode(self, t):
        assert sorted(collect_formatted_rows(stock.stockout_episodes(t))) == [
            (1, 1, "2026-01-03", "2026-01-05", 2, "2026-01-07"),
            (1, 1, "2026-01-09", "2026-01-09", 1, None),
        ]

    def test_movements_are_stock_changes_not_explained_by_sales(self, t):
        movements_df = stock.stock_movements(t).select(
            "snapshot_dt", "sold_qty", "movement"
        )
        assert sorted(collect_formatted_rows(movements_df)) == [
            ("2026-01-07", 0, 10),
            ("2026-01-09", 8, -1),
        ]

    def test_sale_after_zero_stock_snapshot_is_oversold(self, t):
        assert collect_formatted_rows(audits.oversold_last_known_stock(t)) == [
            ("2026-01-04", 1, 1, "2026-01-03", 0, 1)
        ]

    def test_lost_sales_ignore_days_without_a_snapshot(self, t):
        assert collect_formatted_rows(stock.lost_sales_estimate(t)) == [
            (1, 1, 3, 3, "9.00", "90.00")
        ]

    def test_days_of_cover_is_null_when_out_of_stock(self, t):
        assert collect_formatted_rows(stock.days_of_cover(t)) == [
            (1, 1, "2026-01-09", 0, 14, "out", None)
        ]
