from itertools import pairwise

from pyspark.sql.functions import expr, trunc

from tests.sample import SAMPLE
from tests.support import collect_formatted_rows, day, collect_rows, tables
from tillbook import read_extracts
from tillbook.reports import history, prices, slow_stock


def write_retail_extracts(spark, sales=(), counts=(), **overrides):
    """Build tables from sample dimensions and fact rows given without IDs and dated by day offset from 2026-01-01."""
    facts = {
        "store_sales": [
            (n, day(offset), *rest) for n, (offset, *rest) in enumerate(sales)
        ],
        "inventory_snapshots": [
            (n, day(offset), *rest) for n, (offset, *rest) in enumerate(counts)
        ],
    }
    return tables(spark, **{**SAMPLE, **facts, **overrides})


def test_price_history_ignores_outliers_mixed_price_days_and_promotions(spark):
    observed_prices = [
        (0, 10),
        (1, 10),
        (2, 100),
        (3, 10),
        (4, 10),
        (5, 10),
        (5, 7),
        (8, 7),
        (9, 7),
        (20, 10),
        (22, 10),
    ]
    sales = [(offset, 1, 1, 1, price, None) for offset, price in observed_prices] + [
        (n, 1, 1, 1, 5, 1) for n in (10, 11)
    ]
    assert sorted(
        collect_formatted_rows(
            prices.price_history(write_retail_extracts(spark, sales))
        )
    ) == [
        (1, 1, "2026-01-01", "2026-01-08", "10.00", None),
        (1, 1, "2026-01-09", "2026-01-20", "7.00", "-30.00"),
        (1, 1, "2026-01-21", None, "10.00", "42.86"),
    ]


def test_realized_discounts_use_store_price_as_of_sale_date(spark):
    regular_sales = [
        (offset, 1, 1, 1, price, None)
        for offset, price in [(1, 20), (2, 20), (5, 10), (6, 10)]
    ]
    comparable_sales = [(4, 1, 1, 2, 15, 1), (5, 1, 1, 1, 9, 1)]
    sale_before_first_price = (0, 1, 1, 1, 15, 1)
    other_store_sale = (4, 2, 1, 1, 15, 2)
    price_outlier = (4, 1, 1, 1, 1500, 1)
    dataset = write_retail_extracts(
        spark,
        [
            *regular_sales,
            *comparable_sales,
            sale_before_first_price,
            other_store_sale,
            price_outlier,
        ],
    )
    assert sorted(collect_formatted_rows(prices.realized_discounts(dataset))) == [
        (1, "Launch", "10.00", 4, 1, 2, "50.00", "11.00", "22.00"),
        (2, "Launch", "0.00", 1, 0, 0, None, None, None),
    ]


def test_revenue_bridge_reconciles_and_compares_only_consecutive_months(spark):
    january = [
        (0, 1, 1, 2, 10, None),
        (1, 2, 1, 1, 5, None),
        (0, 1, 2, 1, 7, None),
        (0, 1, 4, 1, 50, None),
    ]
    february = [(31, 1, 1, 4, 6, None), (31, 1, 3, 1, 9, None)]
    april = [(90, 1, 1, 1, 6, None)]
    assert sorted(
        collect_formatted_rows(
            prices.revenue_bridge(
                write_retail_extracts(spark, january + february + april)
            )
        )
    ) == [
        ("2026-01-01", "Hats", "0.00", "0.00", "0.00", "32.00", "0.00", "32.00"),
        ("2026-01-01", "Shoes", "0.00", "0.00", "0.00", "50.00", "0.00", "50.00"),
        ("2026-02-01", "Hats", "32.00", "8.33", "-9.33", "9.00", "-7.00", "33.00"),
        ("2026-02-01", "Shoes", "50.00", "0.00", "0.00", "0.00", "-50.00", "0.00"),
        ("2026-03-01", "Hats", "33.00", "0.00", "0.00", "0.00", "-33.00", "0.00"),
        ("2026-04-01", "Hats", "0.00", "0.00", "0.00", "6.00", "0.00", "6.00"),
    ]


def test_revenue_bridge_effects_sum_to_total_monthly_revenue_change(spark, medium_dir):
    dataset = read_extracts(spark, medium_dir)
    valid_sales = dataset.sales.dropna(subset=["sale_dt", "store_id"]).where(
        "qty > 0 AND sale_price > 0"
    )
    sales_by_month = valid_sales.join(dataset.products, "product_id").groupBy(
        trunc("sale_dt", "month")
    )
    monthly_revenue = [
        0,
        *(
            revenue
            for _, revenue in sorted(
                collect_rows(sales_by_month.agg(expr("sum(qty * sale_price)")))
            )
        ),
    ]
    total_effect = expr(
        "sum(volume_effect + price_effect + new_products + dropped_products)"
    )
    changes = sorted(
        collect_rows(
            prices.revenue_bridge(dataset).groupBy("month_dt").agg(total_effect)
        )
    )
    assert [change for _, change in changes] == [
        current - previous for previous, current in pairwise(monthly_revenue)
    ]


def test_stock_aging_uses_fifo_and_ignores_future_snapshots(spark):
    snapshots = [
        (0, 1, 1, 10),
        (40, 1, 1, 12),
        (70, 1, 1, 11),
        (80, 1, 1, 0),
        (63, 2, 1, 50),
    ]
    dataset = write_retail_extracts(
        spark, [(5, 1, 1, 3, 10, None), (50, 1, 1, 5, 10, None)], snapshots
    )
    assert sorted(collect_formatted_rows(slow_stock.stock_aging(dataset, day(70)))) == [
        (1, "Hats", 0, 4, "16.00"),
        (1, "Hats", 30, 5, "20.00"),
        (1, "Hats", 60, 2, "8.00"),
    ]


def test_size_run_is_broken_only_when_partially_in_stock(spark):
    size_variants = [(n, f"A-{n}", "Cap", "Hats", "Kite", "4") for n in (1, 2, 3)]
    broken_run = [(8, 1, 1, 9), (9, 1, 1, 0), (9, 1, 2, 3), (3, 1, 3, -1)]
    sold_out = [(9, 2, 1, 0), (9, 2, 2, 0)]
    one_recent_snapshot = [(9, 3, 1, 1), (2, 3, 2, 5)]
    sold_out_after_snapshot = [(9, 4, size, 1) for size in (1, 2, 3)]
    in_stock_with_stale_snapshots = [(9, 5, 1, 1), (2, 5, 2, 5), (2, 5, 3, 5)]
    dataset = write_retail_extracts(
        spark,
        sales=[(9, 4, 3, 1, 10, None), (10, 4, 2, 1, 10, None)],
        counts=broken_run
        + sold_out
        + one_recent_snapshot
        + sold_out_after_snapshot
        + in_stock_with_stale_snapshots,
        stores=[(n, "Shop", "Aria", "N", "mall") for n in range(1, 6)],
        products=[*size_variants, (4, "A-4", "Cap", "Hats", "Kite", "4")],
    )
    assert sorted(
        collect_formatted_rows(slow_stock.broken_size_runs(dataset, day(9)))
    ) == [
        (1, "Cap", "Hats", "Kite", 3, 1, 2, 0, 0, 3, "12.00"),
        (3, "Cap", "Hats", "Kite", 3, 1, 0, 1, 1, 1, "4.00"),
        (4, "Cap", "Hats", "Kite", 3, 2, 1, 0, 0, 2, "8.00"),
    ]


def test_sell_through_is_measured_from_each_product_launch_date(spark):
    snapshots = [
        (-5, 1, 1, 0),
        (0, 1, 1, 10),
        (14, 1, 1, 1),
        (7, 1, 2, 4),
        (15, 1, 3, 9),
    ]
    sales = [
        (0, 1, 1, 2, 10, None),
        (6, 2, 1, 1, 10, None),
        (7, 1, 1, 3, 10, None),
        (14, 1, 1, 2, 10, None),
    ]
    assert sorted(
        collect_formatted_rows(
            history.launch_sell_through(
                write_retail_extracts(spark, sales, snapshots), day(20)
            )
        )
    ) == [
        ("2026-01-01", "Hats", 1, 2, 3, 12, "20.00"),
        ("2026-01-01", "Hats", 2, 2, 6, 9, "40.00"),
        ("2026-01-01", "Hats", 3, 1, 8, 0, "100.00"),
    ]
