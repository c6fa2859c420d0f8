"""Test that approximate aggregates stay within their error bounds relative to exact results."""

from collections import defaultdict
from datetime import date

import pytest

from tests.sample import SAMPLE
from tests.support import collect_rows, run_duckdb, tables
from tillbook.model import SALES
from tillbook.reports import estimates, queries

SALES_LINES_SQL = """
SELECT city, sale_dt, product_id, qty * sale_price::DECIMAL(24, 2) FROM store_sales JOIN stores USING (store_id)
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, product_ids_by_group):
    assert set(actual) == set(product_ids_by_group)
    for group, (n_lines, n_products) in actual.items():
        distinct_count = len(set(product_ids_by_group[group]))
        assert n_lines == len(product_ids_by_group[group])
        assert abs(n_products - distinct_count) <= max(2, 0.05 * distinct_count)


def test_estimates_products_sold_by_month_overall_and_for_date_range(
    spark, warehouse, data_dir
):
    ids_by_period = defaultdict(list)
    ids_in_range = defaultdict(list)
    for city, sale_dt, product_id, _ in run_duckdb(SALES_LINES_SQL, data_dir)[1]:
        if sale_dt and product_id is not None:
            ids_by_period[city, f"{sale_dt:%Y-%m}"].append(product_id)
            ids_by_period[city, "all"].append(product_id)
            if date(2025, 12, 1) <= sale_dt <= date(2026, 2, 28):
                ids_in_range[city].append(product_id)

    result_df = queries.approx_products_sold(spark, data_dir, warehouse.location.path)
    assert_close_counts(
        {row[:2]: row[2:] for row in collect_rows(result_df)}, ids_by_period
    )
    sketches_df = warehouse.table("product_sketches").read()
    in_range_df = estimates.products_sold_between(
        sketches_df, date(2025, 12, 24), date(2026, 2, 1)
    )
    assert_close_counts(
        {row[0]: row[1:] for row in collect_rows(in_range_df)}, ids_in_range
    )


def test_products_sold_stays_within_five_percent_at_high_cardinality(spark):
    sales_df = spark.range(400_000).selectExpr(
        "make_date(2026, 1 + id div 200000, 1) AS sale_dt",
        "1L AS store_id",
        "id % 300000 AS product_id",
        "1 AS qty",
        "1.00 AS sale_price",
    )
    result_df = estimates.products_sold(
        estimates.product_sketches(tables(spark, **SAMPLE).replacing(SALES, sales_df))
    )
    expected = {"2026-01": 200_000, "2026-02": 200_000, "all": 300_000}
    assert dict(
        collect_rows(result_df.select("period", "products_sold"))
    ) == pytest.approx(expected, rel=0.05)


def test_quantiles_are_observed_values_within_rank_error_bounds(spark, data_dir):
    values_by_group = defaultdict(list)
    for city, sale_dt, _, value in run_duckdb(SALES_LINES_SQL, data_dir)[1]:
        if sale_dt and value is not None:
            values_by_group[city, sale_dt.replace(day=1)].append(value)

    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_receipt_quantiles(spark, data_dir))
    }
    assert set(actual) == set(values_by_group)
    for group, (n_lines, *quantiles) in actual.items():
        values = values_by_group[group]
        assert n_lines == len(values)
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (q + 0.005) * n_lines
            assert sum(value <= estimate for value in values) >= (q - 0.005) * n_lines
