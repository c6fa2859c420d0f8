from datetime import date

import pytest

from tests.sample import SAMPLE
from tests.support import (
    LARGE_DATA_CONF,
    add_extract_file,
    collect_formatted_rows,
    assert_same_rows,
    max_partition_fraction,
    collect_rows,
    settings,
    write_extracts,
)
from tillbook import read_extracts
from tillbook.model import SALES, SNAPSHOTS
from tillbook.plans import catalog
from tillbook.reports import promotions, sales, stock


def publish(spark, data_dir):
    catalog.publish_extracts(spark, data_dir)
    catalog.publish_views(spark)
    catalog.publish_functions(spark)


@pytest.fixture
def published(spark, awkward_dir):
    publish(spark, awkward_dir)
    return read_extracts(spark, awkward_dir)


def test_catalog_objects_match_report_rows_and_schemas(spark, published):
    start_date = date(2026, 1, 5)
    end_date = date(2026, 2, 5)
    reports = {
        "sales": published.sales,
        "vw_daily_store_sales": sales.daily_store_sales(published),
        "vw_promo_effectiveness": promotions.promo_effectiveness(published),
        "vw_low_stock_products": stock.low_stock_products(published),
        f"get_store_revenue(2, DATE '{start_date}', DATE '{end_date}')": sales.store_revenue(
            published, 2, start_date, end_date
        ),
        f"get_low_stock_products(3, DATE '{end_date}')": stock.low_stock_on(
            published, 3, end_date
        ),
    }
    for name, report_df in reports.items():
        sql_df = spark.sql(f"SELECT * FROM {name}")
        assert sql_df.dtypes == report_df.dtypes
        assert not report_df.isEmpty()
        assert_same_rows(collect_rows(sql_df), collect_rows(report_df))


def test_functions_return_sorted_rows_and_no_rows_for_invalid_arguments(
    spark, published
):
    sale_dates = collect_rows(
        spark.sql(
            "SELECT sale_dt FROM get_store_revenue(1, DATE '2025-01-01', DATE '2026-12-31')"
        )
    )
    stock_levels = collect_rows(
        spark.sql("SELECT stock_qty FROM get_low_stock_products(15, DATE '2026-02-05')")
    )
    assert (sale_dates, stock_levels) == (sorted(sale_dates), sorted(stock_levels))
    for call in (
        "get_store_revenue(NULL, DATE '2026-01-01', DATE '2026-03-01')",
        "get_store_revenue(1, DATE '2026-03-01', DATE '2026-01-01')",
        "get_low_stock_products(10, NULL)",
    ):
        assert spark.sql(f"SELECT * FROM {call}").isEmpty()


def test_views_reflect_appended_rows_and_are_replaced_on_republish(
    spark, published, tmp_path
):
    data_dir = write_extracts(tmp_path / "odd `name", **SAMPLE)
    publish(spark, data_dir)
    assert [row[1:] for row in sorted(collect_rows(catalog.view_totals(spark)))] == [
        (7, 27),
        (5, 21),
        (2, 27),
    ]
    add_extract_file(data_dir, SALES, [(11, "2024-04-01", 1, 1, 100, "1", 3)])
    add_extract_file(data_dir, SNAPSHOTS, [(8, "2024-04-01", 1, 1, 4)])
    assert [row[1:] for row in sorted(collect_rows(catalog.view_totals(spark)))] == [
        (8, 127),
        (6, 25),
        (3, 127),
    ]


def test_view_rounds_avg_sale_price_only_once(spark, tmp_path):
    sales_rows = [
        (n, "2024-01-01", 1, 1, 1, "0.01" if n < 10_000 else "0", None)
        for n in range(20_001)
    ]
    publish(spark, write_extracts(tmp_path, store_sales=sales_rows))
    assert collect_formatted_rows(
        spark.sql("SELECT avg_sale_price FROM vw_promo_effectiveness")
    ) == [("0.00",)]


@pytest.mark.parametrize(
    "name", ["vw_low_stock_products", "get_low_stock_products(10, DATE '2024-02-29')"]
)
def test_duplicate_snapshots_do_not_skew_partitions(spark, tmp_path, name):
    data_dir = write_extracts(tmp_path, **SAMPLE)
    for _ in range(8):
        add_extract_file(data_dir, SNAPSHOTS, SAMPLE["inventory_snapshots"][-1:] * 5000)
    publish(spark, data_dir)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        assert max_partition_fraction(spark.sql(f"SELECT * FROM {name}")) < 0.3
