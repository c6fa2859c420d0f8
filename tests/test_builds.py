from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.sample import SAMPLE, sample_with
from tests.support import (
    collect_formatted_rows,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    stopping_before_commit,
    tables,
)
from tillbook import read_extracts
from tillbook.model import ALL_TABLES, SALES, STORE_PRODUCT_KEY
from tillbook.operators.shelves import sharing_shelf_days
from tillbook.operators.totals import preaggregate_sales
from tillbook.plans import builds, catalog, maintenance
from tillbook.plans.load import rejected_rows, reload_tables
from tillbook.plans.rollup import ROLLUP, refresh_rollup
from tillbook.quality import constraints
from tillbook.reports.sales import city_avg_receipt, monthly_sales, product_margin
from tillbook.reports.stock import lost_sales_estimate, stock_movements

PERIOD = date(2026, 1, 1), date(2026, 1, 31)


def test_full_build_can_be_rerun_after_crash(spark, warehouse, awkward_dir):
    source = read_extracts(spark, awkward_dir)
    with stopping_before_commit(warehouse.table(SALES.name)):
        builds.run_full_build(source, warehouse, *PERIOD)
    rollup_df = builds.run_full_build(source, warehouse, *PERIOD)
    loaded = warehouse.tables()

    for table in ALL_TABLES:
        rejected_df = warehouse.quarantine(table.name).read().drop("reason")
        assert_same_rows(
            collect_rows(loaded[table].union(rejected_df)),
            set(collect_rows(source[table])),
        )
    for check in (
        constraints.check_not_null,
        constraints.check_primary_keys,
        constraints.check_unique,
        constraints.check_foreign_keys,
        constraints.check_row_rules,
    ):
        assert collect_rows(check(loaded)) == []

    reports = builds.get_full_reports(*PERIOD)
    assert len(reports) == 17
    for name, report in reports.items():
        assert_same_rows(
            collect_rows(warehouse.result(name).read()), collect_rows(report(loaded))
        )
    assert_same_rows(collect_rows(rollup_df), collect_rows(monthly_sales(loaded)))

    query = (
        "SELECT revenue FROM get_store_revenue(1, DATE '2030-01-01', DATE '2030-01-01')"
    )
    warehouse.table(SALES.name).append(
        create_df(spark, SALES, [(10**6, "2030-01-01", 1, 1, 2, "3", None)])
    )
    assert collect_formatted_rows(spark.sql(query)) == [("6.00",)]
    assert collect_formatted_rows(
        spark.sql("SELECT revenue FROM vw_daily_store_sales WHERE year(sale_dt) = 2030")
    ) == [("6.00",)]
    assert collect_formatted_rows(
        maintenance.sql(spark.newSession(), warehouse.location.path, query)
    ) == [("6.00",)]


def test_reports_on_preaggregated_sales_match_raw_sales_or_raise(spark, awkward_dir):
    source = read_extracts(spark, awkward_dir)
    preaggregated = preaggregate_sales(source, *STORE_PRODUCT_KEY)
    for report in (product_margin, city_avg_receipt):
        assert report(preaggregated).dtypes == report(source).dtypes
        assert_same_rows(
            collect_rows(report(preaggregated)), collect_rows(report(source))
        )
    with pytest.raises(AnalysisException, match="sale_dt"):
        monthly_sales(preaggregated)


def test_reload_replaces_tables_and_drops_derived_objects(spark, warehouse):
    reload_tables(tables(spark, **SAMPLE), warehouse)
    catalog.publish_warehouse(warehouse)
    refresh_rollup(warehouse)

    stores_with_null_name = [
        store if store[0] != 3 else (3, None, "Brill", "S", "mall")
        for store in SAMPLE["stores"]
    ]
    reload_tables(
        tables(spark, **{**SAMPLE, "stores": stores_with_null_name}), warehouse
    )
    assert sorted(collect_rows(rejected_rows(warehouse))) == [
        ("store_sales", 8, "parent"),
        ("store_sales", 9, "parent"),
        ("stores", 3, "null"),
    ]
    assert spark.table("store_sales").count() == 8
    assert not warehouse.table(ROLLUP).exists()
    assert not any(spark.catalog.tableExists(name) for name in [ROLLUP, *catalog.VIEWS])
    assert not any(spark.catalog.functionExists(name) for name in catalog.FUNCTIONS)


def test_lite_build_accepts_reversed_dates_and_duplicate_snapshots(spark, warehouse):
    rows_by_table = sample_with(
        promotions=[(4, "Backwards", "2024-02-02", "2024-02-01", "5")],
        inventory_snapshots=[(8, "2024-01-31", 1, 1, 7)],
    )
    builds.run_lite_build(
        tables(spark, **rows_by_table), warehouse, date(2024, 1, 1), date(2024, 1, 31)
    )
    assert collect_rows(rejected_rows(warehouse)) == []
    assert {
        name: warehouse.result(name).read().count()
        for name in builds.get_lite_reports(*PERIOD)
    } == {
        "store_category_profit": 2,
        "low_stock_high_sales": 2,
        "promo_summary": 2,
        "duplicate_sales": 2,
        "orphan_sales": 0,
    }
    assert ("Aria", "A-1", "Cap", 19, 8) in collect_rows(
        warehouse.result("low_stock_high_sales").read()
    )


def test_validation_run_overwrites_previous_findings(spark, warehouse, awkward_dir):
    builds.run_validations(read_extracts(spark, awkward_dir), warehouse)
    counts_df = builds.run_validations(tables(spark, **SAMPLE), warehouse)
    assert dict(collect_rows(counts_df.where("n_findings > 0"))) == {
        "duplicate_sales": 2,
        "oversold_stock": 1,
    }
    assert warehouse.result("orphan_sales").read().isEmpty()


def test_saved_stock_reports_match_standalone_reports(spark, warehouse, awkward_dir):
    source = read_extracts(spark, awkward_dir)
    report_date = date(2026, 3, 1)
    row_counts = dict(
        collect_rows(builds.run_stock_reports(source, warehouse, report_date))
    )
    assert len(row_counts) == 7
    for name, report in builds.get_stock_reports(report_date).items():
        expected = collect_rows(report(source))
        assert row_counts[name] == len(expected) > 0
        assert_same_rows(collect_rows(warehouse.result(name).read()), expected)


def test_cached_shelf_days_need_no_extra_shuffle_or_sort(spark, awkward_dir):
    with sharing_shelf_days(read_extracts(spark, awkward_dir)) as shared_tables:
        for report in (stock_movements, lost_sales_estimate):
            downstream_plan, _ = get_physical_plan(report(shared_tables)).split(
                "InMemoryTableScan", 1
            )
            assert "Exchange" not in downstream_plan and "Sort" not in downstream_plan
    assert not shared_tables.shelf_days.is_cached
