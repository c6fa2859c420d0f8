"""Tests for nightly runs, incremental loads, readers and lookups on a populated warehouse."""

from datetime import date

import pytest

from tests.sample import SAMPLE
from tests.support import (
    collect_formatted_rows,
    assert_same_rows,
    collect_rows,
    stopping_before_commit,
    tables,
    write_extracts,
)
from tillbook import Warehouse
from tillbook.model import ALL_TABLES, SALES
from tillbook.plans import builds, maintenance, queries
from tillbook.plans.load import append_extracts, rejected_rows, reload_tables
from tillbook.plans.reader import WarehouseReader
from tillbook.plans.rollup import read_rollup, refresh_rollup
from tillbook.quality.queries import check_types
from tillbook.reports.queries import restate_profit_after_cost_change

APRIL = date(2024, 4, 1), date(2024, 4, 30)


@pytest.fixture
def loaded(spark, warehouse):
    reload_tables(tables(spark, **SAMPLE), warehouse)
    return warehouse


def test_reader_sees_appends_and_refreshes_from_another_session(spark, loaded):
    refresh_rollup(loaded)
    reader = WarehouseReader(Warehouse(spark.newSession(), loaded.location.path))
    query = """
        SELECT (SELECT sum(total_qty) FROM vw_daily_store_sales), (SELECT sum(total_qty) FROM mv_monthly_sales),
               (SELECT count(*) FROM get_low_stock_products(5, DATE '2024-04-01'))
    """
    before_append_df = reader.sql(query)
    new_sale = (11, "2024-04-01", 1, 1, 100, "1", None)
    incremental_tables = tables(
        spark,
        store_sales=[
            new_sale,
            new_sale,
            SAMPLE["store_sales"][0],
            (12, "2024-04-01", 9, 1, 1, "1", None),
        ],
        inventory_snapshots=[
            (8, "2024-04-01", 1, 1, 5),
            (9, "2024-03-01", 1, 1, 3),
            SAMPLE["inventory_snapshots"][0],
        ],
    )
    for _ in ("the first run", "a repeated one"):
        append_extracts(incremental_tables, loaded)
        assert collect_rows(reader.sql(query)) == [(127, 27, 1)]
    refresh_rollup(loaded)
    assert collect_rows(reader.sql(query)) == [(127, 127, 1)]
    assert collect_rows(before_append_df) == [(27, 27, 0)]
    assert collect_formatted_rows(
        reader.sql("SELECT * FROM get_store_revenue(?, ?, ?)", [1, *APRIL])
    ) == [("2024-04-01", "100.00")]
    rejected = sorted(collect_rows(rejected_rows(loaded)))
    assert rejected == [
        ("inventory_snapshots", 9, "duplicate"),
        ("store_sales", 12, "parent"),
    ]
    history_df = maintenance.store_history(
        spark, loaded.location.path, 1, product_id=1, date_from=date(2024, 3, 1)
    )
    assert sorted(collect_formatted_rows(history_df)) == [
        (1, "2024-03-01", 1, 1, 1, "10.00", 2),
        (1, "2024-04-01", 1, 1, 100, "100.00", 5),
    ]


def test_nightly_run_is_restartable_and_idempotent(spark, loaded):
    staging_tables = tables(
        spark,
        # Batch 2 references the product_id that is about to be assigned to the new product.
        incoming_sales=[
            (1, 1, "2024-03-01", 1, 1, "2", "9.995", None),
            (2, 2, "2024-04-01", 1, 8, "1", "5", None),
        ],
        incoming_snapshots=[
            (1, 1, "2024-04-01", 1, 1, "4"),
            (2, 2, "2024-03-01", 1, 1, "4"),
        ],
        incoming_products=[(1, 1, "B-1", "Scarf", "Knits", "Kite", "1")],
    )
    with stopping_before_commit(loaded.table(SALES.name)):
        builds.nightly_run(staging_tables, loaded, *APRIL)
    for _ in ("the restart", "a repeated run"):
        totals_df = builds.nightly_run(staging_tables, loaded, *APRIL)
        assert collect_formatted_rows(totals_df.where("new_rows > 0")) == [
            ("2024-03-01", 1, 1, 3, "30.00", "18.00")
        ]
        assert [loaded.tables()[table].count() for table in ALL_TABLES] == [
            4,
            8,
            3,
            11,
            8,
        ]
    assert collect_rows(
        loaded.quarantine("store_sales_inserts").read().select("batch_id", "reason")
    ) == [(2, "parent")]
    assert read_rollup(loaded).groupBy().sum("total_qty").first()[0] == 29
    assert all(loaded.result(name).exists() for name in builds.get_full_reports(*APRIL))
    assert loaded.result("oversold_stock").read().count() == 2


def test_commands_return_same_results_for_warehouse_and_extracts(
    spark, loaded, tmp_path
):
    staging_rows = [
        (1, 1, "A-1", "Cap", "Hats", "Kite", "5"),
        (2, 1, "A-2", "Cap", "Hats", "Kite", "dear"),
    ]
    data_dir = write_extracts(
        tmp_path / "data", **SAMPLE, incoming_products=staging_rows
    )
    warehouse_dir = loaded.location.path
    commands = {
        queries.register_views: (),
        queries.get_store_revenue: (1, date(2024, 1, 1), date(2024, 2, 29)),
        queries.get_low_stock_products: (10, date(2024, 2, 29)),
        queries.store_history_lookup: (),
        check_types: (data_dir,),
        restate_profit_after_cost_change: (data_dir,),
    }
    for command, args in commands.items():
        expected = collect_rows(command(spark, data_dir, *args))
        assert expected
        assert_same_rows(collect_rows(command(spark, warehouse_dir, *args)), expected)
    assert collect_rows(check_types(spark, warehouse_dir)) == []
