import pytest

from tests.sample import SAMPLE
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    stopping_before_commit,
    write_extracts,
)
from tillbook.model import ALL_TABLES, PRODUCTS, SALES
from tillbook.plans.rollup import ROLLUP, merge_appended_sales, refresh_rollup
from tillbook.reports.sales import monthly_sales

NEW_SALES = [
    (11, "2024-01-02", 1, 1, 1, "7", None),
    (12, "2024-04-02", 2, 3, 1, "7", None),
    (13, None, 2, 3, 1, "7", None),
]


@pytest.fixture
def rolled_up(warehouse, tmp_path):
    warehouse.start_from_extracts(
        write_extracts(tmp_path / "extracts", **SAMPLE), *ALL_TABLES
    )
    refresh_rollup(warehouse)
    return warehouse


def append_sales(warehouse):
    warehouse.table(SALES.name).append(create_df(warehouse.spark, SALES, NEW_SALES))


def assert_rollup_up_to_date(warehouse):
    assert_same_rows(
        collect_rows(warehouse.spark.table(ROLLUP)),
        collect_rows(monthly_sales(warehouse.tables())),
    )


def test_rollup_is_stale_until_refresh_commits(spark, rolled_up):
    original_rows = collect_rows(spark.table(ROLLUP))
    append_sales(rolled_up)
    with stopping_before_commit(rolled_up.table(ROLLUP)):
        refresh_rollup(rolled_up)
    assert_same_rows(collect_rows(rolled_up.table(ROLLUP).read()), original_rows)
    refresh_rollup(rolled_up)
    assert_rollup_up_to_date(rolled_up)


def test_refresh_drops_months_with_no_remaining_sales(spark, rolled_up):
    original_df = spark.table(ROLLUP)
    rolled_up.table(SALES.name).replace(
        create_df(spark, SALES, SAMPLE["store_sales"][:3])
    )
    assert refresh_rollup(rolled_up).count() == 2
    assert original_df.count() == 8


def test_merge_rewrites_only_affected_months_and_is_idempotent(rolled_up):
    rollup = rolled_up.table(ROLLUP)
    unaffected_files = {
        file for file in rollup.read().inputFiles() if "2024-01-01" not in file
    }
    for _ in range(2):
        append_sales(rolled_up)
        with stopping_before_commit(rollup):
            merge_appended_sales(rolled_up)
        merge_appended_sales(rolled_up)
        merge_appended_sales(rolled_up)
        assert_rollup_up_to_date(rolled_up)
    assert unaffected_files and unaffected_files < set(rollup.read().inputFiles())


@pytest.mark.parametrize(
    "table, column", [(PRODUCTS, "cost_price"), (SALES, "sale_price")]
)
def test_merge_matches_full_refresh_after_input_is_replaced(rolled_up, table, column):
    stored_table = rolled_up.table(table.name)
    df = stored_table.read()
    stored_table.replace(df.withColumn(column, -df[column]))
    append_sales(rolled_up)
    merge_appended_sales(rolled_up)
    assert_rollup_up_to_date(rolled_up)
