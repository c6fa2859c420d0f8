import pytest

from tests.sample import SAMPLE
from tests.support import (
    collect_formatted_rows,
    assert_same_rows,
    create_df,
    collect_rows,
    stopping_before_commit,
    write_extracts,
)
from tillbook.model import (
    ALL_TABLES,
    STAGING_TABLES,
    LITE,
    PRODUCTS,
    PROMOTIONS,
    SALES,
    SNAPSHOTS,
    STORES,
    make_staging_table,
)
from tillbook.plans.cleanup import DEDUPLICATED_SALES, deduplicate_sales, renumber_sales
from tillbook.plans.inserts import append_batches
from tillbook.plans.upserts import (
    STOCK,
    build_stock_table,
    upsert_products,
    upsert_snapshots,
)

# The invalid rows in these batches are synthetic test data.
SALES_LINES = [
    (1, 3, " 2024-03-02", 1, 1, "+2", "10.005", None),
    (2, 2, "2024-03-02", 1, 1, "1", "10", 1),
    (3, 2, "2024-03-02", 1, 1, "a few", "10", 1),
    (5, 1, "2024-01-05", 2, 2, "001", "0", 3),
    (4, 1, "2024-01-05", 2, 2, "001", "0", 3),
]
SNAPSHOT_LINES = [
    (1, 1, "2024-04-01", 1, 1, "5"),
    (2, 2, "2024-04-01", 1, 1, "6"),
    (3, 2, "2024-04-02", 1, 1, "6"),
    (4, 3, "2024-04-02", 1, 1, "7"),
    (5, 4, "2024-03-01", 1, 1, "3"),
    (6, 5, "2024-04-03", 1, 1, "1"),
    (7, 5, "2024-04-03 ", 1, 1, "1"),
    (8, 6, "2024-04-03", 1, 1, "-1"),
    (9, 6, "2024-01-31", 1, 1, "8"),
    (10, 7, "2024-04-03", 1, 1, "2"),
]
SNAPSHOT_OUTCOMES = [
    (1, 1, "appended", 8),
    (2, 2, "conflict", None),
    (3, 1, "appended", 9),
    (4, 1, "conflict", None),
    (5, 2, "conflict", None),
    (6, 2, "invalid", None),
    (7, 1, "appended", 10),
]


@pytest.fixture
def stocked(warehouse, tmp_path):
    warehouse.start_from_extracts(
        write_extracts(tmp_path / "extracts", **SAMPLE), *ALL_TABLES
    )
    return warehouse


def insert(warehouse, table, rows, **options):
    return append_batches(
        warehouse,
        table,
        create_df(warehouse.spark, make_staging_table(table, "lines"), rows),
        **options
    )


def test_insert_casts_and_assigns_keys_to_valid_batches_and_quarantines_invalid_batches(
    stocked,
):
    insert(stocked, SALES, SALES_LINES)
    assert sorted(collect_formatted_rows(stocked.tables().sales)) == [
        *SAMPLE["store_sales"],
        (11, "2024-01-05", 2, 2, 1, "0.00", 3),
        (12, "2024-01-05", 2, 2, 1, "0.00", 3),
        (13, "2024-03-02", 1, 1, 2, "10.01", None),
    ]
    assert sorted(collect_rows(stocked.quarantine("store_sales_inserts").read())) == [
        (*SALES_LINES[1], "invalid", None),
        (*SALES_LINES[2], "invalid", "malformed"),
    ]


def test_replay_appends_only_new_batches(stocked):
    insert(stocked, SALES, SALES_LINES)
    result = insert(
        stocked, SALES, [*SALES_LINES[:3], (6, 0, "2024-03-03", 1, 1, "1", "1", None)]
    )
    assert sorted(collect_rows(result.appended.select("line_id", "sale_id"))) == [
        (1, 13),
        (6, 14),
    ]
    assert stocked.tables().sales.count() == 14
    assert stocked.quarantine("store_sales_inserts").read().count() == 2


def test_surrogate_keys_continue_after_rows_appended_by_another_job(spark, stocked):
    insert(stocked, SALES, SALES_LINES)
    stocked.table(SALES.name).append(
        create_df(spark, SALES, [(500, "2024-03-03", 1, 1, 1, "1", None)])
    )
    result = insert(stocked, SALES, [(6, 0, "2024-03-03", 1, 1, "1", "1", None)])
    assert collect_rows(result.appended.select("sale_id")) == [(501,)]
    assert not any("/extracts/" in file for file in result.appended.inputFiles())


@pytest.mark.parametrize("stop_at", ["table", "quarantine"])
def test_rejected_batches_do_not_block_later_batches_and_insert_is_restartable(
    stocked, stop_at
):
    targets = {
        "table": stocked.table(SNAPSHOTS.name),
        "quarantine": stocked.quarantine("inventory_snapshots_inserts"),
    }
    with stopping_before_commit(targets[stop_at]):
        insert(stocked, SNAPSHOTS, SNAPSHOT_LINES)
    assert (
        sorted(collect_rows(insert(stocked, SNAPSHOTS, SNAPSHOT_LINES).batches()))
        == SNAPSHOT_OUTCOMES
    )
    assert (targets["table"].read().count(), targets["quarantine"].read().count()) == (
        10,
        7,
    )


def test_lite_profile_allows_duplicate_snapshot_keys(stocked):
    result = insert(stocked, SNAPSHOTS, SNAPSHOT_LINES, profile=LITE)
    assert collect_rows(result.batches().where("status != 'appended'")) == [
        (6, 2, "invalid", None)
    ]


def test_surrogate_keys_start_at_one_in_empty_dimension_tables(spark, warehouse):
    for table in (STORES, PROMOTIONS):
        warehouse.table(table.name).replace(create_df(spark, table, []))
    insert(
        warehouse, STORES, [(n, 1, *attributes) for n, *attributes in SAMPLE["stores"]]
    )
    reversed_dates_row = (9, 2, "Backwards", "2024-02-02", "2024-02-01", "5")
    insert(
        warehouse,
        PROMOTIONS,
        [
            reversed_dates_row,
            *((n, 1, *attributes) for n, *attributes in SAMPLE["promotions"]),
        ],
    )
    assert sorted(collect_formatted_rows(warehouse.tables().stores)) == SAMPLE["stores"]
    assert (
        sorted(collect_formatted_rows(warehouse.tables().promotions))
        == SAMPLE["promotions"]
    )


def test_snapshot_upsert_rewrites_only_affected_month_partitions_and_is_idempotent(
    spark, stocked
):
    staging_df = create_df(spark, STAGING_TABLES[SNAPSHOTS], SNAPSHOT_LINES)
    build_stock_table(stocked, stocked.tables().snapshots)
    february_files = {
        file
        for file in stocked.table(STOCK).read().inputFiles()
        if "2024-02-01" in file
    }
    with stopping_before_commit(stocked.table(STOCK)):
        upsert_snapshots(stocked, staging_df)

    merged_df = upsert_snapshots(stocked, staging_df)
    assert sorted(
        collect_formatted_rows(
            merged_df.where("action != 'unchanged'").select(
                "snapshot_dt", "stock_qty", "action"
            )
        )
    ) == [
        ("2024-03-01", 3, "updated"),
        ("2024-04-01", 6, "inserted"),
        ("2024-04-02", 7, "inserted"),
        ("2024-04-03", 2, "inserted"),
    ]
    assert february_files and february_files < set(merged_df.inputFiles())

    rerun_df = upsert_snapshots(stocked, staging_df.where("line_id != 5"))
    assert_same_rows(
        collect_rows(rerun_df),
        [(*row[:-1], "unchanged") for row in collect_rows(merged_df)],
    )
    assert collect_rows(stocked.quarantine("inventory_snapshots_upserts").read()) == [
        (*SNAPSHOT_LINES[7], "range")
    ]


def test_snapshot_upsert_rewrites_only_affected_day_partitions(spark, stocked):
    stocked.day_folders = True
    build_stock_table(stocked, stocked.tables().snapshots)
    files_before = set(stocked.table(STOCK).read().inputFiles())
    merged_df = upsert_snapshots(
        stocked,
        create_df(spark, STAGING_TABLES[SNAPSHOTS], [(1, 1, "2024-02-29", 1, 5, "3")]),
    )
    assert collect_formatted_rows(merged_df.where("action != 'unchanged'")) == [
        ("2024-02-29", 1, 5, 3, "updated")
    ]
    assert merged_df.count() == len(SAMPLE["inventory_snapshots"])
    assert {
        file.split("/")[-2] for file in files_before - set(merged_df.inputFiles())
    } == {"snapshot_dt=2024-02-29"}


def test_product_upsert_preserves_keys_and_is_idempotent(spark, stocked):
    staging_rows = [
        (1, 1, "B-1", "Scarf", "Knits", "Kite", "1"),
        (2, 1, "B-2", "Shawl", "Knits", "Kite", "2"),
        (3, 1, "B-1", "Scarf", "Knits", "Kite", "3"),
        (4, 1, "A-1", "Cap", "Hats", "Kite", "4.004"),
        (5, 1, "A-2", "Cap", "Hats", "Lark", "5.005"),
        (6, 1, "A-2", "Cap", None, "Lark", "9"),
    ]
    staging_df = create_df(spark, STAGING_TABLES[PRODUCTS], staging_rows)
    merged_df = upsert_products(stocked, staging_df)
    changes_df = merged_df.where("action != 'unchanged'").select(
        "product_id", "sku", "cost_price", "action"
    )
    assert sorted(collect_formatted_rows(changes_df)) == [
        (2, "A-2", "5.01", "updated"),
        (8, "B-2", "2.00", "inserted"),
        (9, "B-1", "3.00", "inserted"),
    ]
    assert_same_rows(
        collect_rows(upsert_products(stocked, staging_df)),
        [(*row[:-1], "unchanged") for row in collect_rows(merged_df)],
    )
    assert collect_rows(stocked.quarantine("products_upserts").read()) == [
        (*staging_rows[5], "null")
    ]


def test_deduplication_accounts_for_every_row_and_is_idempotent(spark, warehouse):
    first_sale, second_sale = SAMPLE["store_sales"][:2]
    deduplicated_df = deduplicate_sales(
        warehouse,
        create_df(spark, SALES, [*SAMPLE["store_sales"], first_sale, second_sale]),
    )
    assert sorted(
        collect_rows(
            deduplicated_df.where("n_removed > 0").select("sale_id", "qty", "n_removed")
        )
    ) == [(1, 5, 3), (8, 2, 1)]
    quarantine = warehouse.quarantine(DEDUPLICATED_SALES)
    duplicates_df = quarantine.read().select("sale_id", "kept_sale_id", "n_rows")
    assert sorted(collect_rows(duplicates_df)) == [(1, 1, 1), (2, 1, 2), (9, 8, 1)]

    assert deduplicate_sales(warehouse, deduplicated_df.drop("n_removed")).count() == 8
    assert quarantine.read().isEmpty()


def test_renumber_sales_assigns_sequential_ids_and_preserves_all_columns(
    spark, warehouse
):
    renumbered_df = renumber_sales(
        warehouse, create_df(spark, SALES, SAMPLE["store_sales"] * 2)
    )
    old_ids_in_order = [1, 2, 3, 4, 8, 9, 6, 7, 5, 10]
    assert sorted(collect_rows(renumbered_df.select("sale_id", "old_sale_id"))) == list(
        enumerate(old_ids_in_order, 1)
    )
    assert (
        sorted(
            collect_formatted_rows(
                renumbered_df.select("old_sale_id", *SALES.columns[1:])
            )
        )
        == SAMPLE["store_sales"]
    )
