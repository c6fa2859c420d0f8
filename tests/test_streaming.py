from dataclasses import replace
from functools import partial
from random import Random

import pytest

from tests.awkward import generate_edge_case_rows
from tests.sample import SAMPLE
from tests.support import (
    add_extract_file,
    collect_formatted_rows,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    run_duckdb,
    settings,
    stopping_before_commit,
    write_extracts,
)
from tillbook.model import FACT_TABLES, MASTER_TABLES, SALES, SNAPSHOTS
from tillbook.plans import maintenance
from tillbook.sql_text import sql_for
from tillbook.streaming import jobs, queries
from tillbook.streaming.arrivals import stream_extracts
from tillbook.streaming.live_table import (
    PRESENT,
    LiveTable,
    sum_combiner,
    upsert_combiner,
)

STREAMS = {
    "streamed_sales": (jobs.sales_ingest, queries.stream_sales_ingest),
    "live_daily_store_sales": (
        jobs.daily_store_sales,
        queries.stream_daily_store_sales,
    ),
    "live_promo_weeks": (jobs.promo_trailing_week, queries.stream_promo_trailing_week),
    "live_duplicate_sales": (jobs.duplicate_sales, queries.stream_duplicate_sales),
    "live_low_stock": (jobs.low_stock_watchlist, queries.stream_low_stock_watchlist),
    "live_oversold_stock": (jobs.oversold_stock, queries.stream_oversold_stock),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    return write_extracts(
        tmp_path / "inbox",
        **{table.name: SAMPLE[table.name] for table in MASTER_TABLES},
    )


def test_running_watchlist_reflects_latest_snapshot(spark, warehouse, inbox):
    job = jobs.low_stock_watchlist(stream_extracts(spark, inbox), warehouse)
    stream = job.start(every="100 milliseconds")

    def ingest_and_collect(snapshot):
        add_extract_file(inbox, SNAPSHOTS, [snapshot])
        stream.processAllAvailable()
        return collect_formatted_rows(job.read().select("snapshot_dt", "stock_qty"))

    try:
        assert ingest_and_collect((1, "2026-01-02", 1, 1, 10)) == [("2026-01-02", 10)]
        assert ingest_and_collect((2, "2026-01-01", 1, 1, 50)) == [("2026-01-02", 10)]
        assert ingest_and_collect((3, "2026-01-02", 1, 1, 11)) == []
        assert ingest_and_collect((4, "2026-01-03", 1, 1, -1)) == [("2026-01-03", -1)]
    finally:
        stream.stop()


def test_oversold_violation_is_retracted_after_return_or_recount(
    spark, warehouse, inbox
):
    def ingest_and_collect(table, row):
        add_extract_file(inbox, table, [row])
        violations_df = queries.stream_oversold_stock(
            spark, inbox, warehouse.location.path
        )
        return collect_rows(violations_df.select("sold_qty", "stock_qty"))

    assert ingest_and_collect(SALES, (1, "2026-01-01", 1, 1, 6, "1", None)) == []
    assert ingest_and_collect(SNAPSHOTS, (1, "2026-01-01", 1, 1, 5)) == [(6, 5)]
    assert ingest_and_collect(SALES, (2, "2026-01-01", 1, 1, -1, "1", None)) == []
    assert ingest_and_collect(SALES, (3, "2026-01-01", 1, 1, 2, None, None)) == [(7, 5)]
    assert ingest_and_collect(SNAPSHOTS, (2, "2026-01-01", 1, 1, 70)) == []


def test_micro_batch_lookup_pushes_down_date_filter(spark, warehouse):
    table = LiveTable(warehouse.table("log"), order=("sale_dt", "sale_id"))
    null_date_sale = (11, None, 1, 1, 1, "1.00", None)
    table.write(create_df(spark, SALES, [*SAMPLE["store_sales"], null_date_sale]), 0)
    matched_df = table.matching(
        create_df(spark, SALES, [SAMPLE["store_sales"][3], null_date_sale]),
        ["sale_dt", "store_id"],
    )
    assert "Or(EqualTo(sale_dt,2024-02-01),IsNull(sale_dt))" in get_physical_plan(
        matched_df
    )
    assert_same_rows(
        collect_formatted_rows(matched_df), [SAMPLE["store_sales"][3], null_date_sale]
    )


@pytest.mark.parametrize(
    "name", ["streamed_sales", "live_duplicate_sales", "live_oversold_stock"]
)
def test_duplicate_detection_streams_use_no_stateful_operators(
    spark, warehouse, inbox, name
):
    plan = (
        STREAMS[name][0](stream_extracts(spark, inbox), warehouse)
        .changes._jdf.queryExecution()
        .analyzed()
    )
    assert not any(
        operator in plan.toString()
        for operator in ("Aggregate", "Deduplicate", "MapInArrow")
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, warehouse, inbox):
    for sale in SAMPLE["store_sales"][:3]:
        add_extract_file(inbox, SALES, [sale])
    totals_df = jobs.daily_store_sales(
        stream_extracts(spark, inbox, bytes_per_batch=1), warehouse
    ).catch_up()
    assert sorted(collect_formatted_rows(totals_df.select("store_id", "revenue"))) == [
        (1, "90.00"),
        (2, "30.00"),
    ]
    assert warehouse.table("live_daily_store_sales").version().number == 4
    new_session_df = maintenance.sql(
        spark.newSession(),
        warehouse.location.path,
        "SELECT * FROM live_daily_store_sales",
    )
    assert_same_rows(collect_rows(new_session_df), collect_rows(totals_df))


@pytest.mark.parametrize(
    "name", ["streamed_sales", "live_promo_weeks", "live_oversold_stock"]
)
def test_stream_interrupted_during_compaction_loses_no_data(
    spark, warehouse, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        "tillbook.streaming.tables.LiveTable", partial(LiveTable, fold_size=2)
    )
    query = STREAMS[name][1]
    table_rows = generate_edge_case_rows(seed=4)
    data_dir = write_extracts(
        tmp_path / "inbox",
        **{table.name: table_rows[table.name] for table in MASTER_TABLES},
    )

    def ingest_batch(batch_index):
        for table in FACT_TABLES:
            add_extract_file(data_dir, table, table_rows[table.name][batch_index::3])
        return query(spark, data_dir, warehouse.location.path)

    ingest_batch(0)
    with stopping_before_commit(warehouse.table(name)):
        ingest_batch(1)
    assert_same_rows(
        collect_rows(ingest_batch(2)), run_duckdb(sql_for(query), data_dir)[1]
    )
    assert len(warehouse.table(name).version().folders) == 2


def test_live_table_compaction_preserves_rows(spark, warehouse):
    sum_table = LiveTable(warehouse.table("totals"), sum_combiner(["n"]), fold_size=2)
    upsert_table = LiveTable(
        warehouse.table("latest"), upsert_combiner(["k"]), fold_size=2
    )
    changes = [
        (None, 1, True),
        ("a", 2, True),
        (None, None, True),
        ("a", 4, False),
        ("b", 5, True),
    ]
    for batch_id, change in enumerate(changes):
        batch_df = create_df(spark, f"k string, n bigint, {PRESENT} boolean", [change])
        sum_table.write(batch_df.drop(PRESENT), batch_id)
        upsert_table.write(batch_df, batch_id)
        assert len(upsert_table.stored.version().folders) <= 2
    assert dict(collect_rows(sum_table.read())) == {None: 1, "a": 6, "b": 5}
    assert dict(collect_rows(upsert_table.read())) == {None: None, "b": 5}


def test_minor_compaction_keeps_tombstones_and_does_not_rewrite_older_folders(
    spark, warehouse
):
    upsert_table = LiveTable(
        warehouse.table("latest"), upsert_combiner(["k"]), fold_size=2
    )
    append_table = LiveTable(warehouse.table("log"), fold_size=2)
    folders_by_batch = []
    for batch_id, change in enumerate(
        [("a", True), ("b", True), ("c", True), ("b", False), ("a", False), ("d", True)]
    ):
        batch_df = create_df(spark, f"k string, {PRESENT} boolean", [change])
        upsert_table.write(batch_df, batch_id)
        append_table.write(batch_df.drop(PRESENT), batch_id)
        folders_by_batch.append(append_table.stored.version().folders)
    assert [len(folders) for folders in folders_by_batch] == [1, 1, 2, 1, 2, 2]
    assert folders_by_batch[5][0] == folders_by_batch[3][0]
    assert sorted(key for (key,) in collect_rows(append_table.read())) == list("aabbcd")
    assert sorted(key for (key,) in collect_rows(upsert_table.read())) == list("cd")


def test_live_table_skips_replayed_batch_and_rejects_older_batch_id(spark, warehouse):
    table = LiveTable(warehouse.table("numbers"))
    for batch_id in (0, 1, 1):
        table.write(spark.range(1), batch_id)
    assert table.read().count() == 2
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.write(spark.range(1), 0)


@pytest.mark.parametrize("name", ["streamed_sales", "live_daily_store_sales"])
def test_stream_can_start_with_empty_source_directory(spark, warehouse, tmp_path, name):
    query = STREAMS[name][1]
    for table in MASTER_TABLES:
        add_extract_file(tmp_path, table, SAMPLE[table.name])
    (tmp_path / "store_sales.parquet").mkdir()
    assert collect_rows(query(spark, str(tmp_path), warehouse.location.path)) == []
    add_extract_file(tmp_path, SALES, SAMPLE["store_sales"][:1])
    assert query(spark, str(tmp_path), warehouse.location.path).count() == 1
