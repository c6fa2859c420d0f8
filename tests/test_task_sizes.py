"""Check that task sizes stay bounded as the fact tables grow and that facts are not shuffled unnecessarily."""

import re
from collections.abc import Iterable
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.sample import SAMPLE
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    day,
    get_physical_plan,
    collect_rows,
    run_duckdb,
    settings,
    write_extracts,
)
from tillbook import Warehouse, read_extracts
from tillbook.model import FACT_TABLES
from tillbook.models import queries as models
from tillbook.operators.grouping import transform_by_key
from tillbook.operators.shelves import with_daily_aggregates
from tillbook.plans import queries as jobs
from tillbook.quality import queries as checks
from tillbook.quality import validations
from tillbook.reports import queries as reports
from tillbook.reports.history import store_history
from tillbook.reports.sales import store_day_totals
from tillbook.sql_text import sql_for
from tillbook.streaming import queries as streams

TASK_ROWS = 4000
SPLIT_BYTES = 32 * 2**10
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    for module in ("tillbook.session", "tillbook.operators.skew"):
        monkeypatch.setattr(f"{module}.ROWS_PER_TASK", TASK_ROWS)


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet
    plan_lock = Lock()

    def record_and_write(writer, path, **options):
        with plan_lock:
            plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def generate_skewed_rows(heap_rows: int) -> dict[str, list]:
    """Generate retail data with `heap_rows` extra sales and snapshots on one hot key, half of them exact duplicates."""
    daily_keys = [
        (day(n), store, product)
        for n in range(70)
        for store in (1, 2)
        for product in range(1, 101)
    ]
    sales = [
        (*key, 1 + n % 4, 10 + n % 3, 1 if key[2] % 2 else None)
        for n, key in enumerate(daily_keys * 2)
    ]
    snapshots = [(*key, n % 9) for n, key in enumerate(daily_keys + daily_keys[:50])]

    def add_ids_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            (n, *row)
            for n, row in enumerate(
                rows + rows[:20] + rows[4000:4001] * (heap_rows // 2)
            )
        ]
        return rows + rows[10:30] + rows[4000:4001] * (heap_rows // 2)

    return {
        "stores": SAMPLE["stores"],
        "products": [
            (n, f"SKU-{n}", f"Shirt {n}", "Shirts", "Plain", 4) for n in range(1, 101)
        ],
        "promotions": [(1, "Sale", day(15), day(30), 20)],
        "store_sales": add_ids_and_duplicates(sales),
        "inventory_snapshots": add_ids_and_duplicates(snapshots),
    }


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("even"), **generate_skewed_rows(heap_rows=0)
    )


@pytest.fixture(scope="module")
def heaped_dir(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("heaped"), **generate_skewed_rows(heap_rows=30_000)
    )


def count_shuffles(plans: Iterable[str], *columns: str) -> int:
    """Count the shuffles in `plans` whose input includes all of `columns`."""
    exchange_inputs = [
        column_list
        for plan in plans
        for column_list in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", column_list))
        for column_list in exchange_inputs
    )


@pytest.mark.parametrize("n_rows", [40_000, 160_000])
def test_task_size_is_bounded_and_hot_key_is_aggregated_map_side(spark, n_rows):
    df = spark.range(n_rows, numPartitions=n_rows // TASK_ROWS).selectExpr(
        "if(id % 2 = 0, NULL, id) AS k"
    )
    partition_ids_df = transform_by_key(
        df, ["k"], lambda subset_df: subset_df
    ).selectExpr("spark_partition_id() AS task")
    assert (
        max(n for _, n in collect_rows(partition_ids_df.groupBy("task").count()))
        <= TASK_ROWS
    )
    counts_df = transform_by_key(
        df, ["k"], lambda subset_df: subset_df.groupBy("k").count()
    )
    assert (
        collect_rows(counts_df.where("count > 1")) == [(None, n_rows // 2)]
        and counts_df.count() == n_rows // 2 + 1
    )


def test_promo_effect_shuffles_sales_once(spark, even_dir, written):
    assert models.promo_incremental_effect(spark, even_dir).first().units_sold > 0
    assert count_shuffles(written.values(), "store_id", "qty") == 1


def test_promo_effect_is_unchanged_by_hot_key_isolation(spark, heaped_dir, monkeypatch):
    rows_with_isolation = collect_rows(
        models.promo_incremental_effect(spark, heaped_dir)
    )
    monkeypatch.undo()
    assert_same_rows(
        rows_with_isolation,
        collect_rows(models.promo_incremental_effect(spark, heaped_dir)),
    )


def assert_equals_sql(query, spark, data_dir: str, *args) -> None:
    assert_same_rows(
        collect_rows(query(spark, data_dir, *args)),
        run_duckdb(sql_for(query), data_dir)[1],
    )


def assert_small_write_tasks(warehouse: Warehouse) -> None:
    for table in FACT_TABLES:
        files = warehouse.table(table.name).read().inputFiles()
        assert (
            max(
                pq.read_metadata(file.removeprefix("file://")).num_rows
                for file in files
            )
            < 1.5 * TASK_ROWS
        )


def count_plans_scanning_both_facts(plans: Iterable[str]) -> int:
    return sum(
        set(re.findall(r"ReadSchema: .*\b(\w+):date", plan))
        >= {"sale_dt", "snapshot_dt"}
        for plan in plans
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "heaped_dir"])
def test_shared_aggregates_do_not_change_validation_results(spark, request, folder):
    t = read_extracts(spark, request.getfixturevalue(folder))
    preaggregated = with_daily_aggregates(t)
    for check in (
        validations.duplicate_sales,
        validations.duplicate_snapshots,
        validations.oversold_stock,
    ):
        expected_df = check(t)
        assert check(preaggregated).dtypes == expected_df.dtypes
        assert_same_rows(collect_rows(check(preaggregated)), collect_rows(expected_df))


def test_lite_build_sorts_and_aggregates_in_small_tasks(spark, warehouse, heaped_dir):
    assert_equals_sql(
        jobs.lite_build_and_report, spark, heaped_dir, warehouse.location.path
    )
    assert_small_write_tasks(warehouse)


def test_nightly_run_unions_fact_tables_once(spark, warehouse, even_dir, written):
    assert_equals_sql(
        jobs.nightly_load_and_report, spark, even_dir, warehouse.location.path
    )
    assert count_plans_scanning_both_facts(written.values()) == 1


def test_daily_view_avoids_product_level_sort_and_hash_aggregate(spark, even_dir):
    session = spark.newSession()
    jobs.register_views(session, even_dir)
    with settings(session, LARGE_DATA_CONF):
        plan = get_physical_plan(session.table("vw_daily_store_sales"))
    assert not re.search(r"\) (HashAggregate|Sort)\nInput .*product_id", plan)
    expected = collect_rows(reports.daily_store_sales(spark, even_dir))
    assert_same_rows(collect_rows(session.table("vw_daily_store_sales")), expected)


def test_duplicate_sales_stream_shuffles_micro_batch_once(
    spark, even_dir, heaped_dir, written
):
    assert_equals_sql(streams.stream_duplicate_sales, spark, even_dir)
    assert count_shuffles(written.values(), "sale_price") == 1
    assert_equals_sql(streams.stream_duplicate_sales, spark, heaped_dir)


def test_oversold_stream_shuffles_micro_batch_once(
    spark, even_dir, heaped_dir, written
):
    assert_equals_sql(streams.stream_oversold_stock, spark, even_dir)
    assert count_shuffles(written.values(), "sale_id") == 1
    assert_equals_sql(streams.stream_oversold_stock, spark, heaped_dir)


def count_grouping_partitions(df: DataFrame, column: str) -> int:
    """Return the partition count of the explicit repartition on `column` before grouping, or 0 if there is none."""
    match = re.search(
        rf"hashpartitioning\({column}#.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(df),
    )
    return int(match[1]) if match else 0


def test_turnover_groups_snapshots_in_small_tasks(spark, even_dir, heaped_dir):
    assert (
        count_grouping_partitions(
            reports.inventory_turnover(spark, even_dir), "store_id"
        )
        >= 3
    )
    assert_equals_sql(reports.inventory_turnover, spark, heaped_dir)


def test_ingest_stream_sorts_only_after_explicit_repartition(
    spark, even_dir, heaped_dir, written
):
    assert_equals_sql(streams.stream_sales_ingest, spark, even_dir)
    sort_plans = [plan for plan in written.values() if ") Sort\n" in plan]
    assert len(sort_plans) == 1 and "REPARTITION_BY_NUM" in sort_plans[0]
    assert_equals_sql(streams.stream_sales_ingest, spark, heaped_dir)


def test_highly_compressed_facts_are_written_in_small_tasks(spark, warehouse, even_dir):
    assert_equals_sql(jobs.write_clustered, spark, even_dir, warehouse.location.path)
    assert_small_write_tasks(warehouse)


def test_primary_keys_are_counted_in_small_tasks(spark, even_dir, heaped_dir):
    assert (
        count_grouping_partitions(checks.check_primary_keys(spark, even_dir), "sale_id")
        >= 6
    )
    assert_equals_sql(checks.check_primary_keys, spark, heaped_dir)


def test_deduplicated_and_quarantined_sales_share_one_shuffle(spark, even_dir, written):
    assert_equals_sql(jobs.deduplicate_sales, spark, even_dir)
    assert count_shuffles(written.values(), "sale_price") == 1


def test_hot_key_duplicates_are_quarantined_with_kept_sale_id(
    spark, warehouse, heaped_dir
):
    assert_equals_sql(
        jobs.deduplicate_sales, spark, heaped_dir, warehouse.location.path
    )
    duplicates_df = (
        warehouse.quarantine("deduplicated_sales").read().where("kept_sale_id = 4000")
    )
    assert collect_rows(duplicates_df.selectExpr("count(*)", "sum(n_rows)")) == [
        (15_001, 30_000)
    ]


def test_history_lookup_writes_tables_in_small_tasks(spark, warehouse, even_dir):
    assert_equals_sql(
        jobs.store_history_lookup, spark, even_dir, warehouse.location.path
    )
    assert_small_write_tasks(warehouse)


def test_unique_values_are_counted_in_small_tasks(spark, even_dir, heaped_dir):
    assert (
        count_grouping_partitions(checks.check_unique(spark, even_dir), "store_id") >= 3
    )
    assert_equals_sql(checks.check_unique, spark, heaped_dir)


def test_duplicate_snapshots_are_detected_in_small_tasks(spark, even_dir, heaped_dir):
    assert (
        count_grouping_partitions(
            checks.duplicate_snapshots(spark, even_dir), "store_id"
        )
        >= 3
    )
    assert_equals_sql(checks.duplicate_snapshots, spark, heaped_dir)


@pytest.fixture
def splits(spark, monkeypatch) -> set[str | None]:
    """Capture the input split size of every write that scans a fact table. None means Spark's default."""
    split_sizes = set()
    original_write = DataFrameWriter.parquet
    plan_lock = Lock()

    def record_and_write(writer, path, **options):
        with plan_lock:
            if re.search(
                r"ReadSchema: .*(sale|snapshot)_(id|dt):", get_physical_plan(writer._df)
            ):
                split_sizes.add(spark.conf.get(SPLIT_SIZE, None))
        original_write(writer, path, **options)

    monkeypatch.setattr("tillbook.session.SPLIT_BYTES", SPLIT_BYTES)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return split_sizes


def test_lite_build_reads_small_splits_and_restores_session_config(
    spark, warehouse, even_dir, splits
):
    assert_equals_sql(
        jobs.lite_build_and_report, spark, even_dir, warehouse.location.path
    )
    assert splits == {str(SPLIT_BYTES)} and spark.conf.get(SPLIT_SIZE, None) is None


def test_nightly_run_computes_sales_cost_without_extra_shuffle(
    spark, warehouse, even_dir, written
):
    with settings(spark, LARGE_DATA_CONF):
        assert_equals_sql(
            jobs.nightly_load_and_report, spark, even_dir, warehouse.location.path
        )
    (totals_plan,) = [
        plan for path, plan in written.items() if "/nightly_totals/" in path
    ]
    assert count_shuffles([totals_plan], "product_id") == 0
    footers = [
        pq.read_metadata(file.removeprefix("file://"))
        for file in warehouse.tables().sales.inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize("folder", ["awkward_dir", "heaped_dir"])
def test_aggregates_with_costs_give_same_results_as_raw_sales(spark, request, folder):
    t = read_extracts(spark, request.getfixturevalue(folder))
    preaggregated = with_daily_aggregates(t, costed=True)
    for query in (
        store_day_totals,
        validations.duplicate_sales,
        validations.oversold_stock,
    ):
        expected_df = query(t)
        assert query(preaggregated).dtypes == expected_df.dtypes
        assert_same_rows(collect_rows(query(preaggregated)), collect_rows(expected_df))


def test_turnover_avoids_map_side_aggregation_of_facts(spark, even_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(reports.inventory_turnover(spark, even_dir))
    assert not re.search(
        r"hashpartitioning\(month_dt#\d+, store_id#\w+, product_id#", plan
    )
    assert (
        max(map(int, re.findall(r"product_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan)))
        >= 8
    )


def test_turnover_reads_small_splits(spark, even_dir, splits):
    assert_equals_sql(reports.inventory_turnover, spark, even_dir)
    assert splits == {str(SPLIT_BYTES)} and spark.conf.get(SPLIT_SIZE, None) is None


def test_clustered_write_reads_small_splits_unless_split_size_is_configured(
    spark, warehouse, even_dir, splits
):
    assert_equals_sql(jobs.write_clustered, spark, even_dir, warehouse.location.path)
    assert splits == {str(SPLIT_BYTES)}
    splits.clear()
    with settings(spark, {SPLIT_SIZE: "64m"}):
        jobs.write_clustered(spark, even_dir, warehouse.location.path)
        assert splits == {"64m"} and spark.conf.get(SPLIT_SIZE) == "64m"


def test_store_history_for_all_products_is_aggregated_in_small_tasks(
    spark, even_dir, heaped_dir
):
    t = read_extracts(spark, even_dir)
    assert count_grouping_partitions(store_history(t, 1), "product_id") >= 4
    assert (
        count_grouping_partitions(store_history(t, 1, product_id=1), "product_id") == 0
    )
    assert_equals_sql(jobs.store_history_lookup, spark, heaped_dir)


@pytest.mark.parametrize("check", [checks.check_unique, checks.check_primary_keys])
def test_key_checks_read_small_splits(spark, even_dir, splits, check):
    assert_equals_sql(check, spark, even_dir)
    assert splits == {str(SPLIT_BYTES)}


@pytest.mark.parametrize("check", [checks.duplicate_snapshots, checks.duplicate_sales])
def test_duplicate_checks_read_small_splits(spark, heaped_dir, splits, check):
    assert_equals_sql(check, spark, heaped_dir)
    assert splits == {str(SPLIT_BYTES)}
