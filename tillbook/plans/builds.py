"""End-to-end builds and nightly runs, from unvalidated input to saved reports.

Each step writes its output atomically and reads only the source and the outputs of earlier steps, so an
interrupted build can safely be rerun.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillbook.functions.money import zero_if_null
from tillbook.model import (
    FULL,
    STAGING_TABLES,
    LITE,
    PRODUCTS,
    SALES,
    STORE_PRODUCT_KEY,
    SNAPSHOTS,
    Table,
    Tables,
)
from tillbook.operators.joins import union_by_name
from tillbook.operators.shelves import sharing_shelf_days, with_daily_aggregates
from tillbook.operators.totals import preaggregate_sales
from tillbook.plans import catalog
from tillbook.plans.inserts import InsertOutcome, append_batches, exclude_batch_rows
from tillbook.plans.load import reload_tables
from tillbook.plans.rollup import refresh_rollup
from tillbook.quality import audits, validations
from tillbook.reports import promotions, rankings, sales, slow_stock, stock, trends
from tillbook.session import use_zstd_compression, run_concurrently, use_small_splits
from tillbook.sources.scratch import short_lived_scratch
from tillbook.sources.warehouse import Warehouse

Reports = dict[str, Callable[[Tables], DataFrame]]


def _index_by_name(*reports: Callable[[Tables], DataFrame]) -> Reports:
    return {report.__name__: report for report in reports}


# Reports that only need sales aggregated by store and product.
_PRODUCT_REPORTS = _index_by_name(
    sales.category_revenue_share,
    sales.product_margin,
    rankings.top_products_by_city,
    rankings.product_rank_in_category,
)
# Reports that only need sales aggregated by day, store and promotion.
_CITY_AND_PROMO_REPORTS = _index_by_name(
    sales.city_avg_receipt,
    trends.running_revenue,
    trends.revenue_delta,
    promotions.promo_summary,
    promotions.city_promo_revenue,
)
# Reports that only need daily aggregates by store and product.
_SHELF_DAY_REPORTS = _index_by_name(
    stock.low_stock_high_sales,
    validations.duplicate_sales,
    validations.duplicate_snapshots,
    validations.oversold_stock,
)
_VALIDATIONS = _index_by_name(*validations.VALIDATIONS)


def _line_level_reports(date_from: date, date_to: date) -> Reports:
    """Return the two reports that need the date, store and product of each sales line."""
    return {
        "store_category_profit": partial(
            sales.store_category_profit, date_from=date_from, date_to=date_to
        ),
        "low_stock_high_sales": stock.low_stock_high_sales,
    }


def get_lite_reports(date_from: date, date_to: date) -> Reports:
    """Return the three reports and two validations of the lite build."""
    other_reports = _index_by_name(
        promotions.promo_summary, validations.duplicate_sales, validations.orphan_sales
    )
    return _line_level_reports(date_from, date_to) | other_reports


def get_full_reports(date_from: date, date_to: date) -> Reports:
    """Return the eleven reports and six validations of the full build."""
    return (
        _line_level_reports(date_from, date_to)
        | _PRODUCT_REPORTS
        | _CITY_AND_PROMO_REPORTS
        | _VALIDATIONS
    )


def save_results(t: Tables, warehouse: Warehouse, reports: Reports) -> None:
    """Run reports concurrently and save each under its name, overwriting any previous result."""

    @short_lived_scratch()
    def save_report(name: str) -> None:
        warehouse.result(name).replace(reports[name](t))

    with use_small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(save_report, name) for name in reports]
        )


def _count_saved_rows(warehouse: Warehouse, reports: Reports) -> DataFrame:
    return union_by_name(
        warehouse.result(name)
        .read()
        .select(lit(name).alias("report"), count("*").alias("n_rows"))
        for name in reports
    )


def run_validations(t: Tables, warehouse: Warehouse) -> DataFrame:
    """Save the findings of all six validations, and return `n_findings` per `check_name`."""
    save_results(t, warehouse, _VALIDATIONS)
    return _count_saved_rows(warehouse, _VALIDATIONS).toDF("check_name", "n_findings")


def get_stock_reports(day: date) -> Reports:
    """Return the seven reports comparing daily sales with stock snapshots. `day` is the as-of date for stock aging."""
    return {
        "stock_aging": partial(slow_stock.stock_aging, day=day),
        **_index_by_name(
            stock.low_stock_high_sales, stock.stock_movements, stock.lost_sales_estimate
        ),
        **_index_by_name(
            validations.oversold_stock,
            audits.oversold_last_known_stock,
            audits.snapshot_coverage,
        ),
    }


def run_stock_reports(t: Tables, warehouse: Warehouse, day: date) -> DataFrame:
    """Save the stock reports using one scan of sales and snapshots, and return `n_rows` per `report`."""
    reports = get_stock_reports(day)
    with sharing_shelf_days(t) as cached_tables:
        save_results(cached_tables, warehouse, reports)
    return _count_saved_rows(warehouse, reports)


def run_lite_build(
    source: Tables, warehouse: Warehouse, date_from: date, date_to: date
) -> None:
    """Load the tables with the lite profile and save its reports. The date range applies to the profit report."""
    reload_tables(source, warehouse, LITE)
    save_results(warehouse.tables(), warehouse, get_lite_reports(date_from, date_to))


def run_full_build(
    source: Tables, warehouse: Warehouse, date_from: date, date_to: date
) -> DataFrame:
    """Load the tables with all constraints enforced, publish them, save the full reports and return the rollup.

    The rollup is written early so SQL users can query it while the reports run, then refreshed at the end.
    """
    reload_tables(source, warehouse, FULL)

    def publish() -> None:
        catalog.publish_warehouse(warehouse)
        refresh_rollup(warehouse)

    with use_small_splits(warehouse.spark), use_zstd_compression(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            [publish, *_build_full_report_steps(warehouse, date_from, date_to)],
        )
        return refresh_rollup(warehouse)


def nightly_run(
    staged: Tables, warehouse: Warehouse, date_from: date, date_to: date
) -> DataFrame:
    """Insert the `staged` batches into a loaded warehouse, save the full reports and refresh the rollup.

    Returns the saved `nightly_totals`: totals per store and day, with `new_rows` counting sales from these batches.
    Sales and snapshots cannot reference a product delivered in the same run, since it has no key yet. Reruns
    enforce the same rule, which keeps the job idempotent.
    """
    existing_products = exclude_batch_rows(
        warehouse.table(PRODUCTS.name), staged[STAGING_TABLES[PRODUCTS]]
    )
    parent_tables = warehouse.tables().replacing(PRODUCTS, existing_products)

    def insert(table: Table) -> InsertOutcome:
        return append_batches(
            warehouse, table, staged[STAGING_TABLES[table]], FULL, parent_tables
        )

    def nightly_totals(t: Tables) -> DataFrame:
        join_keys = ["sale_dt", "store_id"]
        daily = sales.store_day_totals(t).join(
            sales_outcome.appended.groupBy(join_keys).count(), join_keys, "left"
        )
        return daily.select(
            *join_keys, zero_if_null("count").alias("new_rows"), *sales.MEASURES
        )

    with use_small_splits(warehouse.spark), use_zstd_compression(warehouse.spark):
        sales_outcome, *_ = run_concurrently(
            warehouse.spark,
            [partial(insert, table) for table in (SALES, SNAPSHOTS, PRODUCTS)],
        )
        steps = _build_full_report_steps(
            warehouse, date_from, date_to, costed=_index_by_name(nightly_totals)
        )
        run_concurrently(warehouse.spark, [partial(refresh_rollup, warehouse), *steps])
    return warehouse.result("nightly_totals").read()


def _build_full_report_steps(
    warehouse: Warehouse, date_from: date, date_to: date, costed: Reports | None = None
) -> list[Callable[[], None]]:
    """Build independent steps that save the full reports. Thirteen reports share three scans of the fact tables.

    `costed` holds additional reports that use `costed_sales`, which is computed in one of these scans.
    """
    tables = warehouse.tables()

    @short_lived_scratch()
    def save_from_totals(reports: Reports, *keys: str) -> None:
        save_results(preaggregate_sales(tables, *keys), warehouse, reports)

    @short_lived_scratch()
    def save_from_shelf_days() -> None:
        save_results(
            with_daily_aggregates(tables, bool(costed)),
            warehouse,
            _SHELF_DAY_REPORTS | (costed or {}),
        )

    preaggregated = _PRODUCT_REPORTS | _CITY_AND_PROMO_REPORTS | _SHELF_DAY_REPORTS
    remaining = {
        name: report
        for name, report in get_full_reports(date_from, date_to).items()
        if name not in preaggregated
    }
    return [
        save_from_shelf_days,
        partial(save_from_totals, _PRODUCT_REPORTS, *STORE_PRODUCT_KEY),
        partial(
            save_from_totals, _CITY_AND_PROMO_REPORTS, "sale_dt", "store_id", "promo_id"
        ),
        partial(save_results, tables, warehouse, remaining),
    ]
