"""Full and incremental refresh of the monthly rollup `mv_monthly_sales`. Only these two jobs write to it."""

from pyspark.sql import DataFrame

from tillbook.model import PRODUCTS, SALES, STORE_PRODUCT_KEY, STORES, Tables
from tillbook.operators.totals import sums
from tillbook.reports.sales import MEASURES, shelf_month_totals
from tillbook.sources.layout import merge_by_date, replace_by_date
from tillbook.sources.scratch import materialize
from tillbook.sources.stored_table import Progress, Version
from tillbook.sources.warehouse import Warehouse

ROLLUP = "mv_monthly_sales"
ROLLUP_INPUTS = (SALES, STORES, PRODUCTS)


def refresh_rollup(warehouse: Warehouse) -> DataFrame:
    """Recompute the rollup from the stored tables, replace it atomically, and return its rows."""
    versions = _get_input_versions(warehouse)
    totals_df = shelf_month_totals(_read_inputs(warehouse, versions))
    replace_by_date(
        warehouse.table(ROLLUP),
        totals_df,
        "month_dt",
        STORE_PRODUCT_KEY,
        _versions_to_progress(versions),
    )
    return read_rollup(warehouse)


def merge_appended_sales(warehouse: Warehouse) -> DataFrame:
    """Merge the sales appended since the last refresh into the rollup, and return its rows.

    Only the affected months are read and rewritten. The rollup records which input versions it has
    processed, so no sale is counted twice. Any change other than appended sales triggers a
    full refresh instead, so the result always equals a full rebuild.
    """
    rollup = warehouse.table(ROLLUP)
    sales = warehouse.table(SALES.name)
    versions = _get_input_versions(warehouse)
    saved_progress = rollup.version().progress
    current_progress = _versions_to_progress(versions)
    if saved_progress == current_progress:
        return read_rollup(warehouse)
    if any(
        saved_progress.get(table.name) != current_progress[table.name]
        for table in (STORES, PRODUCTS)
    ):
        return refresh_rollup(warehouse)
    new_sales_df = sales.appended_between(
        sales.version(saved_progress[SALES.name]), versions[SALES.name]
    )
    if new_sales_df is None:
        return refresh_rollup(warehouse)

    new_totals_df = materialize(
        shelf_month_totals(
            _read_inputs(warehouse, versions).replacing(SALES, new_sales_df)
        )
    )
    dimension_columns = [
        column
        for column in new_totals_df.columns
        if column not in (*STORE_PRODUCT_KEY, *MEASURES)
    ]
    merge_by_date(
        rollup,
        new_totals_df,
        [*STORE_PRODUCT_KEY, *dimension_columns],
        sums(*MEASURES),
        current_progress,
    )
    return read_rollup(warehouse)


def read_rollup(warehouse: Warehouse) -> DataFrame:
    """Register the stored rollup as a SQL view and return its rows."""
    warehouse.table(ROLLUP).publish()
    return warehouse.spark.table(ROLLUP)


def _get_input_versions(warehouse: Warehouse) -> dict[str, Version]:
    return {
        table.name: warehouse.table(table.name).version() for table in ROLLUP_INPUTS
    }


def _read_inputs(warehouse: Warehouse, versions: dict[str, Version]) -> Tables:
    return Tables(
        lambda table: warehouse.table(table.name)
        .read(versions[table.name])
        .select(table.columns)
    )


def _versions_to_progress(versions: dict[str, Version]) -> Progress:
    return {name: version.number for name, version in versions.items()}
