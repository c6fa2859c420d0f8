"""Upserts of incoming lines into stored tables by natural key.

Unlike an insert, an upsert accepts or rejects each line independently. Invalid lines are quarantined,
and valid lines are deduplicated by key, keeping the highest `line_id`. Upserts are idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillbook.functions.dates import month_start
from tillbook.model import PRODUCTS, SNAPSHOTS, Table
from tillbook.operators.joins import estimated_bytes, lookup, union_by_name
from tillbook.operators.numbering import with_row_number
from tillbook.plans.inserts import next_key, quarantine_lines
from tillbook.quality.screening import validate_incoming_lines, validate_rows
from tillbook.session import run_concurrently
from tillbook.sources.layout import merge_by_date, replace_by_date, replace_clustered
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

STOCK = "stock"

_STOCK_KEY = SNAPSHOTS.unique.columns


def build_stock_table(warehouse: Warehouse, snapshots_df: DataFrame) -> None:
    """Overwrite the `stock` table with the latest valid snapshot, by `snapshot_id`, per date, store and product."""
    valid_df = validate_rows(snapshots_df, SNAPSHOTS, warehouse.tables()).where(
        "reason IS NULL"
    )
    latest_df = valid_df.groupBy(*_STOCK_KEY).agg(
        max_by("stock_qty", "snapshot_id").alias("stock_qty")
    )
    stock_df = latest_df.select(
        "*",
        lit("unchanged").alias("action"),
        lit(0).alias("merge_no"),
        month_start("snapshot_dt"),
    )
    partition_col = "snapshot_dt" if warehouse.day_folders else "month_dt"
    replace_by_date(warehouse.table(STOCK), stock_df, partition_col, _STOCK_KEY)


def upsert_snapshots(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert snapshots into the `stock` table, rewriting only the affected month or day partitions.

    Returns the whole table with each row's `action`: 'inserted', 'updated' or 'unchanged'.
    """
    stock_table = warehouse.table(STOCK)
    merge_no = stock_table.version().number
    updates_df = _get_latest_valid_lines(warehouse, SNAPSHOTS, lines).select(
        *_STOCK_KEY, col("stock_qty").alias("new_qty"), month_start("snapshot_dt")
    )
    old_qty = F.max("stock_qty")
    new_qty = F.max("new_qty")
    merge_exprs = [
        coalesce(new_qty, old_qty).alias("stock_qty"),
        when(old_qty.isNull(), "inserted")
        .when(new_qty != old_qty, "updated")
        .otherwise("unchanged")
        .alias("action"),
        lit(merge_no).alias("merge_no"),
    ]
    merge_by_date(stock_table, updates_df, [*_STOCK_KEY, "month_dt"], merge_exprs)

    # Partitions not rewritten by this merge still hold the `action` from an earlier merge.
    action = when(col("merge_no") == merge_no, col("action")).otherwise("unchanged")
    return stock_table.read().select(*_STOCK_KEY, "stock_qty", action.alias("action"))


def upsert_products(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert into the product table by `sku`. Existing products keep their surrogate keys.

    New SKUs are assigned sequential keys in `line_id` order. Returns the whole table with each row's
    `action`: 'inserted', 'updated' or 'unchanged'.
    """
    products_table = warehouse.table(PRODUCTS.name)
    products_df = products_table.read()
    updates_df, first_key = run_concurrently(
        warehouse.spark,
        [
            partial(_get_latest_valid_lines, warehouse, PRODUCTS, lines),
            partial(next_key, products_table, PRODUCTS),
        ],
    )
    update_cols = [field.name for field in PRODUCTS.attributes if field.name != "sku"]

    has_changed = col("new") != struct(*update_cols)
    updated_df = (
        lookup(
            products_df,
            updates_df.select("sku", struct(*update_cols).alias("new")),
            "sku",
            "left",
        )
        .withColumn("action", when(has_changed, "updated").otherwise("unchanged"))
        .withColumns({name: coalesce(f"new.{name}", name) for name in update_cols})
        .select(*products_df.drop("action").columns, "action")
    )
    unmatched_df = updates_df.join(products_df.select("sku").distinct(), "sku", "anti")
    inserted_df = with_row_number(
        unmatched_df, ["line_id"], "product_id", first_key
    ).select(*PRODUCTS.columns, lit("inserted").alias("action"))
    n_bytes = estimated_bytes(products_df) + estimated_bytes(inserted_df)
    replace_clustered(
        products_table, PRODUCTS, union_by_name([updated_df, inserted_df]), n_bytes
    )
    return products_table.read().select(*PRODUCTS.columns, "action")


def _get_latest_valid_lines(
    warehouse: Warehouse, table: Table, lines: DataFrame
) -> DataFrame:
    """Return the latest valid line per unique key and quarantine invalid lines in `<table>_upserts`."""
    validated_df = validate_incoming_lines(lines, table, warehouse.tables())
    invalid_df = validated_df.where("reason IS NOT NULL").select(
        "line_id", "batch_id", "sent.*", "reason"
    )
    key_cols = table.unique.columns
    latest_exprs = [
        max_by(f.name, "line_id").alias(f.name)
        for f in table.attributes
        if f.name not in key_cols
    ]
    latest_df = (
        validated_df.where("reason IS NULL")
        .groupBy(*key_cols)
        .agg(F.max("line_id").alias("line_id"), *latest_exprs)
    )
    quarantine_invalid = partial(
        quarantine_lines, warehouse.quarantine(f"{table.name}_upserts"), invalid_df
    )
    materialized_df, _ = run_concurrently(
        warehouse.spark, [partial(materialize, latest_df), quarantine_invalid]
    )
    return materialized_df
