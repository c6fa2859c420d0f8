"""Summaries for reconciling stored tables with their source after a job that only moves rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.money import zero_if_null
from tillbook.model import PRODUCTS, Tables
from tillbook.operators.joins import union_by_name
from tillbook.operators.totals import sales_totals
from tillbook.sources.layout import LAYOUTS


def lookup_summary(t: Tables) -> DataFrame:
    """Return row counts and ID ranges for each table in `LAYOUTS`, grouped by its leading column (date or category)."""
    summaries = []
    for table, layout in LAYOUTS.items():
        leading_col = col(layout.day or layout.lookup[0]).alias("lookup_value")
        summary_df = (
            t[table]
            .groupBy(lit(table.name).alias("table_name"), leading_col)
            .agg(
                count("*").alias("n_rows"),
                F.min(table.key).alias("min_id"),
                F.max(table.key).alias("max_id"),
            )
        )
        summaries.append(
            summary_df.withColumn("lookup_value", col("lookup_value").cast("string"))
        )
    return union_by_name(summaries)


def product_activity(t: Tables) -> DataFrame:
    """Return every product with its sales and snapshot row counts, revenue and last sale date."""
    sales_totals_df = sales_totals(t.sales, "product_id", last_sale_dt=F.max("sale_dt"))
    snapshot_counts_df = t.snapshots.groupBy("product_id").agg(
        count("*").alias("snapshot_rows")
    )
    return (
        t.products.join(sales_totals_df, "product_id", "left")
        .join(snapshot_counts_df, "product_id", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("sales_rows", "snapshot_rows")}
        )
        .select(
            *PRODUCTS.columns, "sales_rows", "snapshot_rows", "revenue", "last_sale_dt"
        )
    )
