"""Jobs that write a renumbered or deduplicated copy of the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillbook.model import SALE_BUSINESS_KEY, SALES, STORE_PRODUCT_KEY
from tillbook.operators.grouping import with_group_aggregates
from tillbook.operators.numbering import with_row_number
from tillbook.operators.sorting import ascending
from tillbook.sources.scratch import materialize, short_lived_scratch
from tillbook.sources.warehouse import Warehouse

RENUMBERED_SALES = "renumbered_sales"
DEDUPLICATED_SALES = "deduplicated_sales"


def renumber_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write the sales with sequential keys starting at 1, ordered by date, store, product and original key.

    Exact duplicates are dropped. Returns the stored rows, with the original key in `old_sale_id`.
    """
    distinct_df = sales.distinct().withColumnRenamed("sale_id", "old_sale_id")
    numbered_df = with_row_number(
        distinct_df, ascending("sale_dt", *STORE_PRODUCT_KEY, "old_sale_id"), "sale_id"
    )
    stored = warehouse.table(RENUMBERED_SALES)
    stored.replace(numbered_df.select(*SALES.columns, "old_sale_id"))
    return stored.read()


@short_lived_scratch()
def deduplicate_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write and return the row with the lowest `sale_id` per business key, with its duplicate count in `n_removed`.

    Removed rows go to the quarantine table of the same name with `kept_sale_id`. Exact duplicates are
    collapsed there into one row, with their count in `n_rows`.
    """
    # This key gives distinct rows within a business key a total order, with null IDs last.
    sort_key = struct(col("sale_id").isNull().alias("unnumbered"), "sale_id", "qty")
    ranked_df = with_group_aggregates(
        sales,
        SALE_BUSINESS_KEY,
        {"first": F.min(sort_key), "key_rows": F.sum("n_rows")},
        collapse=lambda df: df.groupBy(SALES.columns).agg(count("*").alias("n_rows")),
    ).withColumn("is_kept", sort_key == col("first"))
    annotated_df = materialize(
        ranked_df.selectExpr(
            *SALES.columns,
            "if(is_kept, key_rows - 1, NULL) AS n_removed",
            "if(key_rows > 1, first.sale_id, NULL) AS kept_sale_id",
            "n_rows - int(is_kept) AS n_rows",
        )
    )
    stored = warehouse.table(DEDUPLICATED_SALES)
    stored.replace(
        annotated_df.where("n_removed IS NOT NULL").select(*SALES.columns, "n_removed")
    )
    warehouse.quarantine(DEDUPLICATED_SALES).replace(
        annotated_df.where("n_rows > 0").drop("n_removed")
    )
    return stored.read()
