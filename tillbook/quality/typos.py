"""Detection of data entry errors that pass constraint checks but distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillbook.functions.text import normalize_text
from tillbook.model import MASTER_TABLES, SALES, TEXT, Table, Tables
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.usual_prices import (
    TYPO_FACTOR,
    is_mistyped,
    compute_median_prices,
    with_median_price,
)
from tillbook.sources.scratch import materialize


def mistyped_prices(t: Tables, factor: int = TYPO_FACTOR) -> DataFrame:
    """Return sales with a positive price above `usual_price * factor` or below `usual_price / factor`.

    `usual_price` is the lower median of the product's positive sale prices.
    """
    with_median_df = with_median_price(
        t.sales.where("sale_price > 0"), compute_median_prices(t.sales)
    )
    return with_median_df.where(is_mistyped(factor=factor)).select(
        *SALES.columns, "usual_price"
    )


def spelling_variants(t: Tables) -> DataFrame:
    """Find master data strings that differ from a more frequent one only in case, surrounding spaces or Unicode form.

    Reports compare strings exactly, so each variant splits a city, category or promotion into separate groups.
    `usual_spelling` is the most frequent spelling, with ties broken by lowest ID.
    """

    def unpivot_text_columns(table: Table) -> DataFrame:
        text_cols = [field.name for field in table.fields if field.type == TEXT]
        unpivoted_df = t[table].unpivot(
            col(table.key).alias("id"), text_cols, "column_name", "spelling"
        )
        return unpivoted_df.withColumn("table_name", lit(table.name))

    key_cols = ["table_name", "column_name", "plain"]
    spellings_df = materialize(
        union_by_name(map(unpivot_text_columns, MASTER_TABLES))
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("n_rows"), F.min("id").alias("first_id"))
        .withColumn("plain", normalize_text("spelling"))
    )
    canonical_df = (
        spellings_df.groupBy(key_cols)
        .agg(
            expr("min_by(spelling, struct(-n_rows, first_id)) AS usual_spelling"),
            count("*").alias("n_spellings"),
        )
        .where("n_spellings > 1")
    )
    variants_df = lookup(spellings_df, canonical_df, key_cols).where(
        "spelling != usual_spelling"
    )
    return variants_df.select(
        "table_name", "column_name", "spelling", "usual_spelling", "n_rows", "first_id"
    )
