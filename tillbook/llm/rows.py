"""Helpers to assign unique row keys and keep input columns separate from an operator's intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillbook.operators.numbering import with_row_number


def has_unique_ids(df: DataFrame, id_column: str) -> bool:
    """Return whether all ids are unique and non-null."""
    id_counts = df.groupBy(col(id_column).alias("id")).count()
    return id_counts.where("id IS NULL OR count > 1").isEmpty()


def to_keyed_rows(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Nest each row's columns in a `row` struct and add a unique `key` that increases with the id.

    If all ids are unique and non-null, the id is used as the key. Otherwise the key is a row number ordered by id
    (nulls last) and then by content hash, so every row is a separate document and keys are deterministic.
    """
    keyed_df = df.select(
        col(id_column).cast("long").alias("key"), struct("*").alias("row")
    )
    if has_unique_ids(df, id_column):
        return keyed_df
    # The partition id acts as a salt to avoid skew from many identical rows, whose relative order does not matter.
    salted_df = keyed_df.withColumns(
        {
            "content": xxhash64(col("row").cast("string")),
            "partition": spark_partition_id(),
        }
    )
    numbered_df = with_row_number(
        salted_df, [asc_nulls_last("key"), "content", "partition"], "key", start=0
    )
    return numbered_df.select("key", "row")


def join_annotations(
    keyed_df: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `keyed_df` on `key` to a narrow annotations table with at most a few rows per key.

    The annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the text.
    """
    return keyed_df.join(annotations.hint("shuffle_hash"), "key", how)


def from_keyed_rows(keyed_df: DataFrame, **outputs: Column | str) -> DataFrame:
    """Unpack the `row` struct created by `to_keyed_rows` and add `outputs`, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in keyed_df.schema["row"].dataType.names
    }
    for name, value in outputs.items():
        columns[name] = (col(value) if isinstance(value, str) else value).alias(name)
    return keyed_df.select(*columns.values())
