"""Sorting helpers for reports. Nulls sort last in both directions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, spark_partition_id


def ascending(*columns: str) -> list[Column]:
    return [asc_nulls_last(column) for column in columns]


def sort_listing(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort a result that grows with the input and may contain many ties.

    Spark sends all rows with the same sort key to one task. Breaking ties by the remaining columns, then
    by source partition ID for exact duplicates, lets it place range boundaries anywhere and avoid skew.
    """
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*order_by, *df.columns, "_origin").drop("_origin")
