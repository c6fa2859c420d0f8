"""Row numbers, running sums and ranks for data too large to sort in a single task.

A regular window function sends each window partition to one task. These operators range-partition the
rows evenly instead. Each partition is processed independently, and its offset from the preceding
partitions comes from a summary with one row per partition.
"""

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    element_at,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from tillbook.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33
# Spark's maximum decimal precision exceeds Python's default.
_DECIMAL_DIGITS = 38


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID as `_slice` and the row index as `_position`.

    The result is materialized because range boundaries differ between runs.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id() % _ROWS_PER_PARTITION
    return materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_position": position})
    )


def _partition_prefix_sums(partitioned: DataFrame, *aggregates: Column) -> list[Column]:
    """Return an array of prefix sums across partitions for each aggregate, from 0 to the grand total."""
    totals = partitioned.groupBy("_slice").agg(*aggregates)
    by_partition = {row[0]: row[1:] for row in totals.collect()}
    zeros = (0,) * len(aggregates)
    ordered_totals = [
        by_partition.get(index, zeros)
        for index in range(max(by_partition, default=0) + 1)
    ]
    # Send each array to Spark as a single string, because a list would be transferred element by element.
    with localcontext(prec=_DECIMAL_DIGITS):
        encoded = [
            ",".join(map(str, accumulate(values, initial=0)))
            for values in zip(*ordered_totals)
        ]
    return [
        split(lit(csv), ",").cast(f"array<{dtype}>")
        for csv, (_, dtype) in zip(encoded, totals.dtypes[1:])
    ]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Set `output_col` to consecutive row numbers beginning at `start`. `order_by` must have no ties."""
    partitioned = _range_partition(df, order_by)
    (row_offsets,) = _partition_prefix_sums(partitioned, count("*"))
    row_number = col("_position") + row_offsets[col("_slice")] + start
    return partitioned.withColumn(output_col, row_number).drop("_slice", "_position")


def with_running_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add the 1-based `position` in sort order, and the `running_sum` and `total` of a non-null `value_col`."""
    partitioned = _range_partition(df, order_by)
    row_offsets, prefix_sums = _partition_prefix_sums(
        partitioned, count("*"), F.sum(value_col)
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (col("_position") + row_offsets[col("_slice")] + 1).alias("position"),
        (F.sum(value_col).over(running_window) + prefix_sums[col("_slice")]).alias(
            "running_sum"
        ),
        element_at(prefix_sums, -1).alias("total"),
    )


def dense_rank_descending(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the dense rank of `value_col` within `group_col`, descending with nulls last."""
    other_cols = [
        column for column in df.columns if column not in (group_col, value_col)
    ]
    partitioned = _range_partition(df, [group_col, desc(value_col), *other_cols])
    local_ranks = partitioned.withColumn(
        "_rank",
        dense_rank().over(
            Window.partitionBy("_slice", group_col).orderBy(desc(value_col))
        ),
    )

    spans = local_ranks.groupBy(
        col("_slice").alias("_span_slice"), col(group_col).alias("_span_group")
    ).agg(
        F.max("_rank").alias("ranks"),
        min_by(value_col, "_rank").alias("first_value"),
        max_by(value_col, "_rank").alias("last_value"),
    )
    group_window = Window.partitionBy("_span_group").orderBy("_span_slice")
    has_previous = F.row_number().over(group_window) > 1
    tie_crosses_boundary = has_previous & lag("last_value").over(
        group_window
    ).eqNullSafe(col("first_value"))
    offsets = (
        spans.withColumn("new_ranks", col("ranks") - tie_crosses_boundary.cast("int"))
        .withColumn("_offset", F.sum("new_ranks").over(group_window) - col("ranks"))
        .where(col("_offset") > 0)
        .select("_span_slice", "_span_group", "_offset")
    )

    # Only a partition's first group can continue from an earlier partition, so each has at most one offset.
    join_condition = (col("_slice") == col("_span_slice")) & col(group_col).eqNullSafe(
        col("_span_group")
    )
    rank = col("_rank") + coalesce("_offset", lit(0))
    return local_ranks.join(broadcast(offsets), join_condition, "left").select(
        *df.columns, rank.alias(output_col)
    )
