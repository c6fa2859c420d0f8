"""Deterministic corpus shuffling and sharding using a Feistel permutation of global row numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, transform

from tillbook.llm.permutation import integer_divide, permute
from tillbook.llm.rows import join_annotations, to_keyed_rows, from_keyed_rows
from tillbook.operators.numbering import with_row_number


def shard_position(
    row_number: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Compute the `shard` and `slot` for a zero-based row number, without reading the corpus."""
    position = array(permute(row_number, lit(n_rows), lit(seed)))
    return transform(
        position,
        lambda pos: struct(
            (pos % n_shards).cast("int").alias("shard"),
            integer_divide(pos, n_shards).alias("slot"),
        ),
    )[0]


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Rows are numbered by `doc_id`, permuted and assigned round-robin, so shard row counts differ by at most one.
    The result depends only on the ids and the seed, not the file layout. Only the ids are sorted; the other
    columns are shuffled once, in the join with the shard assignments.

    Every row gets its own slot, including rows with duplicate or null ids (nulls are numbered last).
    Text is not inspected, so it may be null, empty or of any length. Empty input returns an empty result.
    Existing `shard` and `slot` columns are replaced; all other columns pass through.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed_df = to_keyed_rows(docs)
    keys = with_row_number(keyed_df.select("key"), ["key"], "number", start=0)
    assignments = keys.select(
        "key",
        shard_position(col("number"), keys.count(), n_shards, seed).alias("place"),
    )
    return from_keyed_rows(
        join_annotations(keyed_df, assignments), shard="place.shard", slot="place.slot"
    )


def write_shards(df: DataFrame, output_dir: str, rows_per_file: int = 50_000) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by `shard` with files sorted by `slot`.

    Rows are repartitioned into ranges of `rows_per_file` slots, so large shards are written by multiple tasks.
    """
    sorted_df = df.repartition(
        "shard", integer_divide(col("slot"), rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)
