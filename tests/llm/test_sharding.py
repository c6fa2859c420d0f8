from collections import Counter

import numpy as np
from pyspark.sql.functions import col, explode, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    max_partition_fraction,
    collect_rows,
    settings,
)
from tillbook.llm.permutation import permute
from tillbook.llm.sharding import assign_shards, shard_position, write_shards


def test_permute_is_bijective_for_each_size(spark):
    sizes = [*range(1, 70), 1025, 9802]
    indices_df = (
        spark.range(1)
        .select(explode(lit(sizes)).alias("n"))
        .selectExpr("n", "explode(sequence(0, n - 1)) i")
    )
    permuted = collect_rows(indices_df.select("n", permute(col("i"), col("n"), lit(3))))
    assert sorted(permuted) == [(n, i) for n in sizes for i in range(n)]


def test_shards_are_balanced_contiguous_shuffled_and_computable_from_row_numbers(spark):
    docs_df = spark.range(1000).selectExpr("id * 7 - 50 AS doc_id")
    assignments = sorted(
        collect_rows(assign_shards(docs_df.repartition(5), 24, seed=1))
    )
    positions = [slot * 24 + shard for _, shard, slot in assignments]
    assert sorted(positions) == list(range(1000))
    assert abs(np.corrcoef(positions, range(1000))[0, 1]) < 0.1
    computed_df = (
        spark.range(1000)
        .select(shard_position(col("id"), 1000, 24, seed=1).alias("place"))
        .select("place.*")
    )
    assert collect_rows(computed_df) == [row[1:] for row in assignments]
    assert sorted(collect_rows(assign_shards(docs_df, 24, seed=2))) != assignments


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), 3
    )
    assert_columns_pass_through(sharded_df, replaced=["shard"])
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    stored_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(
            "doc_id", "text", "shard", "slot"
        )
    )
    assert_same_rows([row[:2] for row in stored_rows], EDGE_CASE_ROWS)
    assert sorted(slot * 3 + shard for *_, shard, slot in stored_rows) == list(
        range(len(EDGE_CASE_ROWS))
    )


def test_duplicate_rows_do_not_skew_partitions_or_shards(spark):
    with settings(spark, LARGE_DATA_CONF):
        sharded_df = assign_shards(
            spark.range(4000, numPartitions=8).selectExpr("1 AS doc_id"), 4
        )
        assert max_partition_fraction(sharded_df) < 0.2
        assert Counter(collect_rows(sharded_df.select("shard"))) == {
            (shard,): 1000 for shard in range(4)
        }


def test_empty_input_returns_no_shard_assignments(spark):
    assert collect_rows(assign_shards(documents(spark, []), 24)) == []
