"""Exact top-k inner-product search using a Voronoi kNN join.

Implements Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Query and data
vectors are partitioned by nearest pivot. Per-cell statistics bound the distance from each query to its neighbours,
so data vectors are replicated only to the query groups that may need them. Each tile is searched independently.

The bounds require a distance metric, so vectors are first mapped onto a unit sphere where a smaller distance means
a higher inner product (Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search", 2015).
Scores are computed from the original vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from tillbook.llm.arrays import split_batches
from tillbook.llm.rows import has_unique_ids
from tillbook.sources.scratch import materialize, short_lived_scratch

# Allows for floating-point error in unit-sphere distances, so pruning never drops a true neighbour or a tie.
_ROUNDING_TOLERANCE = 1e-5
_QUERY_BATCH_SIZE = 128
_VECTOR_BATCH_SIZE = 2048


class VoronoiCells(NamedTuple):
    """Cell `pivots` on the unit sphere, and the maximum data vector norm (`longest`) used to scale the data."""

    pivots: np.ndarray
    longest: float

    def lift(self, embeddings: pa.Array, as_queries: bool) -> np.ndarray:
        vectors = _to_padded_matrix(embeddings, self.pivots.shape[1])
        if as_queries:
            return vectors / np.maximum(
                np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
            )
        vectors /= self.longest or 1
        vectors[:, -1] = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))
        return vectors

    def distances(self, lifted_vectors: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each lifted vector to each pivot."""
        squared_norm_sums = np.square(lifted_vectors).sum(axis=1)[:, None] + np.square(
            self.pivots
        ).sum(axis=1)
        return np.sqrt(
            np.maximum(squared_norm_sums - 2 * lifted_vectors @ self.pivots.T, 0)
        )


class Tiles(NamedTuple):
    """Query and data vectors keyed by tile: cell group (`group`), query block (`part`) and data block (`slice`)."""

    queries: DataFrame
    data: DataFrame


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 1024,
    query_block: int = 4096,
    data_block: int = 16384,
) -> DataFrame:
    """Return each query's top `k` data vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches the row with its own id. Ties are broken by
    lowest id, and a query with fewer than `k` candidates returns fewer rows. Scores are doubles, so they are exact
    for integers up to 2^53. The last three parameters tune partitioning and do not affect results: at most
    `max_pivots` vectors are sampled as pivots, and a task holds about `query_block` queries and `data_block` data
    vectors at a time.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the greatest vector. If either input is empty,
    the result is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tiles = build_voronoi_tiles(
        _clean_vectors(queries),
        _clean_vectors(data),
        k,
        max_pivots,
        query_block,
        data_block,
    )

    def search_tile(queries: pa.Table, data: pa.Table) -> pa.Table:
        return _top_k_in_tile(queries, data.sort_by("vec_id"), k)

    tile_keys = ("group", "part", "slice")
    cogrouped = tiles.queries.groupBy(*tile_keys).cogroup(
        tiles.data.groupBy(*tile_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def build_voronoi_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int,
    query_block: int,
    data_block: int,
) -> Tiles:
    """Partition the inputs into tiles so that each query is paired exactly once with every top-k candidate."""
    spark = data.sparkSession
    cells = _choose_cells(queries, data, max_pivots)
    pivot_distances = cells.distances(cells.pivots)
    broadcast_cells = spark.sparkContext.broadcast(tuple(cells))

    def assign_cells(df: DataFrame, as_queries: bool) -> DataFrame:
        def find_nearest_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = VoronoiCells(*broadcast_cells.value)
            for batch in split_batches(batches, max_rows=_VECTOR_BATCH_SIZE):
                distances = cells.distances(cells.lift(batch["embedding"], as_queries))
                with_cell = batch.append_column(
                    "cell", pa.array(distances.argmin(axis=1))
                )
                yield with_cell.append_column(
                    "distance", pa.array(distances.min(axis=1))
                )

        return df.mapInArrow(
            find_nearest_pivots,
            "vec_id long, embedding array<double>, cell long, distance double",
        )

    queries = materialize(assign_cells(queries, as_queries=True))
    query_counts, query_radii = _compute_cell_stats(queries, len(pivot_distances))
    with short_lived_scratch():
        cell_assignments = materialize(
            assign_cells(data, as_queries=False).select("cell", "distance")
        )
        data_counts, data_radii = _compute_cell_stats(
            cell_assignments, len(pivot_distances)
        )
        # Use k + 1 because one of the neighbours may be the query itself.
        kth_distance = _kth_distance_bounds(cell_assignments, pivot_distances, k + 1)

    # A query is within the cell radius of its pivot, and its neighbours are within `kth_distance` plus that radius
    # of the query. By the triangle inequality, data vectors farther from the pivot than the sum can be pruned.
    search_radii = np.where(
        query_counts > 0, kth_distance + 2 * query_radii + _ROUNDING_TOLERANCE, -1
    )
    groups = _group_neighbouring_cells(pivot_distances, query_counts, query_block)
    is_candidate = pivot_distances - data_radii <= search_radii[:, None]
    min_slices = spark.sparkContext.defaultParallelism / max(len(groups), 1)
    layout = {
        "cells": pa.array(groups, pa.list_(pa.int64())),
        "group": np.arange(len(groups)),
        "n_parts": np.ceil(
            [query_counts[group].sum() / query_block for group in groups]
        ).astype(np.int64),
        "n_slices": np.ceil(
            [
                max(
                    data_counts[is_candidate[group].any(axis=0)].sum() / data_block,
                    min_slices,
                )
                for group in groups
            ]
        ).astype(np.int64),
    }
    # Small enough to broadcast: there is at most one group per pivot.
    tile_plan = spark.createDataFrame(pa.table(layout))

    def route_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = VoronoiCells(*broadcast_cells.value)
        for batch in split_batches(batches, max_rows=_VECTOR_BATCH_SIZE):
            within_radius = (
                cells.distances(cells.lift(batch["embedding"], as_queries=False))
                <= search_radii
            )
            for group_id, group in enumerate(groups):
                candidates = batch.filter(within_radius[:, group].any(axis=1))
                yield candidates.append_column(
                    "group", pa.array(np.full(len(candidates), group_id))
                )

    def assign_tiles(
        df: DataFrame, bucket_column: str, replica_column: str
    ) -> DataFrame:
        bucket = pmod(xxhash64("vec_id"), col(f"n_{bucket_column}s")).alias(
            bucket_column
        )
        replicas = explode(sequence(lit(0), col(f"n_{replica_column}s") - 1)).alias(
            replica_column
        )
        return df.select("vec_id", "embedding", "group", bucket, replicas)

    grouped_queries = queries.join(
        broadcast(tile_plan.withColumn("cell", explode("cells"))), "cell"
    )
    routed_data = data.mapInArrow(
        route_to_groups, "vec_id long, embedding array<double>, group long"
    )
    grouped_data = routed_data.join(broadcast(tile_plan), "group")
    return Tiles(
        assign_tiles(grouped_queries, "part", "slice"),
        assign_tiles(grouped_data, "slice", "part"),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    if has_unique_ids(vectors, "vec_id"):
        return valid_df
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_padded_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padded to `width`."""
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _choose_cells(queries: DataFrame, data: DataFrame, max_pivots: int) -> VoronoiCells:
    """Sample about sqrt(row count) pivots, half from the queries and half from the data."""
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x))
    all_vectors = data.select("embedding", norm.alias("length")).union(
        queries.select("embedding", lit(0.0))
    )
    n_rows, width, max_norm = all_vectors.agg(
        F.count("*"), F.max(size("embedding")), F.max("length")
    ).first()
    cells = VoronoiCells(np.zeros((1, (width or 0) + 1)), max_norm)
    sample_size = max(min(math.isqrt(n_rows), max_pivots) // 2, 1)
    samples = [
        cells.lift(
            df.orderBy(F.hash("vec_id"))
            .limit(sample_size)
            .toArrow()["embedding"]
            .combine_chunks(),
            as_queries,
        )
        for df, as_queries in ((queries, True), (data, False))
    ]
    return (
        cells._replace(pivots=np.unique(np.concatenate(samples), axis=0))
        if n_rows
        else cells
    )


def _compute_cell_stats(
    cell_assignments: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        cell_assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _kth_distance_bounds(
    cell_assignments: DataFrame, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return an upper bound on the distance from each pivot to its k-th nearest data vector.

    Uses only the `k` vectors in each cell that are closest to that cell's pivot.
    """
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        cell_assignments.withColumn("rank", rank).where(col("rank") <= k).toArrow()
    )
    if len(nearest) < k:
        return np.full(len(pivot_distances), np.inf)
    cell_ids = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    return np.array(
        [
            np.partition(row[cell_ids] + distances, k - 1)[k - 1]
            for row in pivot_distances
        ]
    )


def _group_neighbouring_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, query_block: int
) -> list[list[int]]:
    """Group nearby cells, which share most of their candidates, into blocks of about `query_block` queries."""
    groups = []
    unassigned = np.flatnonzero(query_counts)
    while len(unassigned):
        sorted_cells = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        n_cells = max(
            np.searchsorted(
                np.cumsum(query_counts[sorted_cells]), query_block, "right"
            ),
            1,
        )
        groups.append(sorted_cells[:n_cells].tolist())
        unassigned = sorted_cells[n_cells:]
    return groups


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches in a tile. `data` must be sorted by id so ties go to the lowest id."""
    embeddings = [table["embedding"].combine_chunks() for table in (queries, data)]
    width = max(
        column.value_lengths().to_numpy().max(initial=0) for column in embeddings
    )
    query_vectors, data_vectors = (
        _to_padded_matrix(column, width) for column in embeddings
    )
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()

    k = min(k, len(data))
    top_idx = np.empty((len(queries), k), np.int64)
    top_scores = np.empty((len(queries), k))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = query_vectors[batch] @ data_vectors.T
        scores[query_ids[batch, None] == data_ids] = -np.inf
        for rank in range(k):
            top_idx[batch, rank] = scores.argmax(axis=1)
            max_idx = np.arange(len(scores)), top_idx[batch, rank]
            top_scores[batch, rank], scores[max_idx] = scores[max_idx], -np.inf
    columns = {
        "query_id": np.repeat(query_ids, k),
        "vec_id": data_ids[top_idx.ravel()],
        "score": top_scores.ravel(),
    }
    return pa.table(columns).filter(top_scores.ravel() > -np.inf)
