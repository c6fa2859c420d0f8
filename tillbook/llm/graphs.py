"""Connected components of a document graph. Edges are contracted within each partition, then across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.operators.components import connected_components
from tillbook.sources.scratch import condense

_MAX_IN_MEMORY_EDGES = 2**20


def components(edges: DataFrame) -> DataFrame:
    """Given (`low`, `high`) edges, map each non-root `key` to its `root`, the smallest key in its component."""
    materialized = condense(edges.select("low", "high"))
    # More edges per partition means more local contraction and fewer distributed iterations.
    partitioned = materialized.hint("rebalance", "low").coalesce(
        materialized.count() // _MAX_IN_MEMORY_EDGES + 1
    )
    return connected_components(
        partitioned.mapInArrow(_contract_edges, "low long, high long")
    ).toDF("key", "root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace buffered edges with one star graph per component, shortening paths while preserving connectivity."""

    def build_star_edges(buffer: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate(buffer, axis=1), return_inverse=True
        )
        return pa.record_batch(
            {
                "low": nodes[label_components(len(nodes), *endpoints.reshape(2, -1))],
                "high": nodes,
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= _MAX_IN_MEMORY_EDGES:
            yield build_star_edges(buffer)
            buffer = []
    if buffer:
        yield build_star_edges(buffer)


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def minimum_spanning_forest(
    n_nodes: int, left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a mask of the edges in a minimum spanning forest, using Boruvka's algorithm."""
    in_forest = np.zeros(len(left), bool)
    roots = np.arange(n_nodes)
    edges = np.argsort(weights, kind="stable")
    while len(edges := edges[roots[left[edges]] != roots[right[edges]]]):
        min_ranks = np.full(n_nodes, len(edges))
        for endpoints in (left, right):
            np.minimum.at(min_ranks, roots[endpoints[edges]], np.arange(len(edges)))
        min_edges = edges[min_ranks[min_ranks < len(edges)]]
        in_forest[min_edges] = True
        roots = label_components(
            n_nodes, roots[left[min_edges]], roots[right[min_edges]]
        )[roots]
    return in_forest
