"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import skew_join
from clickloom.session import ship_library_with_tasks
from clickloom.sources.workspace import interim_tables, materialize

EDGE_SCHEMA = "high bigint, low bigint"


def connected_components(
    edges_df: DataFrame, edges_at_once: int = 500_000
) -> DataFrame:
    """Rewrite ``high`` to ``low`` edges until every node points directly to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of iterations grows
    only logarithmically with path length. Before each iteration, tasks also contract their edges locally in
    chunks of ``edges_at_once``. Partitions are coalesced to about that size, since small ones contract poorly.
    """
    ship_library_with_tasks()
    with interim_tables(edges_df.sparkSession, "edges") as checkpoint:
        while True:
            checkpointed_df = checkpoint(edges_df)
            coalesced_df = checkpointed_df.coalesce(
                checkpointed_df.count() // edges_at_once + 1
            )
            # Contraction depends on row order, so write it immediately: a shuffle could mix two attempts of a task.
            edges_df = checkpoint(
                coalesced_df.mapInArrow(
                    partial(_contract_partition, edges_at_once), EDGE_SCHEMA
                )
            )
            if _is_star_forest(edges_df):
                return materialize(edges_df, "components")
            edges_df = _small_star(checkpoint(_large_star(edges_df))).distinct()


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array to one edge from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _with_min_neighbour(neighbours_df: DataFrame) -> DataFrame:
    min_neighbour_df = neighbours_df.groupBy("node").agg(
        F.least("node", F.min("other")).alias("lowest")
    )
    return skew_join(neighbours_df, min_neighbour_df, ["node"], spread_by=["other"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(
        edges_df.selectExpr("stack(2, high, low, low, high) as (node, other)")
    )
    return (
        neighbours_df.filter("other > node")
        .selectExpr("other as high", "lowest as low")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = _with_min_neighbour(edges_df.toDF("node", "other"))
    return neighbours_df.selectExpr(
        "if(other = lowest, node, other) as high", "lowest as low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) as (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter("points and edges > 1").isEmpty()


def _contract_partition(
    edges_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= edges_at_once:
            yield pa.record_batch(
                list(contract_to_stars(buffer[:, :edges_at_once])), ["high", "low"]
            )
            buffer = buffer[:, edges_at_once:]
    yield pa.record_batch(list(contract_to_stars(buffer)), ["high", "low"])
