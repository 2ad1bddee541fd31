"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import checkpoint_dataframe

EDGES_PER_TASK = 1_000_000


def connected_components(
    edge_list: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node of a two-column edge list with the smallest node in its component.

    Returns ``node`` and ``label``, omitting each component's smallest node. In every round, each
    task contracts about ``task_links`` edges into stars, and pointer jumping then moves each node
    to its label's label. The first round partitions edges by a hash of both endpoints, which
    reduces a high-degree node to one edge per task; later rounds partition by node.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("label")
    )
    edges = checkpoint_dataframe(edges)
    partition_key = xxhash64("node", "label")
    while (num_tasks := -(-edges.count() // task_links)) > 1:
        stars = checkpoint_dataframe(
            _contract_edges(edges, partition_key, num_tasks).distinct()
        )
        parents = stars.groupBy("node").agg(
            F.min("label").alias("next"), count("*").alias("n")
        )
        jumps = lookup_join(
            stars, parents.select(col("node").alias("label"), "next"), ["label"]
        )
        jumps = checkpoint_dataframe(jumps)
        if (
            jumps.filter("next IS NOT NULL").isEmpty()
            and parents.filter("n > 1").isEmpty()
        ):
            return stars
        edges = jumps.select("node", coalesce("next", "label").alias("label"))
        partition_key = xxhash64("node")
    return checkpoint_dataframe(_contract_edges(edges, partition_key, 1))


def _contract_edges(
    edges: DataFrame, partition_key: Column, num_tasks: int
) -> DataFrame:
    partitioned = edges.withColumn("task", pmod(partition_key, lit(num_tasks)))
    return partitioned.groupBy("task").applyInArrow(
        _union_find, "node long, label long"
    )


def _union_find(edges: pa.Table) -> pa.Table:
    """Vectorized union-find: hook each root to its smallest neighbour, compress paths, repeat."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["label"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    pairs = node_indices.reshape(2, -1)
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        pairs = roots[pairs]
    is_leaf = nodes[roots] != nodes
    return pa.table({"node": nodes[is_leaf], "label": nodes[roots][is_leaf]})
