"""Connected components using large-star/small-star (Kiveris et al., 2014), with per-task edge contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from wattledger.llm.runtime import Workspace, ship_library
from wattledger.operators.joins import lookup

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node in its component. ``edges`` has two long columns.

    Nodes with no edge to another node are omitted. Iterates until every component is a star.
    """
    ship_library(edges.sparkSession)
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = workspace.keep(edges.filter(col("node") != col("root")))
        bucket = pmod(
            xxhash64("node"), lit(max(1, math.ceil(edges.count() / edges_per_task)))
        )
        bucketed_edges = edges.withColumn("share", bucket).groupBy("share")
        edges = workspace.keep(
            bucketed_edges.applyInArrow(_contract_edges, "node long, root long")
        )
        if _is_star_forest(edges):
            return edges.unionByName(
                edges.select(col("root").alias("node"), "root").distinct()
            )
        edges = _small_star(workspace.keep(_large_star(edges)))


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = node_indices[: len(left)], node_indices[len(left) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return nodes, nodes[roots]


def _contract_edges(edges: pa.Table) -> pa.Table:
    nodes, roots = find_local_components(
        edges["node"].to_numpy(), edges["root"].to_numpy()
    )
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter(col("count") > 1).isEmpty()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _get_min_roots(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _get_min_roots(edges), ["node"], "inner")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()
