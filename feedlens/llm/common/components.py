"""Distributed connected components over an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from feedlens.frames import materialize
from feedlens.llm.common.tasks import Columns, map_groups
from feedlens.operators.skew import skew_aware_left_join

EDGES_PER_TASK = 1_000_000


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to n - 1 of an in-memory graph with the smallest node in their component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _to_stars(links: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique([links["node"], links["parent"]], return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *endpoints)]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_partitions(links: DataFrame, n_partitions: int) -> DataFrame:
    """Contract each edge partition into stars. Hashing both endpoints avoids skew from hubs."""
    partitioned_df = links.withColumn(
        "part", pmod(xxhash64("node", "parent"), lit(n_partitions))
    )
    return map_groups(
        partitioned_df, ["part"], n_partitions, _to_stars, "node bigint, parent bigint"
    )


def _min_parents(links: DataFrame) -> DataFrame:
    min_parents_df = links.groupBy("node").agg(F.min("parent").alias("least"))
    return materialize(min_parents_df, "parents")


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent."""
    grandparents_df = _min_parents(links).withColumnRenamed("node", "parent")
    joined_df = skew_aware_left_join(links, grandparents_df, "parent")
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined_df = skew_aware_left_join(links, _min_parents(links), "node")
    return joined_df.select(child.alias("node"), col("least").alias("parent"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = stack(lit(2), "node", lit(True), "parent", lit(False)).alias(
        "end", "is_child"
    )
    has_extra_edges = bool_or("is_child") & (count("*") > 1)
    nodes_df = (
        links.select(endpoints).groupBy("end").agg(has_extra_edges.alias("is_tangled"))
    )
    return nodes_df.where("is_tangled").isEmpty()


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (`node`, `component`) rows for the edges given by the two id columns of `pairs_df`.

    A component is identified by its smallest node, which is omitted from the output. Edges are
    deduplicated; self-loops and edges with a null endpoint are ignored.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) alternate with union-find on partitions of `edges_per_task` edges. Each step is
    materialized to shared scratch storage, and no task has to hold a node's full adjacency list.
    """
    left, right = (col(name).cast("bigint") for name in pairs_df.columns)
    links = pairs_df.where(left != right).select(
        greatest(left, right).alias("node"), least(left, right).alias("parent")
    )
    while True:
        links = materialize(links.distinct(), "links")
        n_partitions = max(1, math.ceil(links.count() / edges_per_task))
        links = materialize(_contract_partitions(links, n_partitions), "stars")
        if n_partitions == 1 or _is_star_forest(links):
            return links.withColumnRenamed("parent", "component")
        links = _small_star(materialize(_large_star(links), "links"))
