"""Connected components of a graph with 64-bit node IDs.

Each task contracts its local edges, then large-star and small-star steps propagate the results
across partitions; see Kiveris et al., "Connected components in MapReduce and beyond" (2014). No
step collects a node's adjacency list, so there is no limit on component size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.scratch import Scratch
from crashlens.llm.tasks import Columns, map_batches

EDGE_DDL = "node long, root long"


def connected_components(
    edges_df: DataFrame, scratch: Scratch, task_edges: int = 1_000_000
) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges point from a `node` to a smaller `root`. The output has one edge per node, except
    for the smallest node of each component.
    """
    while True:
        edges_df = scratch.table(edges_df)
        coalesced_df = edges_df.coalesce(
            max(1, math.ceil(edges_df.count() / task_edges))
        )
        edges_df = scratch.table(
            map_batches(
                coalesced_df, partial(_contract_partition, task_edges), EDGE_DDL
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(scratch.table(_large_star(edges_df, scratch)), scratch)


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = np.split(indices, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    roots = nodes[parents]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_partition(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= task_edges:
            yield contract_edges(*map(np.array, pa.concat_batches(buffer).columns))
            buffer = []
    if buffer:
        yield contract_edges(*map(np.array, pa.concat_batches(buffer).columns))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("any(has_root) AND count(*) > 1 AS tangled")
    )
    return nodes_df.filter("tangled").isEmpty()


def _get_min_roots(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    # Materialize the aggregate so Spark can split skewed keys in the downstream join.
    return scratch.table(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_roots_df = _get_min_roots(edges_df, scratch).withColumnRenamed("node", "root")
    return edges_df.join(min_roots_df, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots_df = _get_min_roots(edges_df, scratch)
    relinked_df = (
        edges_df.join(min_roots_df, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return relinked_df.union(min_roots_df).toDF("node", "root").distinct()
