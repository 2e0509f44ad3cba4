"""Distributed connected components for graphs too large for a single machine.

Iterations alternate the large-star and small-star operations of Kiveris et al., "Connected components in
MapReduce and beyond" (2014). The small-star step also merges components locally in each task to save iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.llm.batches import rebatch_by_key
from holdover.llm.corpus import stored
from holdover.operators.joins import lookup

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BATCH = 1 << 18


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one row per node, with the minimum node of its component as ``root``.

    Roots have no row of their own. Edges are partitioned by their larger endpoint, and each step emits a
    node at most once, so a huge component does not cause skew on its root.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = stored(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA), "links")
        if _is_star_forest(edges):
            return edges
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("onward"))
            .withColumnRenamed("node", "root")
        )
        edges = lookup(edges, parents, ["root"], spread_by="node").selectExpr(
            "node", "coalesce(onward, root) AS root"
        )


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the new labels. A label is the minimum member of a set."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the minimum node of its component. ``nodes`` must be sorted."""
    is_child = labels != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[labels[is_child]]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        nodes, endpoints = np.unique(
            np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]),
            return_inverse=True,
        )
        yield build_star_edges(
            nodes, union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("sum(as_node) + max(as_root) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
