"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node ID in their component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, edges = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
        representatives = nodes[
            label_local_components(len(nodes), *edges.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "leader": representatives})


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""

    def hash_node(column: str):
        return xxhash64(lit(seed), column)

    min_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("_next")
    )
    joined = join_lookup(df, mapping, [column])
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def connected_components(edges: DataFrame, max_local_edges: int = 500_000) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest ID in its ``component``.

    Each iteration contracts nodes into their neighbours, removing a constant fraction of them on
    average, so even a long path takes a logarithmic number of iterations over a shrinking edge set.
    The last ``max_local_edges`` edges (about 50 MB of memory by default) are processed in one task.
    """
    edges = edges.select(col("a").cast("long"), col("b").cast("long"))
    edges = materialise(edges.distinct())
    contractions = []
    while edges.count() > max_local_edges:
        representatives = _choose_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        merged = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        )
        edges = materialise(merged.filter("a <> b").distinct())
    labels = materialise(
        edges.coalesce(1).mapInArrow(
            _label_remaining_components, "node long, leader long"
        )
    )
    if not contractions:
        return labels.withColumnRenamed("leader", "component")
    for representatives in reversed(contractions):
        labels = materialise(_relabel_nodes(representatives, "leader", labels))
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return materialise(join_lookup(labels, component_ids, ["leader"]).drop("leader"))
