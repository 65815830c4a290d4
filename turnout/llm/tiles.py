"""Tiled pairwise comparison within groups of any size, without materialising the pairs.

Each group is hash-partitioned into blocks of bounded size, and a task compares two blocks at a
time as a matrix. Members of the group's *core* need no comparison with each other, so a large
cluster of near-duplicates only needs tiles for the few members outside it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup, repartition_full_parallelism
from turnout.llm.batches import Batches, rebatch_by_group
from turnout.operators.components import connected_components, label_local_components

_TILE_KEY = ["group", "low", "high"]

Comparison = Callable[[pa.Array, pa.Array], np.ndarray]


@dataclass(frozen=True)
class SimilarityPredicate:
    """A payload similarity test in two forms: a column expression and a block-wise matrix."""

    of_pair: Callable[[Column, Column], Column]
    of_blocks: Comparison


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles so each pair is compared exactly once, unless both are core.

    ``members`` has ``group``, ``id``, ``core``, ``payload`` and ``weight``, the fraction of a block
    that the payload occupies. The input is read twice.
    """

    def count_blocks(condition: Column) -> Column:
        # Sum integer millionths: the total is order-independent, so retries assign the same blocks.
        scaled_weight = ceil(least("weight", lit(0.5)) * 1e6)
        return ceil(F.sum(when(condition, scaled_weight).otherwise(0)) / 1e6)

    is_core = col("core")
    non_core_blocks = col("loose_blocks")
    core_blocks = col("core_blocks")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_core).alias("loose_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    id_hash = xxhash64("id")
    block = when(is_core, non_core_blocks + pmod(id_hash, core_blocks))
    n_partners = when(is_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
    replicated = join_lookup(
        members, block_counts.filter(non_core_blocks > 0), ["group"], "inner"
    ).select(
        *members.columns,
        block.otherwise(pmod(id_hash, non_core_blocks)).alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    tiled = replicated.select(
        *members.columns,
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        (col("block") > col("partner")).cast("byte").alias("side"),
    )
    return repartition_full_parallelism(tiled, _TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "side"
    )


def compare_tiles(
    batches: Batches, compare: Comparison
) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[slice, slice, np.ndarray]]]]:
    """Yield batches of complete tiles, with each tile's two row slices and comparison matrix."""

    def iter_matrices(batch: pa.RecordBatch, offsets: np.ndarray):
        low, high, side = (batch[name].to_numpy() for name in ("low", "high", "side"))
        payloads = batch["payload"]
        for start, stop in pairwise(offsets.tolist()):
            left = right = slice(start, stop)
            if low[start] != high[start]:
                split = stop - np.count_nonzero(side[start:stop])
                left = slice(start, split)
                right = slice(split, stop)
            if left.start < left.stop and right.start < right.stop:
                yield left, right, compare(payloads[left], payloads[right])

    for batch, offsets in rebatch_by_group(batches, _TILE_KEY):
        yield batch, iter_matrices(batch, offsets)


def spanning_edges(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an edge between each row and its component's root, excluding self-loops."""
    is_non_root = ids != ids[labels]
    return pa.record_batch({"a": ids[labels][is_non_root], "b": ids[is_non_root]})


def build_tile_edges(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return edges (``a``, ``b``) with the connectivity of the matches in ``assign_tiles``."""

    def emit_edges(batches: Batches) -> Batches:
        for batch, tiles in compare_tiles(batches, compare):
            labels = np.arange(len(batch))
            for left, right, matches in tiles:
                a, b = np.nonzero(matches)
                if len(a):
                    local_labels = label_local_components(
                        right.stop - left.start, a, b + right.start - left.start
                    )
                    labels[left.start : right.stop] = left.start + local_labels
            yield spanning_edges(batch["id"].to_numpy(), labels)

    return assign_tiles(members).mapInArrow(emit_edges, "a long, b long")


def _build_star_edges(
    members: DataFrame, payloads: DataFrame, predicate: SimilarityPredicate
) -> DataFrame:
    """Return edges from each group's lowest-id member to the members that match it."""
    min_ids = members.groupBy("group").agg(F.min("id").alias("a"))
    pairs = join_lookup(members, min_ids, ["group"]).selectExpr("a", "id as b")
    pairs = pairs.filter("a <> b").distinct()
    for endpoint in ("b", "a"):
        pairs = join_lookup(
            pairs,
            payloads.selectExpr(f"id {endpoint}", f"payload of_{endpoint}"),
            [endpoint],
        )
    return pairs.filter(predicate.of_pair(col("of_a"), col("of_b"))).select("a", "b")


def link_within_groups(
    members: DataFrame, payloads: DataFrame, predicate: SimilarityPredicate
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all within-group matches.

    ``members`` has ``group`` and ``id``; ``payloads`` has ``id``, ``payload`` and ``weight``. Both
    should be materialised. Comparing each member with the first of its group resolves most groups
    in linear time. If several components remain, the largest becomes the core and the other
    members are compared with the whole group in tiles.
    """
    labels = connected_components(_build_star_edges(members, payloads, predicate)).toDF(
        "id", "part"
    )
    labelled = join_lookup(members, labels, ["id"]).withColumn(
        "part", coalesce("part", "id")
    )
    component_sizes = labelled.groupBy("group", "part").count()
    groups = component_sizes.groupBy("group").agg(
        F.max(struct("count", "part"))["part"].alias("largest"),
        count("*").alias("parts"),
    )
    unresolved = join_lookup(labelled, groups.filter("parts > 1"), ["group"], "inner")
    unresolved = materialise(
        unresolved.selectExpr("group", "id", "part = largest as core")
    )
    edges = labels.selectExpr("part as a", "id as b")
    if unresolved.isEmpty():
        return edges
    tile_edges = build_tile_edges(
        join_lookup(unresolved, payloads, ["id"]), predicate.of_blocks
    )
    return edges.unionByName(tile_edges)
