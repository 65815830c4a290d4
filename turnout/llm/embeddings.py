"""Near-duplicate vector detection using sorted random-projection hashes.

Each pass hashes every vector to a bit string, one bit per random hyperplane, and sorts by it.
Similar vectors share long prefixes, so they tend to fall within a short window of each other
(Charikar, 2002). Verified pairs from all passes are merged into connected components.

Vectors are shuffled as quantised codes of one byte per dimension. The angular quantisation error
is bounded, so the codes confirm or reject nearly every link; the rest use the original vectors.

Large clusters and dense regions overflow the windows, so three exact steps follow. First, a vector
that narrowly missed a large cluster is compared with all its members. Second, any run of equal
prefixes longer than a window is compared exhaustively, so pairs that share a prefix are compared
under any data distribution. Third, links are counted within each component: vectors within half
the threshold angle of its centroid are all linked to each other and need no comparison, and the
rest are compared in tiles. No step materialises all pairs of a large cluster.
"""

import math
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_sort,
    avg,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import (
    anti_join,
    first_per_key,
    join_lookup,
    with_row_number,
    semi_join,
    repartition_full_parallelism,
)
from turnout.llm.batches import (
    Batches,
    add_columns,
    binary_column,
    flatten_bytes,
    flatten_values,
    list_column,
    parent_indices,
    find_run_offsets,
    rebatch_by_group,
)
from turnout.llm.tiles import compare_tiles, assign_tiles, build_tile_edges
from turnout.operators.components import connected_components, label_local_components

_HASH_BITS = 62
_WINDOWS_PER_BLOCK = 3
_PASSES_PER_SHUFFLE = 4
_TILE_VECTORS = 1024
_FLOAT64_TOLERANCE = 1e-9
_ANGLE_TOLERANCE = 1e-6
_FLOAT32_TOLERANCE = 1e-3
_PAIRS_SCHEMA = "a long, b long, linked boolean, doubt long"


def _prefix_bits(n_vectors: int, window: int) -> int:
    """Return the prefix length shared by at most half a window of uniformly distributed vectors."""
    return 1 + math.ceil(math.log2(max(n_vectors / window, 1)))


def passes_needed(
    n_vectors: int, window: int, threshold: float, miss_rate: float
) -> int:
    """Return the number of passes needed to reach ``miss_rate`` for a pair at the threshold.

    A pair that shares a prefix is always compared: in a window, or in its oversized run's tiles.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        n_vectors, window
    )
    return math.ceil(
        math.log(miss_rate) / math.log1p(-min(collision_prob, 1 - miss_rate))
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    a = _to_scaled_matrix(left)
    b = _to_scaled_matrix(right)
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _cosine_at_least(left: pa.Array, right: pa.Array, threshold: float) -> np.ndarray:
    return _cosine_similarities(left, right) >= threshold


def _sort_keys(vectors: pa.Array, passes: int) -> list[pa.Array]:
    lengths = vectors.value_lengths().to_numpy()
    keys = np.empty((len(vectors), passes), np.int64)
    for length in np.unique(lengths):
        matrix = _to_scaled_matrix(vectors.filter(lengths == length))
        for pass_idx in range(passes):
            planes = np.random.default_rng(pass_idx).standard_normal(
                (length, _HASH_BITS)
            )
            keys[lengths == length, pass_idx] = (matrix @ planes > 0) @ (
                1 << np.arange(_HASH_BITS)
            )
    return [list_column(keys.ravel(), np.arange(len(vectors) + 1) * passes)]


def _quantise_vectors(vectors: pa.Array) -> list[pa.Array]:
    """Quantise each vector to int8, scaling its largest absolute value to 127."""
    values, offsets = flatten_values(vectors)
    values = values.astype(np.float64)
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])[parent_indices(offsets)]
    return [binary_column(np.rint(values / max_abs * 127).astype(np.int8), offsets)]


def _compare_codes(ids: np.ndarray, codes: np.ndarray, threshold: float) -> Batches:
    """Yield up to three pairs per vector: a confirmed link and its nearest uncertain pair and miss.

    Confirmed links span their clusters. Uncertain pairs share a ``doubt`` key, one of their ids.
    """
    max_angle = math.acos(threshold)
    norms = np.linalg.norm(codes, axis=1)
    normalised = codes / norms[:, None]
    # The quantisation error is at most 0.5 per dimension.
    errors = (
        np.arcsin(np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1))
        + _ANGLE_TOLERANCE
    )

    normalised32 = normalised.astype(np.float32)
    approx_cosines = normalised32 @ normalised32.T.copy()
    np.fill_diagonal(approx_cosines, -np.inf)
    min_cosine = (
        math.cos(min(2 * (max_angle + errors.max()), math.pi)) - _FLOAT32_TOLERANCE
    )
    if not (is_candidate := approx_cosines.max(axis=1) >= min_cosine).any():
        return
    ids = ids[is_candidate]
    normalised = normalised[is_candidate]
    errors = errors[is_candidate]

    angles = np.arccos(np.clip(normalised @ normalised.T, -1, 1))
    margins = errors[:, None] + errors
    clusters = label_local_components(
        len(ids), *np.nonzero(angles + margins <= max_angle)
    )
    angles[clusters[:, None] == clusters] = np.inf
    is_uncertain = angles - margins <= max_angle

    def find_nearest(mask: np.ndarray, max_distance: float) -> np.ndarray:
        distances = np.where(mask, angles, np.inf)
        np.fill_diagonal(distances, max_distance)
        return distances.argmin(axis=1)

    for neighbours, is_linked, uncertain_group in (
        (clusters, True, None),
        (
            find_nearest(is_uncertain, 2 * math.pi),
            False,
            ids[is_uncertain.any(axis=1).argmax()],
        ),
        (find_nearest(~is_uncertain, 2 * max_angle), False, None),
    ):
        is_paired = ids != ids[neighbours]
        link_status = pa.scalar(is_linked), pa.scalar(uncertain_group, pa.int64())
        columns = [ids[neighbours][is_paired], ids[is_paired]]
        columns += [
            pa.repeat(value, np.count_nonzero(is_paired)) for value in link_status
        ]
        yield pa.record_batch(columns, ["a", "b", "linked", "doubt"])


def _compare_windows(batches: Batches, threshold: float) -> Batches:
    for batch, _ in rebatch_by_group(batches, ["block"]):
        ids, (data, offsets) = batch["id"].to_numpy(), flatten_bytes(batch["code"])
        labels = batch["label"].dictionary_encode().indices.to_numpy()
        for start, stop in pairwise(
            find_run_offsets(batch["block"].to_numpy(), labels, np.diff(offsets))
        ):
            codes = (
                data[offsets[start] : offsets[stop]]
                .view(np.int8)
                .reshape(stop - start, -1)
            )
            yield from filter(len, _compare_codes(ids[start:stop], codes, threshold))


def _rank_by_sort_key(points: DataFrame, passes: int) -> DataFrame:
    """Return the sort ``key`` and ``rank`` of each ``id`` in each ``pass``."""
    with_length = points.select("id", "label", size("vector").alias("length"), "vector")
    keys = add_columns(
        with_length, "vector", partial(_sort_keys, passes=passes), "keys array<long>"
    )
    keys = keys.select("id", "label", "length", posexplode("keys").alias("pass", "key"))
    return with_row_number(
        keys, ["pass"], ["label", "length", "key", "id"], "rank", start=0
    )


def _window_pairs(
    points: DataFrame, ranks: DataFrame, threshold: float, window: int, passes: int
) -> DataFrame:
    """Return the pairs that ``_compare_codes`` finds in the windows of all passes."""
    # Blocks overlap: the last window of each is repeated at the start of the next.
    stride = _WINDOWS_PER_BLOCK * window
    block_numbers = expr(
        f"explode(sequence(rank div {stride}, (rank + {window}) div {stride}))"
    )
    block_id = col("number") * passes + col("pass")
    blocks_by_id = ranks.withColumn("number", block_numbers).groupBy("id")
    blocks_by_id = blocks_by_id.agg(collect_list(block_id).alias("blocks"))
    quantised = add_columns(
        points.select("id", "label", "vector"),
        "vector",
        _quantise_vectors,
        "code binary",
    )
    with_blocks = materialise(join_lookup(quantised, blocks_by_id, ["id"]))
    with_blocks = with_blocks.select(
        "id", "label", "code", explode("blocks").alias("block")
    )

    compare = partial(_compare_windows, threshold=threshold)
    pairs = []
    for start in range(0, passes, _PASSES_PER_SHUFFLE):
        in_pass_range = (col("block") % passes).between(
            start, start + _PASSES_PER_SHUFFLE - 1
        )
        partitioned = repartition_full_parallelism(
            with_blocks.filter(in_pass_range), ["block"]
        )
        ordered = partitioned.sortWithinPartitions(
            "block", "label", F.length("code"), "id"
        )
        pairs.append(materialise(ordered.mapInArrow(compare, _PAIRS_SCHEMA)))
    return reduce(DataFrame.unionByName, pairs)


def _exact_edges(members: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Return spanning edges for the links within each ``group``, using the original vectors."""
    payloads = points.selectExpr(
        "id", "vector as payload", f"1 / {_TILE_VECTORS} as weight"
    )
    member_vectors = materialise(join_lookup(payloads, members, ["id"], "inner"))
    return build_tile_edges(
        member_vectors, partial(_cosine_at_least, threshold=threshold)
    )


def _find_components(
    points: DataFrame, pairs: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return the connected component (``group``) of each linked ``id``.

    A vector that narrowly missed a large cluster is compared with all its members.
    """
    links = pairs.filter("linked").select("a", "b")
    uncertain = pairs.selectExpr("doubt as group", "b as id", "false as core").dropna()
    if not uncertain.isEmpty():
        links = links.union(_exact_edges(uncertain.distinct(), points, threshold))
    groups = connected_components(links).toDF("id", "group")
    large_groups = groups.groupBy("group").count().filter(col("count") > window // 4)
    large_group_members = semi_join(groups, large_groups, ["group"])
    near_misses = join_lookup(
        pairs.filter("not linked"),
        large_group_members.toDF("a", "group"),
        ["a"],
        "inner",
    )
    candidates = anti_join(
        near_misses.selectExpr("b as id", "group").distinct(), groups, ["id", "group"]
    )
    candidates = materialise(candidates.withColumn("core", lit(False)))
    if candidates.isEmpty():
        return groups
    members = candidates.unionByName(large_group_members.withColumn("core", lit(True)))
    new_edges = _exact_edges(members, points, threshold)
    return connected_components(new_edges.union(groups)).toDF("id", "group")


def _choose_run_grouping(run_members: DataFrame) -> DataFrame:
    """Return ``group``, ``id`` and ``core`` for members of runs spanning several known components.

    Vectors in a narrow cone form nearly the same run in every pass, so a label's runs are pooled
    and compared once if that replicates fewer vectors across tiles. The largest component
    (``part``) of each group is marked as its core.
    """
    pool_keys = ["label", "length"]
    strategy_keys = ["label", "length", "pooled"]
    pools = run_members.groupBy(*pool_keys).agg((-1 - F.min("group")).alias("group"))
    pool_members = join_lookup(run_members.drop("group").distinct(), pools, pool_keys)
    members = run_members.unionByName(pool_members)
    part_sizes = members.groupBy(*pool_keys, "group", "part").count()
    sizes = part_sizes.groupBy(*pool_keys, "group").agg(
        F.sum("count").alias("size"), F.max(struct("count", "part")).alias("largest")
    )
    copies = col("size") * ceil((col("size") - col("largest.count")) / _TILE_VECTORS)
    sizes = materialise(
        sizes.withColumns({"pooled": col("group") < 0, "copies": copies})
    )
    costs = sizes.groupBy(*strategy_keys).agg(F.sum("copies").alias("copies"))
    selected = semi_join(
        sizes.filter("copies > 0"),
        first_per_key(costs, pool_keys, ["copies"]),
        strategy_keys,
    )
    members = join_lookup(
        members, selected.select("group", "largest"), ["group"], "inner"
    )
    return members.selectExpr("group", "id", "part = largest.part as core")


def _merge_groups_within_runs(
    points: DataFrame,
    prefixes: DataFrame,
    groups: DataFrame,
    threshold: float,
    window: int,
) -> DataFrame:
    """Extend ``groups`` with all links inside equal-prefix runs that are longer than a window."""
    run_keys = ["pass", "label", "length", "prefix"]
    oversized = prefixes.groupBy(*run_keys).count().filter(col("count") > window)
    oversized = materialise(
        oversized.select(*run_keys, monotonically_increasing_id().alias("group"))
    )
    if oversized.isEmpty():
        return groups
    members = join_lookup(prefixes, oversized, run_keys, "inner")
    members = join_lookup(members, groups.toDF("id", "part"), ["id"])
    members = members.selectExpr(
        "label", "length", "group", "id", "coalesce(part, id) as part"
    )
    new_edges = _exact_edges(
        _choose_run_grouping(materialise(members)), points, threshold
    )
    return connected_components(new_edges.union(groups)).toDF("id", "group")


def _dot(a: Column | str, b: Column | str) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _mark_core(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``core``: whether a vector is within half the threshold angle of its group's centroid."""
    with_max = members.withColumn(
        "largest", array_max(transform("vector", lambda x: F.abs(x)))
    )
    scaled = with_max.withColumn(
        "scaled", transform("vector", lambda x: x / col("largest"))
    )
    scaled = materialise(scaled)
    exploded = scaled.select("group", posexplode("scaled").alias("axis", "value"))
    means = exploded.groupBy("group", "axis").agg(avg("value").alias("value"))
    sorted_by_axis = array_sort(collect_list(struct("axis", "value")))
    centroids = means.groupBy("group").agg(sorted_by_axis["value"].alias("centre"))
    norms = sqrt(_dot("scaled", "scaled") * _dot("centre", "centre"))
    is_core = (
        _dot("scaled", "centre")
        > (math.sqrt((1 + threshold) / 2) + _FLOAT64_TOLERANCE) * norms
    )
    return join_lookup(scaled, centroids, ["group"]).select(
        *members.columns, is_core.alias("core")
    )


def _count_neighbours_in_tiles(batches: Batches, threshold: float) -> Batches:
    for batch, tiles in compare_tiles(
        batches, partial(_cosine_at_least, threshold=threshold)
    ):
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        for left, right, is_similar in tiles:
            if left == right:
                np.fill_diagonal(is_similar, False)
            else:
                link_counts[right] += copies[left] @ is_similar
            link_counts[left] += is_similar @ copies[right]
        yield pa.record_batch({"id": batch["id"], "links": link_counts})


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Count the ``links`` of each ``id`` within its group, excluding its own exact duplicates."""
    members = materialise(_mark_core(members, threshold))
    core = members.filter("core")
    totals = core.groupBy("group").agg(F.sum("copies").alias("total"))
    core_links = join_lookup(core, totals, ["group"]).selectExpr(
        "id", "total - copies as links"
    )
    weighted = members.withColumn("weight", lit(1 / _TILE_VECTORS))
    tiles = assign_tiles(weighted.withColumnRenamed("vector", "payload"))
    tile_links = tiles.mapInArrow(
        partial(_count_neighbours_in_tiles, threshold=threshold), "id long, links long"
    )
    return (
        core_links.unionByName(tile_links)
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    passes: int | None = None,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two ``embedding`` values are linked if they have the same ``label`` and length and a cosine
    similarity of at least ``threshold``. The smallest id in each connected component identifies it
    and is kept. There are no false positives. By default, the number of passes grows with the size
    of the largest label to maintain the false negative rate ``miss_rate`` under any distribution.
    Unlinked vectors concentrated in a narrow cone take up to quadratic time, in bounded tiles.

    A vector that is null or zero, has a null or non-finite element, or lacks a label or an id has
    no links and is kept. Rows with the same id are treated as one vector: the first valid one in
    sort order. Other columns are ignored.
    """
    rows = vectors.selectExpr(
        "bigint(vec_id) as vec_id", "label", "embedding as vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.dropna().filter(is_finite & exists("vector", lambda x: x != 0))
    valid_rows = materialise(first_per_key(valid_rows, ["vec_id"], ["label", "vector"]))
    points = valid_rows.groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    points = materialise(points)
    max_label_size = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    if passes is None:
        passes = passes_needed(max_label_size, window, threshold, miss_rate)

    ranks = _rank_by_sort_key(points, passes)
    pairs = _window_pairs(points, ranks, threshold, window, passes)
    groups = _find_components(points, pairs, threshold, window)
    prefix = shiftright("key", _HASH_BITS - _prefix_bits(max_label_size, window))
    prefixes = ranks.withColumn("prefix", prefix)
    groups = _merge_groups_within_runs(points, prefixes, groups, threshold, window)
    points = join_lookup(points, groups, ["id"])
    link_counts = _count_neighbours(
        points.filter("group is not null").drop("label"), threshold
    )
    results = join_lookup(
        valid_rows, join_lookup(points, link_counts, ["id"]), ["label", "vector"]
    )
    return join_lookup(rows.select("vec_id"), results, ["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) as n_links",
        "coalesce(group, id, vec_id) as component_id",
        "coalesce(group, id, vec_id) <=> vec_id as kept",
    )
