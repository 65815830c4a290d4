"""Find weekly series that compete for members and compare attendance with and without the rival."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    weekday,
    when,
    xxhash64,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import (
    anti_join,
    join_lookup,
    semi_join,
    top_per_key,
    with_monotonic_id,
)
from turnout.functions.dates import week_bit, week_block
from turnout.operators.lookups import Lookups, categorise, map_titles
from turnout.operators.reconcile import filter_past_sessions
from turnout.operators.trends import apply_default_filter
from turnout.schemas import SERIES_KEY

_CATEGORY_MEMBER_KEY = ("club_id", "category", "member_name")
_SALT_BUCKETS = 32


def _top_rivals(overlaps: DataFrame, key: str = "id", count: int = 1) -> DataFrame:
    return top_per_key(overlaps, [key], [desc("shared"), "rival"], count, "place").drop(
        "place"
    )


def _sum_overlaps(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy("id", "rival").agg(F.sum("shared").alias("shared"))


def _count_low_degree_overlaps(edges: DataFrame) -> DataFrame:
    """Count shared low-degree members per series pair, expanding each distinct series set once."""
    member_series = edges.groupBy(*_CATEGORY_MEMBER_KEY).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    series_sets = member_series.groupBy("ids").agg(F.count("*").alias("shared"))
    pairs = series_sets.withColumn("id", explode("ids")).withColumn(
        "rival", explode("ids")
    )
    return _sum_overlaps(pairs.filter("id <> rival"))


def _top_rivals_by_high_degree_members(
    high_degree_edges: DataFrame, current_best: DataFrame
) -> DataFrame:
    """Find top rivals by high-degree members alone, for series whose result they could change.

    Series with the same high-degree members share a profile, represented by its first two series.
    """
    digest = struct(
        *(bit_xor(xxhash64(lit(seed), *_CATEGORY_MEMBER_KEY)) for seed in (0, 1))
    )
    profiles = materialise(
        high_degree_edges.groupBy("id").agg(
            digest.alias("profile"), F.count("*").alias("n")
        )
    )
    unresolved = join_lookup(profiles, current_best, ["id"]).filter(
        "n >= coalesce(shared, 0)"
    )
    query_series = unresolved.groupBy("profile").agg(F.min("id").alias("id"))
    query_edges = join_lookup(high_degree_edges, query_series, ["id"], "inner")
    query_edges = query_edges.select(
        *_CATEGORY_MEMBER_KEY,
        "profile",
        pmod(F.hash("id"), _SALT_BUCKETS).alias("salt"),
    )
    candidate_edges = semi_join(
        high_degree_edges,
        top_per_key(profiles, ["profile"], ["id"], 2, "place"),
        ["id"],
    )
    candidate_edges = candidate_edges.withColumn(
        "salt", explode(lit(list(range(_SALT_BUCKETS))))
    )
    grouped_pairs = query_edges.join(
        candidate_edges, [*_CATEGORY_MEMBER_KEY, "salt"]
    ).groupBy("profile", col("id").alias("rival"))
    profile_rivals = _top_rivals(
        grouped_pairs.agg(F.count("*").alias("shared")), "profile", 2
    )
    series_rivals = join_lookup(
        unresolved.select("id", "profile"), profile_rivals, ["profile"], "inner"
    )
    return series_rivals.filter("id <> rival").drop("profile")


def find_closest_series(edges: DataFrame, degree_threshold: int = 64) -> DataFrame:
    """Find the ``rival`` with the most ``shared`` members for each series ``id``.

    Ties go to the smallest rival id. ``edges`` has one row per series and member. A high-degree
    member, one in more than ``degree_threshold`` series (such as a common name in a federation),
    is not expanded into series pairs. Such members add to the counts of pairs generated by others,
    and are searched only where they could change the top rival. The result is exact.
    """
    high_degree_members = (
        edges.groupBy(*_CATEGORY_MEMBER_KEY)
        .count()
        .filter(col("count") > degree_threshold)
    )
    high_degree_edges = materialise(
        semi_join(edges, high_degree_members, _CATEGORY_MEMBER_KEY)
    )
    pairs = _count_low_degree_overlaps(
        anti_join(edges, high_degree_edges, _CATEGORY_MEMBER_KEY)
    )
    if high_degree_edges.isEmpty():
        return _top_rivals(pairs)
    pairs = materialise(pairs)
    left_members = pairs.select("id", "rival").join(high_degree_edges, "id")
    shared_members = semi_join(
        left_members,
        high_degree_edges.withColumnRenamed("id", "rival"),
        ["rival", *_CATEGORY_MEMBER_KEY],
    )
    current_best = materialise(
        _top_rivals(
            _sum_overlaps(pairs.union(shared_members.select("id", "rival", lit(1))))
        )
    )
    return _top_rivals(
        current_best.unionByName(
            _top_rivals_by_high_degree_members(high_degree_edges, current_best)
        )
    )


def _build_weekly_bitmaps(
    history: DataFrame, lookups: Lookups, run_date: date
) -> DataFrame:
    """Build ``listed`` and ``present`` bitmaps per member, mapped series and block of weeks."""
    key = (*SERIES_KEY, "weekday", "member_name", "block")
    week_mask = week_bit("session_date")
    raw_bitmaps = (
        filter_past_sessions(history, run_date)
        .dropna(subset=["member_name", "session_name"])
        .withColumns(
            {"weekday": weekday("session_date"), "block": week_block("session_date")}
        )
        .groupBy(*key)
        .agg(
            bit_or(week_mask).alias("listed"),
            bit_or(when(col("attended") > 0, week_mask).otherwise(0)).alias("present"),
        )
    )
    categorised = apply_default_filter(
        categorise(map_titles(raw_bitmaps, lookups.mappings), lookups.types)
    )
    return categorised.groupBy(*key, "category").agg(
        bit_or("listed").alias("listed"), bit_or("present").alias("present")
    )


def competing_series(history: DataFrame, lookups: Lookups, run_date: date) -> DataFrame:
    """Pair each categorised series with the one in its category that shares the most attendees.

    Ties are broken by title, then by weekday. Mean head counts are computed separately over the
    series' weeks (Monday to Sunday) in which that rival did and did not run. Duplicates and title
    aliases count once. A series with no shared attendees has nulls in all rival-related columns.
    """
    bitmaps = materialise(_build_weekly_bitmaps(history, lookups, run_date))
    series = bitmaps.select(*SERIES_KEY, "weekday", "category").distinct()
    series = with_monotonic_id(series, ["club_id", "session_name", "weekday"], "id")
    bitmaps = join_lookup(bitmaps, series.select(*SERIES_KEY, "id"), SERIES_KEY)
    edges = materialise(
        bitmaps.filter("present <> 0").select("id", *_CATEGORY_MEMBER_KEY).distinct()
    )
    rivals = materialise(find_closest_series(edges))

    active_weeks = bitmaps.groupBy(col("id").alias("rival"), "block").agg(
        bit_or("listed").alias("ran")
    )
    rival_weeks = join_lookup(rivals, active_weeks, ["rival"], "inner").select(
        "id", "block", "ran"
    )
    with_rival_weeks = join_lookup(bitmaps, rival_weeks, ["id", "block"]).fillna(
        {"ran": 0}
    )
    week_masks = {"together": "ran", "alone": "~ran"}
    agg_exprs = {
        f"weeks_{suffix}": f"bit_count(bit_or(listed & {mask}))"
        for suffix, mask in week_masks.items()
    }
    agg_exprs |= {
        f"heads_{suffix}": f"sum(bit_count(present & {mask}))"
        for suffix, mask in week_masks.items()
    }
    block_counts = with_rival_weeks.groupBy("id", "block").agg(
        *(expr(agg_exprs[name]).alias(name) for name in agg_exprs)
    )
    totals = block_counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )

    rival_names = series.selectExpr(
        "id as rival",
        "session_name as rival_name",
        "session_day_of_week as rival_day_of_week",
    )
    rival_stats = join_lookup(
        join_lookup(rivals, rival_names, ["rival"]), totals, ["id"]
    )
    series_with_counts = join_lookup(series, edges.groupBy("id").count(), ["id"])
    return join_lookup(series_with_counts, rival_stats, ["id"]).selectExpr(
        *SERIES_KEY,
        "category",
        "coalesce(count, 0) as attenders",
        "rival_name",
        "rival_day_of_week",
        "shared as shared_attenders",
        *(f"weeks_{suffix}" for suffix in week_masks),
        *(
            f"try_divide(heads_{suffix}, weeks_{suffix}) as avg_{suffix}"
            for suffix in week_masks
        ),
    )
