"""Exact Jaccard similarity join on the word sets of each club's titles.

In a federation, every "<town> Swim Drills" is similar to every other, so enumerating all similar
pairs would be quadratic. Three optimisations avoid this without changing the results:

1. Words that appear in no potential match only contribute to a title's size. The remaining words
   form its *core*. Titles with the same size and core are equivalent, so they are deduplicated
   before matching.
2. For each sufficiently large subset of its core, a short title is compared only with the
   smallest title containing that subset. If its intersection with any title is exactly that
   subset, the smallest title is at least as similar to both. This preserves its best match and
   a path to every title that meets the threshold.
3. Long titles have too many subsets to enumerate. They are joined only to candidates that share
   one of their rarest words early enough to reach the threshold (prefix and positional filtering;
   Xiao et al., 2008). Frequent words are salted into blocks to limit skew.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    getbit,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import (
    first_per_key,
    join_lookup,
    repartition_full_parallelism,
    with_monotonic_id,
)
from turnout.functions.text import word_set
from turnout.operators.components import connected_components
from turnout.schemas import TITLE_KEY

_SHORT_CORE_SIZE = 10
_HOLDERS_PER_BLOCK = 512


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _pair_meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    return _meets_threshold(
        overlap, col("size") + col("other_size") - overlap, threshold
    )


def _profiles(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute ``size`` and ``core`` for each title ID that could meet the threshold.

    ``seeks`` and ``offered`` flag the query and candidate sides of the join. The core is sorted by
    ``holders``, each word's document frequency among candidates that could match a long title.
    Titles with identical profiles share a representative, ``stand_in``: the lowest of their IDs.
    """
    is_query = col("seeks")
    is_candidate = col("offered")
    title_cols = ("id", "club_id", "seeks", "offered")
    postings = titles.withColumn("words", word_set(col("session_name"))).select(
        *title_cols, size("words").alias("size"), explode("words").alias("word")
    )
    may_match_long = _meets_threshold(col("size"), lit(_SHORT_CORE_SIZE + 1), threshold)
    vocabulary = postings.groupBy("club_id", "word").agg(
        (bool_or(is_query) & bool_or(is_candidate) & (count("*") > 1)).alias(
            "is_shared"
        ),
        count_if(is_candidate & may_match_long).alias("holders"),
    )
    words_by_frequency = sort_array(collect_list(struct("holders", "word")))
    profiles = (
        join_lookup(
            postings, vocabulary.filter("is_shared"), ["club_id", "word"], "inner"
        )
        .groupBy(*title_cols, "size")
        .agg(
            words_by_frequency["word"].alias("core"),
            words_by_frequency["holders"].alias("holders"),
        )
        .filter(_meets_threshold(size("core"), col("size"), threshold))
    )
    dedup_key = ("club_id", "seeks", "offered", "size", "core")
    representatives = profiles.groupBy(*dedup_key).agg(F.min("id").alias("stand_in"))
    return materialise(join_lookup(profiles, representatives, dedup_key))


def _with_other_prefix(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in col_names})


def _find_short_pairs(
    queries: DataFrame, offered: DataFrame, threshold: Fraction
) -> DataFrame:
    def explode_subsets(profiles: DataFrame) -> DataFrame:
        masks = sequence(lit(1), F.pow(2, size("core")).cast("int") - 1)
        subset_words = [
            when(getbit("mask", lit(bit)) == 1, get("core", bit))
            for bit in range(_SHORT_CORE_SIZE)
        ]
        return (
            profiles.filter(size("core") <= _SHORT_CORE_SIZE)
            .withColumn("mask", explode(masks))
            .withColumn("shared", bit_count("mask"))
            .filter(_meets_threshold(col("shared"), col("size"), threshold))
            .select(
                "club_id",
                concat_ws(" ", *subset_words).alias("subset"),
                "size",
                "id",
                "shared",
            )
        )

    join_key = ("club_id", "subset")
    smallest_candidates = first_per_key(
        explode_subsets(offered).drop("shared"), join_key, ["size", "id"]
    )
    return join_lookup(
        explode_subsets(queries),
        _with_other_prefix(smallest_candidates, "size", "id"),
        join_key,
        "inner",
    )


def _find_long_pairs(
    queries: DataFrame, offered: DataFrame, threshold: Fraction
) -> DataFrame:
    is_long = size("core") > _SHORT_CORE_SIZE

    def explode_prefixes(profiles: DataFrame) -> DataFrame:
        """Emit a row per word that could be a pair's first shared word, splitting the core at it."""
        position = col("position")
        return (
            profiles.filter(
                _meets_threshold(size("core"), lit(_SHORT_CORE_SIZE + 1), threshold)
            )
            .select("*", posexplode("core").alias("position", "word"))
            .filter(_meets_threshold(size("core") - position, col("size"), threshold))
            .withColumn("passed", F.slice("core", 1, position))
            .withColumn("rest", F.slice("core", position + 1, size("core")))
        )

    num_blocks = floor(get("holders", "position") / _HOLDERS_PER_BLOCK) + 1
    join_key = ["club_id", "word", "long_partner", "block"]
    value_cols = ("id", "size", "passed", "rest")
    candidate_prefixes = explode_prefixes(offered).withColumns(
        {"long_partner": is_long, "block": pmod(xxhash64("id"), num_blocks)}
    )
    query_prefixes = (
        explode_prefixes(queries)
        .withColumn("long_partner", explode(lit([True, False])))
        .filter(is_long | col("long_partner"))
        .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    )
    candidates = _with_other_prefix(
        candidate_prefixes.select(*join_key, *value_cols), *value_cols
    ).hint("merge")
    return (
        repartition_full_parallelism(
            query_prefixes.select(*join_key, *value_cols), join_key
        )
        .join(candidates, join_key)
        .filter(
            _pair_meets_threshold(least(size("rest"), size("other_rest")), threshold)
        )
        .filter(~arrays_overlap("passed", "other_passed"))
        .withColumn("shared", size(array_intersect("rest", "other_rest")))
    )


def _find_similar_pairs(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the representative pairs (``id``, ``other_id``) needed for best matches and components.

    Duplicate pairs may underestimate ``similarity``, but a best match always has a row with the
    exact value.
    """
    representatives = profiles.filter("id = stand_in")
    queries = representatives.filter("seeks")
    candidates = representatives.filter("offered")
    pair_cols = ("id", "other_id", "size", "other_size", "shared")
    short_pairs = _find_short_pairs(queries, candidates, threshold).select(*pair_cols)
    pairs = short_pairs.unionByName(
        _find_long_pairs(queries, candidates, threshold).select(*pair_cols)
    )
    similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
    similar_pairs = pairs.filter(_pair_meets_threshold(col("shared"), threshold))
    return similar_pairs.select("id", "other_id", similarity.alias("similarity"))


def _tag_join_sides(titles: DataFrame, seeks: bool, offered: bool) -> DataFrame:
    return titles.withColumns({"seeks": lit(seeks), "offered": lit(offered)})


def _join_results_to_titles(
    indexed_titles: DataFrame, profiles: DataFrame, results: DataFrame
) -> DataFrame:
    """Left join each query title to the results for its representative's ``id``."""
    titles = indexed_titles.filter("seeks").join(
        profiles.select("id", "stand_in"), "id", "left"
    )
    return join_lookup(
        titles, results.withColumnRenamed("id", "stand_in"), ["stand_in"]
    )


def find_nearest_titles(
    titles: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match each of the distinct titles to the most similar candidate in its club.

    ``nearest_title`` and ``similarity`` are null if no candidate meets the threshold. Ties are
    broken by candidate title in ascending order.
    """
    query_side = _tag_join_sides(titles.select(*TITLE_KEY), seeks=True, offered=False)
    candidate_side = _tag_join_sides(
        candidates.select(*TITLE_KEY), seeks=False, offered=True
    )
    indexed_titles = with_monotonic_id(
        query_side.union(candidate_side), TITLE_KEY, "id"
    )
    profiles = _profiles(indexed_titles, threshold)
    scored_pairs = _find_similar_pairs(profiles, threshold).withColumn(
        "distance", -col("similarity")
    )
    candidate_names = indexed_titles.filter("offered").selectExpr(
        "id as other_id", "session_name as nearest_title"
    )
    best_matches = join_lookup(
        first_per_key(scored_pairs, ["id"], ["distance", "other_id"]),
        candidate_names,
        ["other_id"],
    )
    return _join_results_to_titles(indexed_titles, profiles, best_matches).select(
        *TITLE_KEY, "nearest_title", "similarity"
    )


def cluster_titles(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a ``family`` ID to distinct titles: their connected component in the similarity graph."""
    indexed_titles = with_monotonic_id(
        _tag_join_sides(titles, seeks=True, offered=True), TITLE_KEY, "id"
    )
    profiles = _profiles(indexed_titles, threshold)
    edges = _find_similar_pairs(profiles, threshold).selectExpr(
        "id as a", "other_id as b"
    )
    clustered = _join_results_to_titles(
        indexed_titles, profiles, connected_components(edges).toDF("id", "component")
    )
    return clustered.select(
        *titles.columns, coalesce("component", "id").alias("family")
    )
