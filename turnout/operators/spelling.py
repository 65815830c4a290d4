"""Fuzzy title matching using blocking keys and trigram Jaccard similarity.

Candidates are indexed in one bucket per trigram, word and abbreviation. The first pass compares a
title with its most selective buckets. The second pass applies prefix filtering based on the best
similarity so far: a clearly better candidate must contain one of the title's few rarest trigrams,
so those buckets are searched too. The algorithm is the same for any number of titles, and buckets
are never truncated.

Titles that no candidate can distinguish are searched once, buckets with identical candidates are
deduplicated, and large buckets are split into blocks across tasks. Pairs are scored and filtered
in the join task, so only titles and qualifying pairs are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import (
    first_per_key,
    join_lookup,
    semi_join,
    repartition_full_parallelism,
)
from turnout.functions.text import safe_divide, trigram_set, tokenize_words

# A skipped candidate can only exceed the best similarity found by less than this margin.
TOLERANCE = 0.04
_BLOCK_TITLES = 512
_SKETCH_WORDS = 2
_LONGEST_ABBREVIATION = 12
_TRIGRAM, _WORD, _NAME = range(3)


def initials(title_words: Column) -> Column:
    """Concatenate the first character of each word."""
    return array_join(transform(title_words, lambda word: word.substr(1, 1)), "")


def _blocking_keys(is_candidate: Column) -> Column:
    """Build a title's blocking keys. ``_NAME`` keys are its joined words and its abbreviations."""

    def hash_tokens(kind: int, tokens: Column) -> Column:
        return transform(
            array_distinct(tokens),
            lambda token: struct(
                lit(kind).alias("kind"), xxhash64(lit(kind), token).alias("key")
            ),
        )

    words = col("words")
    lengths = sequence(lit(0), least(F.length("initials"), lit(_LONGEST_ABBREVIATION)))
    suffixes = transform(lengths, lambda length: right(col("initials"), length))
    abbreviations = F.filter(
        when(is_candidate, suffixes).otherwise(words), lambda token: F.length(token) > 1
    )
    names = array_remove(array_append(abbreviations, array_join(words, "")), "")
    trigrams = trigram_set(col("session_name"))
    return concat(
        hash_tokens(_TRIGRAM, trigrams),
        hash_tokens(_WORD, words),
        hash_tokens(_NAME, names),
    )


def _filter_trigrams(features: Column | str) -> Column:
    return F.filter(features, lambda feature: feature["kind"] == _TRIGRAM)


def _trigram_sketch(features: str) -> Column:
    """Hash trigrams into a bitmap. Hamming distance is a lower bound on differing trigrams."""

    def build_bitmap_word(word_idx: int) -> Column:
        keys = F.filter(
            _filter_trigrams(features)["key"],
            lambda key: pmod(shiftright(key, 6), lit(_SKETCH_WORDS)) == word_idx,
        )
        one = lit(1).cast("long")
        bits = transform(
            keys,
            lambda key: call_function("shiftleft", one, key.bitwiseAND(63).cast("int")),
        )
        return aggregate(bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))

    return array(*map(build_bitmap_word, range(_SKETCH_WORDS)))


class _SimilaritySearch:
    """Similarity join that maps ``titles`` to profiles and scores profile-candidate ``pairs``.

    With ``nearest_only``, pairs that cannot be the best match above the threshold are pruned.
    """

    def __init__(
        self,
        titles: DataFrame,
        candidates: DataFrame,
        scope: Sequence[str],
        threshold: float,
        nearest_only: bool = False,
    ):
        query_titles, candidate_titles = (
            df.select(*scope, "session_name", lit(is_candidate).alias("offered"))
            for df, is_candidate in ((titles, False), (candidates, True))
        )
        all_titles = repartition_full_parallelism(
            query_titles.union(candidate_titles).distinct(), [*scope, "session_name"]
        )
        all_titles = all_titles.withColumn("words", tokenize_words(col("session_name")))
        all_titles = all_titles.withColumn(
            "initials", initials(col("words"))
        ).withColumns(
            {
                "id": monotonically_increasing_id(),
                "features": _blocking_keys(col("offered")),
            }
        )
        all_titles = all_titles.withColumn(
            "other_sketch", when(col("offered"), _trigram_sketch("features"))
        )
        all_titles = materialise(all_titles.drop("words", "initials"))
        all_titles = all_titles.withColumn("length", size(_filter_trigrams("features")))
        self._others = all_titles.filter("offered").select(
            "id",
            col("session_name").alias("candidate"),
            col("features.key").alias("other"),
            col("length").alias("other_length"),
            "other_sketch",
        )

        bucket_key = (*scope, "key")
        title_features = all_titles.select(*scope, "id", "offered", inline("features"))
        buckets = title_features.filter("offered").groupBy(*bucket_key)
        buckets = materialise(
            buckets.agg(
                count("*").alias("size"), bit_xor(xxhash64("id")).alias("bucket")
            )
        )
        bucketed_features = join_lookup(title_features, buckets, bucket_key, "inner")
        block = pmod(xxhash64("id"), ceil(col("size") / _BLOCK_TITLES)).alias("block")
        postings = bucketed_features.filter("offered").select(
            "bucket", block, "id", "kind", "size", "key"
        )
        self._index = materialise(postings.select("bucket", "block", "id").distinct())
        self._words = postings.filter(col("kind") == _WORD)

        rarest_first = sort_array(collect_list(struct("size", "bucket", "kind", "key")))
        query_features = (
            bucketed_features.filter("not offered")
            .groupBy("id")
            .agg(rarest_first.alias("known"))
        )
        title_profiles = all_titles.join(query_features, "id").withColumn(
            "profile", xxhash64("known", "length")
        )
        title_profiles = materialise(title_profiles.drop("features", "other_sketch"))
        self.titles = title_profiles.select(*scope, "session_name", "profile")
        profiles = title_profiles.select("profile", "known", "length").distinct()
        pruning_cols = {
            "sketch": _trigram_sketch("known"),
            "known_length": size(_filter_trigrams("known")),
        }
        self._profiles = materialise(profiles.withColumns(pruning_cols))

        min_bucket_size = col("known")[0]["size"]
        selective_features = F.filter(
            "known",
            lambda feature: (feature["size"] <= 2 * min_bucket_size)
            | (feature["kind"] == _NAME),
        )
        min_similarity = lit(threshold - TOLERANCE if nearest_only else 0.0)
        first_pass = materialise(
            self._compare(
                self._profiles, selective_features, self._index, min_similarity
            )
        )
        best_scores = first_pass.groupBy("profile").agg(
            F.max("similarity").alias("best")
        )
        min_overlap = greatest(col("best") + TOLERANCE, lit(threshold)) * col("length")
        max_missing = size(_filter_trigrams("known")) - ceil(min_overlap - 1e-9).cast(
            "int"
        )
        prefix_trigrams = F.slice(
            _filter_trigrams("known"), 1, greatest(max_missing + 1, lit(0))
        )
        min_similarity = greatest("best", lit(threshold)) if nearest_only else lit(0.0)
        scored_profiles = self._profiles.join(best_scores, "profile", "left")
        self.pairs = first_pass.union(
            self._compare(scored_profiles, prefix_trigrams, self._index, min_similarity)
        )

    def contained(self) -> DataFrame:
        """Return the pairs in which the title contains the candidate's rarest word."""
        rarest_word_index = first_per_key(self._words, ["id"], ["size", "key"]).select(
            "bucket", "block", "id"
        )
        query_words = F.filter("known", lambda feature: feature["kind"] == _WORD)
        return self._compare(self._profiles, query_words, rarest_word_index, lit(0.0))

    def _compare(
        self,
        profiles: DataFrame,
        probe_features: Column,
        index: DataFrame,
        min_similarity: Column,
    ) -> DataFrame:
        """Score all candidates in the probed buckets and keep pairs that reach ``min_similarity``.

        Candidates that share the same features with a title and have the same feature count are
        equivalent apart from their name, so only the first by name is kept.
        """
        buckets = transform(
            probe_features, lambda feature: feature.dropFields("kind", "key")
        )
        profile_cols = (
            "profile",
            "length",
            "known_length",
            "sketch",
            col("known.key").alias("own"),
        )
        probes = profiles.select(
            *profile_cols,
            min_similarity.alias("floor"),
            inline(array_distinct(buckets))
        )
        blocks = sequence(lit(0), ceil(col("size") / _BLOCK_TITLES) - 1)
        postings = semi_join(index, probes, ["bucket"])
        postings = join_lookup(postings, self._others, ["id"])
        probes = repartition_full_parallelism(
            probes.withColumn("block", explode(blocks)), ["bucket", "block"]
        )
        candidate_pairs = probes.join(postings.hint("merge"), ["bucket", "block"])
        # The slice relies on trigrams coming first in a title's feature array.
        overlap = size(array_intersect("own", F.slice("other", 1, col("other_length"))))
        total_length = col("length") + col("other_length")
        hamming_distance = sum(
            bit_count(col("sketch")[word_idx].bitwiseXOR(col("other_sketch")[word_idx]))
            for word_idx in range(_SKETCH_WORDS)
        )
        max_overlap = (col("known_length") + col("other_length") - hamming_distance) / 2
        min_overlap = col("floor") * total_length / (1 + col("floor")) - 1e-9
        pairs = candidate_pairs.filter(
            (max_overlap >= min_overlap) & (overlap >= min_overlap)
        )
        scored = pairs.select(
            "profile",
            "candidate",
            safe_divide(overlap, total_length - overlap).alias("similarity"),
            xxhash64(array_intersect("own", "other"), size("other")).alias("likeness"),
        )
        equivalent_pairs = scored.groupBy("profile", "similarity", "likeness")
        return equivalent_pairs.agg(F.min("candidate").alias("candidate")).drop(
            "likeness"
        )


def find_similar_spellings(
    titles: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str] = (),
    threshold: float = 0.3,
) -> DataFrame:
    """Return ``session_name`` and ``candidate`` pairs with their exact trigram ``similarity``.

    Both sides must match on the ``scope`` columns. A title is paired with candidates that it
    abbreviates, candidates whose words are all in the title, and candidates that contain its
    rarest words and trigrams. If any candidate reaches ``threshold``, the result includes one
    within ``TOLERANCE`` of the best match. A title with no shared features has no pairs.
    """
    search = _SimilaritySearch(titles, candidates, scope, threshold)
    pairs = search.titles.join(
        search.pairs.union(search.contained()).distinct(), "profile"
    )
    return pairs.select(*scope, "session_name", "candidate", "similarity")


def find_nearest_spelling(
    titles: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Add ``nearest_title`` and ``similarity`` for the best match found in any club, or nulls."""
    titles = materialise(titles)
    search = _SimilaritySearch(titles, candidates, (), threshold, nearest_only=True)
    matches = search.pairs.filter(col("similarity") >= threshold)
    with_distance = matches.withColumn("distance", -col("similarity"))
    best_matches = first_per_key(with_distance, ["profile"], ["distance", "candidate"])
    nearest_titles = join_lookup(search.titles, best_matches, ["profile"]).select(
        "session_name", col("candidate").alias("nearest_title"), "similarity"
    )
    return join_lookup(titles, nearest_titles, ["session_name"])
