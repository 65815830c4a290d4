"""Match raw titles to canonical titles with a model trained on approved mappings.

The model scores each title against every canonical title of its club. It uses only similarity
features, never the words themselves, so it generalises to unseen clubs.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    explode,
    floor,
    length,
    lit,
    sequence,
    struct,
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
from turnout.functions.text import trigram_set, tokenize_words
from turnout.learning import likeness, logistic
from turnout.operators.lookups import Lookups
from turnout.operators.spelling import initials
from turnout.schemas import TITLE_KEY

cloudpickle.register_pickle_by_value(likeness)

_BLOCK_TITLES = 3072
_PAIRS_SCHEMA = (
    "club_id long, session_name string, candidate string, signals array<double>"
)
_EXAMPLES_SCHEMA = "signals array<double>, label boolean, count long"
_TILE_KEY = ["club_id", "raw_block", "canonical_block"]


def approved_matches(lookups: Lookups) -> DataFrame:
    """Return the mappings from a non-canonical ``session_name`` to a canonical ``true_name``."""
    mappings = lookups.mappings.withColumnsRenamed(
        {"raw_session_name": "session_name", "parsed_session_name": "true_name"}
    )
    canonical = lookups.types.withColumnRenamed("session_name", "true_name")
    to_canonical = semi_join(mappings, canonical, ["club_id", "true_name"])
    return anti_join(to_canonical, lookups.types, TITLE_KEY)


def _comparison_fields(title_col: str) -> Column:
    """Build a title's comparison fields. ``letters`` ignores case, whitespace and punctuation."""
    title_words = tokenize_words(col(title_col))
    letters = array_join(title_words, "")
    return struct(
        array_distinct(title_words).alias("words"),
        trigram_set(col(title_col)).alias("spelling"),
        letters.alias("letters"),
        trigram_set(letters).alias("trigrams"),
        initials(title_words).alias("initials"),
    )


def _assign_blocks(titles: DataFrame, side: str) -> DataFrame:
    """Split each club's titles into blocks by length, so similar feature vectors are co-located."""
    order = [length("session_name"), "session_name"]
    numbered = with_row_number(
        titles.dropna(subset=list(TITLE_KEY)), ["club_id"], order, "place", 0
    )
    block = floor(col("place") / _BLOCK_TITLES)
    return materialise(numbered.withColumn(f"{side}_block", block).drop("place"))


def _replicate_across_blocks(
    titles: DataFrame, others: DataFrame, block: str
) -> DataFrame:
    """Replicate each title once for every ``block`` that its club has in ``others``."""
    max_blocks = others.groupBy("club_id").agg(F.max(block).alias("last"))
    joined = join_lookup(titles, max_blocks, ["club_id"], "inner")
    return joined.withColumn(block, explode(sequence(lit(0), "last"))).drop("last")


def _group_into_tiles(titles: DataFrame, types: DataFrame) -> GroupedData:
    """Group titles into bounded tiles; each raw/canonical pair of a club is in exactly one tile."""
    raw = _assign_blocks(titles, "raw")
    canonical = _assign_blocks(types.select(*TITLE_KEY).distinct(), "canonical")
    queries = _replicate_across_blocks(raw, canonical, "canonical_block")
    candidates = _replicate_across_blocks(canonical, raw, "raw_block").withColumn(
        "is_canonical", lit(True)
    )
    partitioned = repartition_full_parallelism(
        queries.unionByName(candidates, allowMissingColumns=True), _TILE_KEY
    )
    with_fields = partitioned.withColumn("parts", _comparison_fields("session_name"))
    return with_fields.select(*partitioned.columns, "parts.*").groupBy(*_TILE_KEY)


def candidate_pairs(
    titles: DataFrame, types: DataFrame, model: logistic.Model | None = None
) -> DataFrame:
    """Pair each title with every canonical title of its club and compute their ``signals``.

    No single similarity measure bounds the model score, so no pairs are pruned. A large club is
    split into tiles of bounded size, processed in parallel. With a ``model``, each tile scores
    its pairs locally and emits only the best candidate per title.
    """
    model_params = model and (
        model.coefficients.toArray(),
        model.intercept,
        logistic.DECIMALS,
    )
    tiles = _group_into_tiles(titles.select(*TITLE_KEY).distinct(), types)
    return tiles.applyInArrow(
        lambda tile: likeness.pairs(tile, model_params), _PAIRS_SCHEMA
    )


def training_examples(matches: DataFrame, types: DataFrame) -> DataFrame:
    """Label all candidate pairs of the matches; a row represents ``count`` identical examples."""
    tiles = _group_into_tiles(matches.select(*TITLE_KEY, "true_name"), types)
    return tiles.applyInArrow(likeness.examples, _EXAMPLES_SCHEMA)


def train(matches: DataFrame, types: DataFrame, model_path: str) -> None:
    """Fit the model to the candidate pairs of the given approved matches, and save it."""
    model = logistic.fit(training_examples(matches, types), likeness.NUM_FEATURES)
    model.write().overwrite().save(model_path)


def predict(titles: DataFrame, types: DataFrame, model_path: str) -> DataFrame:
    """Return the ``predicted_name`` and ``score`` for each title, using the saved model."""
    model = logistic.Model.load(model_path)
    scored = logistic.with_probability(
        candidate_pairs(titles, types, model), model, "score"
    )
    ranked = scored.withColumn("doubt", -col("score"))
    best = first_per_key(ranked, TITLE_KEY, ["doubt", "candidate"])
    return best.select(*TITLE_KEY, col("candidate").alias("predicted_name"), "score")
