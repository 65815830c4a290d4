"""Jobs that apply, audit and curate the session title lookups and suggest new entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnout.operators import lookup_audits, lookups, review, spelling, suggestions
from turnout.operators.reconcile import mapped_summary
from turnout.plans import curation, model_suggestions
from turnout.queries.inputs import InputTables, open_workspace, resolve_output_folder
from turnout.schemas import SESSIONS, SESSION_KEY, TITLE_KEY
from turnout.sources.delimited import MAPPINGS_FORMAT, TYPES_FORMAT
from turnout.sources.stored import KeyedTable

SPELLING_SIMILARITY_THRESHOLD = 0.6


def canonicalise_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the attendance history with both raw and canonical titles."""
    inputs = InputTables(spark, sf_dir)
    return lookups.map_titles(inputs["attendance"], inputs.mappings()).select(
        "club_id",
        "member_name",
        "raw_session_name",
        "session_name",
        "session_date",
        "session_day_of_week",
        "attended",
    )


def unmapped_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles in the history that are neither mapped nor canonical."""
    inputs = InputTables(spark, sf_dir)
    return lookups.unmapped_titles(inputs["attendance"], inputs.lookups())


def uncategorised_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles with no session type after mapping, excluding skipped titles."""
    inputs = InputTables(spark, sf_dir)
    return lookups.find_uncategorised_titles(inputs["attendance"], inputs.lookups())


def category_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's categories and first 15 categorised titles as context for suggestions."""
    return lookups.category_examples(InputTables(spark, sf_dir).types())


def lookup_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lookup conflicts, chains, uncategorised targets, unused mappings and case collisions."""
    inputs = InputTables(spark, sf_dir)
    return lookup_audits.audit_lookups(
        inputs["name_mappings"], inputs["session_types"], inputs["attendance"]
    )


def resolve_mapping_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve mappings to their final targets and flag cycles, so a club can flatten its lookup."""
    return lookup_audits.resolve_chains(InputTables(spark, sf_dir).mappings())


def rewrite_name_mappings(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mappings, sorted and deduplicated by title, and read them back."""
    path = open_workspace(spark, output_dir).mappings.path
    MAPPINGS_FORMAT.write(
        InputTables(spark, sf_dir).mappings().filter("raw_session_name <> ''"), path
    )
    mapping_kind = lookups.mapping_kind(col("parsed_session_name"))
    return MAPPINGS_FORMAT.read(spark, path).withColumn("mapping_kind", mapping_kind)


def rewrite_session_types(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session types, sorted and deduplicated by title, and read them back."""
    path = open_workspace(spark, output_dir).types.path
    TYPES_FORMAT.write(
        InputTables(spark, sf_dir).types().filter("session_name <> ''"), path
    )
    return TYPES_FORMAT.read(spark, path)


def extract_json_pairs(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract suggested pairs from free-text replies and quarantine unparseable replies."""
    replies = InputTables(spark, sf_dir)["suggestion_replies"]
    return curation.read_replies(open_workspace(spark, output_dir), replies)


def apply_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each suggestion as accepted, skipped, overridden or pending."""
    inputs = InputTables(spark, sf_dir)
    pairs = review.extract_pairs(inputs["suggestion_replies"])
    return review.settle(pairs, inputs["review_decisions"])


def curate_names(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply reviewed name suggestions to the mappings and list unresolved titles."""
    inputs = InputTables(spark, sf_dir)
    workspace = open_workspace(spark, output_dir, lookups=inputs.lookups())
    return curation.curate_names(workspace, inputs["attendance"], inputs.review())


def curate_types(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply reviewed category suggestions to the session types and list unresolved titles."""
    inputs = InputTables(spark, sf_dir)
    workspace = open_workspace(spark, output_dir, lookups=inputs.lookups())
    return curation.curate_types(workspace, inputs["attendance"], inputs.review())


def restate_summary(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session summary, then update only the rows affected by review decisions."""
    inputs = InputTables(spark, sf_dir)
    history = inputs["attendance"]
    mappings = inputs.mappings()
    path = f"{resolve_output_folder(spark, output_dir)}/session_summary"
    summary_table = KeyedTable(spark, path, SESSIONS, SESSION_KEY)
    summary_table.overwrite(mapped_summary(history, mappings))
    revised_mappings = review.revise_mappings(mappings, apply_decisions(spark, sf_dir))
    return curation.restate_summary(summary_table, history, mappings, revised_mappings)


def suggest_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the most similar canonical title, or a new cleaned one, for each unmapped title."""
    return suggestions.suggest_names(
        unmapped_names(spark, sf_dir), InputTables(spark, sf_dir).types()
    )


def suggest_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the closest matching title's category, or ``Other``, for each uncategorised title."""
    titles = uncategorised_names(spark, sf_dir)
    return suggestions.suggest_types(titles, InputTables(spark, sf_dir).types())


def cluster_title_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the spelling variants of each club's titles to bootstrap a lookup table."""
    return suggestions.cluster_title_variants(InputTables(spark, sf_dir)["attendance"])


def approx_nearest_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match each unmapped title against the canonical titles of all clubs."""
    titles = unmapped_names(spark, sf_dir).select(*TITLE_KEY)
    return spelling.find_nearest_spelling(
        titles, InputTables(spark, sf_dir).types(), SPELLING_SIMILARITY_THRESHOLD
    )


def model_name_suggestions(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Request canonical titles from the language model configured on the Spark session.

    If ``spark.turnout.model.command`` is unset, the prompts are written but no model is called,
    and ``source`` is ``word_overlap`` for every row.
    """
    return model_suggestions.request_name_suggestions(
        open_workspace(spark, output_dir),
        unmapped_names(spark, sf_dir),
        InputTables(spark, sf_dir).types(),
        model_suggestions.get_configured_model(spark),
    )


def model_category_suggestions(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Request categories from the configured language model; see ``model_name_suggestions``."""
    return model_suggestions.request_category_suggestions(
        open_workspace(spark, output_dir),
        uncategorised_names(spark, sf_dir),
        InputTables(spark, sf_dir).types(),
        model_suggestions.get_configured_model(spark),
    )
