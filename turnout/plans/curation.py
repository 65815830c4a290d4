"""Apply reviewed suggestions to the lookup tables and restate previously published data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, equal_null, explode, lit, when

from turnout.cluster.parallel import run_together
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import semi_join
from turnout.operators import review as reviewing
from turnout.operators.lookups import (
    RAW_TITLE_KEY,
    Lookups,
    active_mappings,
    raw_titles,
    find_uncategorised_titles,
    unmapped_titles,
)
from turnout.operators.reconcile import mapped_summary
from turnout.plans.workspace import Workspace
from turnout.schemas import SESSION_KEY, TITLE_KEY
from turnout.sources.stored import KeyedTable


@dataclass(frozen=True)
class Review:
    """Replies from a suggestion service and their review decisions."""

    replies: DataFrame
    decisions: DataFrame


def read_replies(
    workspace: Workspace,
    replies: DataFrame,
    quarantine_report: str = "rejected_replies",
) -> DataFrame:
    """Extract key-value pairs from replies, quarantining those without a parseable object."""
    pairs = materialise(reviewing.extract_pairs(replies))
    workspace.report(quarantine_report, reviewing.rejected_replies(replies, pairs))
    return pairs


def _apply_review(workspace: Workspace, review: Review) -> DataFrame:
    return reviewing.settle(read_replies(workspace, review.replies), review.decisions)


def _with_open_titles(entries: DataFrame, titles: DataFrame) -> DataFrame:
    open_titles = titles.select(*TITLE_KEY).toDF(*entries.columns[:2])
    return entries.unionByName(
        open_titles.withColumn("origin", lit("open")), allowMissingColumns=True
    )


def curate_names(workspace: Workspace, history: DataFrame, review: Review) -> DataFrame:
    """Save the reviewed mappings and return them with any unmapped titles marked ``open``."""
    lookups = workspace.lookups()
    revised_mappings = materialise(
        reviewing.revise_mappings(lookups.mappings, _apply_review(workspace, review))
    )
    unmapped = unmapped_titles(history, Lookups(revised_mappings, lookups.types))
    _, open_titles = run_together(
        workspace.spark,
        lambda: workspace.mappings.save(revised_mappings),
        lambda: workspace.report("unmapped_titles", unmapped),
    )
    return _with_open_titles(revised_mappings, open_titles)


def curate_types(workspace: Workspace, history: DataFrame, review: Review) -> DataFrame:
    """Save the reviewed session types and return them with uncategorised titles marked ``open``."""
    lookups = workspace.lookups()
    revised_types = materialise(
        reviewing.revise_types(lookups.types, _apply_review(workspace, review))
    )
    uncategorised = find_uncategorised_titles(
        history, Lookups(lookups.mappings, revised_types)
    )
    _, open_titles = run_together(
        workspace.spark,
        lambda: workspace.types.save(revised_types),
        lambda: workspace.report("uncategorised_titles", uncategorised),
    )
    return _with_open_titles(revised_types, open_titles)


def revise_lookups(workspace: Workspace, review: Review, clubs: DataFrame) -> Lookups:
    """Apply the given clubs' decisions to both lookups and save them. Other clubs are unchanged."""
    reviewed = materialise(
        semi_join(_apply_review(workspace, review), clubs, ["club_id"])
    )
    lookups = workspace.lookups()
    saved_lookups = run_together(
        workspace.spark,
        lambda: workspace.mappings.save(
            reviewing.revise_mappings(lookups.mappings, reviewed)
        ),
        lambda: workspace.types.save(reviewing.revise_types(lookups.types, reviewed)),
    )
    return Lookups(*saved_lookups)


def _find_affected_titles(
    old_mappings: DataFrame, new_mappings: DataFrame
) -> DataFrame:
    """Return the published titles that gain or lose a raw title when the mappings change."""
    old_targets, new_targets = (
        active_mappings(mappings).select(
            *RAW_TITLE_KEY, col("parsed_session_name").alias(side)
        )
        for side, mappings in (("old", old_mappings), ("new", new_mappings))
    )
    remapped = old_targets.join(new_targets, list(RAW_TITLE_KEY), "full").filter(
        ~equal_null("old", "new")
    )
    target_titles = array(
        *[coalesce(side, "raw_session_name") for side in ("old", "new")]
    )
    return remapped.select("club_id", explode(target_titles).alias("session_name"))


def restate_summary(
    summary: KeyedTable,
    history: DataFrame,
    old_mappings: DataFrame,
    new_mappings: DataFrame,
) -> DataFrame:
    """Restate a stored session summary after a mapping change and return the changed rows.

    Only member rows for affected titles are re-aggregated, and only sessions that differ from the
    stored summary are upserted or deleted. This is idempotent: a second call finds no changes.
    """
    new_mappings = materialise(new_mappings)
    affected_titles = materialise(_find_affected_titles(old_mappings, new_mappings))
    mappings_by_target = new_mappings.withColumnRenamed(
        "parsed_session_name", "session_name"
    )
    source_titles = affected_titles.unionByName(
        raw_titles(semi_join(mappings_by_target, affected_titles, TITLE_KEY))
    )
    recomputed = mapped_summary(
        semi_join(history, source_titles, TITLE_KEY), new_mappings
    )

    old_summary = summary.read(scope=affected_titles).withColumnRenamed(
        "attended", "old_attended"
    )
    new_summary = semi_join(recomputed, affected_titles, TITLE_KEY)
    change_kind = (
        when(col("old_attended").isNull(), "insert")
        .when(col("attended").isNull(), "delete")
        .otherwise("update")
    )
    changes = materialise(
        old_summary.join(new_summary, [*SESSION_KEY, "session_day_of_week"], "full")
        .filter(~equal_null("old_attended", "attended"))
        .withColumn("change_kind", change_kind)
    )
    if not changes.isEmpty():
        summary.upsert(changes, deleted=col("change_kind") == "delete")
    return changes.select(
        *SESSION_KEY,
        "change_kind",
        "old_attended",
        col("attended").alias("new_attended")
    )
