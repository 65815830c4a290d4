"""Jobs on the member-level attendance history: publishing, quality checks and member statistics."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import history_audits, members, rivals
from turnout.operators.reconcile import mapped_summary
from turnout.plans import club_publishing
from turnout.queries.inputs import InputTables, open_workspace, resolve_output_folder
from turnout.sources.delimited import DETAIL_FORMAT, SUMMARY_FORMAT


def publish_detail(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the attendance history as sorted pipe-delimited text and read it back."""
    workspace = open_workspace(spark, output_dir)
    DETAIL_FORMAT.write(InputTables(spark, sf_dir)["attendance"], workspace.detail_path)
    return workspace.read_detail()


def publish_summary(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write session head counts with mapped titles as delimited text and read them back."""
    inputs = InputTables(spark, sf_dir)
    workspace = open_workspace(spark, output_dir)
    summary = mapped_summary(inputs["attendance"], inputs.mappings())
    SUMMARY_FORMAT.write(summary.filter("session_name <> ''"), workspace.summary_path)
    return workspace.read_summary()


def publish_club_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-club detail, summary, mapping and type files and return their records."""
    inputs = InputTables(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    club_ids = inputs["attendance"].select("club_id")
    for lookup_name in ("name_mappings", "session_types"):
        club_ids = club_ids.union(inputs[lookup_name].select("club_id"))
    return club_publishing.publish_club_files(
        inputs["attendance"], inputs.lookups(), folder, club_ids
    )


def quality_checks(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail data quality rules and report violations per club and rule."""
    inputs = InputTables(spark, sf_dir)
    history = inputs["attendance"]
    run_date = inputs.run_date
    violations = history_audits.offending_rows(history, run_date)
    quarantined = open_workspace(spark, output_dir).report("offending_rows", violations)
    return history_audits.quality_report(history, quarantined, run_date)


def attendance_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's row, member, session and attendance counts and its date range."""
    return history_audits.attendance_profile(InputTables(spark, sf_dir)["attendance"])


def incomplete_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find members with missing session rows, distinguishing data gaps from non-membership."""
    return history_audits.incomplete_members(InputTables(spark, sf_dir)["attendance"])


def alias_double_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find published head counts that double-count a member due to aliases or a duplicate load."""
    inputs = InputTables(spark, sf_dir)
    return history_audits.alias_double_counts(inputs["attendance"], inputs.mappings())


def top_attenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's top ten members by attendance."""
    return members.top_attenders(InputTables(spark, sf_dir)["attendance"])


def session_roster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the attendees and head count for each session."""
    return members.session_roster(InputTables(spark, sf_dir)["attendance"])


def member_category_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each member's attendance by category."""
    inputs = InputTables(spark, sf_dir)
    return members.member_category_mix(inputs["attendance"], inputs.lookups())


def member_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new members."""
    inputs = InputTables(spark, sf_dir)
    return members.member_retention(inputs["attendance"], inputs.run_date)


def competing_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each series' head counts in weeks with and without its closest competing series."""
    inputs = InputTables(spark, sf_dir)
    return rivals.competing_series(
        inputs["attendance"], inputs.lookups(), inputs.run_date
    )


def approx_active_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct attendees by month, by year and overall, per club and across clubs."""
    return members.approx_active_members(InputTables(spark, sf_dir)["attendance"])
