"""Jobs that reshape, reconcile and audit exports delivered as cell grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from turnout.operators import export_audits, reconcile, reshape, retitling
from turnout.queries.inputs import InputTables, open_workspace, resolve_output_folder
from turnout.schemas import ATTENDANCE, STRING, extend_schema
from turnout.sources.stored import StoredTable


def session_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each sheet's session columns, with start time, weekday and cleaned title."""
    return reshape.extract_session_columns(InputTables(spark, sf_dir).sheet_rows())


def member_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each sheet's member rows, excluding headers, rows without a name and the footer."""
    members = InputTables(spark, sf_dir).members()
    return members.select(
        "sheet_id", "row_idx", "club_id", "export_month", "member_name"
    )


def tidy_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot to one row per sheet, member and session column; report sheets that yield no rows."""
    inputs = InputTables(spark, sf_dir)
    unusable_sheets = reshape.unusable_sheets(inputs["sheets"], inputs.sheet_rows())
    open_workspace(spark, output_dir).report("unusable_sheets", unusable_sheets)
    return inputs.tidy().select("sheet_id", "row_idx", "col_idx", *ATTENDANCE.names)


def combine_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each club's sheets into one history of past sessions, preferring the oldest."""
    return reconcile.combine_exports(InputTables(spark, sf_dir).ranked_marks())


def merge_existing(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the sheets into the stored history, preserving existing marks; return the result."""
    inputs = InputTables(spark, sf_dir)
    history_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/merged_history",
        extend_schema(ATTENDANCE, origin=STRING),
        inputs["attendance"].withColumn("origin", lit("stored")),
    )
    existing = history_table.read()
    incoming = inputs.ranked_marks()
    merged = reconcile.merge_history(
        existing, incoming, inputs.run_date, "source_order"
    )
    history_table.overwrite(merged, ranged=True)
    return history_table.read()


def replay_timely_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the history as if each sheet had been processed on its arrival date."""
    return reconcile.replay_timely_runs(InputTables(spark, sf_dir).tidy())


def refresh_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find head counts that a full refresh would change due to late sheets or provisional marks."""
    inputs = InputTables(spark, sf_dir)
    return export_audits.refresh_drift(inputs.tidy(), inputs.run_date)


def roster_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find members who joined, left or rejoined between each club's successive monthly sheets."""
    return export_audits.roster_changes(InputTables(spark, sf_dir).members())


def overlap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each club's export rows into future-dated, overlapping and retained rows."""
    inputs = InputTables(spark, sf_dir)
    return export_audits.audit_overlap(inputs["sheets"], inputs.tidy(), inputs.run_date)


def export_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find marks that conflict across a club's sheets; reconciliation ignores these corrections."""
    inputs = InputTables(spark, sf_dir)
    return export_audits.export_conflicts(inputs.members(), inputs.run_date)


def collapsed_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find attendance lost to duplicate keys in a sheet: same-name members or same-day sessions."""
    return export_audits.collapsed_keys(InputTables(spark, sf_dir).members())


def retitled_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sessions retitled between sheets and the members double-counted as a result."""
    inputs = InputTables(spark, sf_dir)
    tables = inputs["sheets"], inputs.sheet_rows(), inputs.mappings()
    return retitling.retitled_sessions(*tables, inputs.run_date)


def mark_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct raw attendance marks across all clubs and their parsed numeric values."""
    return export_audits.audit_marks(InputTables(spark, sf_dir).members())
