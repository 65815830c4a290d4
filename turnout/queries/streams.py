"""Streaming jobs that backfill from a full input table and return the result."""

from pyspark.sql import DataFrame, SparkSession

from turnout.queries.inputs import InputTables, resolve_output_folder
from turnout.streaming.decisions import LookupStream
from turnout.streaming.sheets import ReconcileStream, UnmappedTitleStream
from turnout.streaming.summaries import HeadCountStream, MonthlyTrendStream
from turnout.streaming.workbooks import WorkbookStream


def ingest_stream(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all workbooks, deduplicated by file name, and return the session head counts."""
    inputs = InputTables(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = WorkbookStream(spark, folder, inputs.mappings(), inputs.run_date)
    return job.backfill(inputs["export_files"])


def stream_head_counts(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all attendance rows and return the categorised session head counts."""
    inputs = InputTables(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = HeadCountStream(spark, folder, inputs.lookups(), inputs.run_date)
    return job.backfill(inputs["attendance"])


def stream_monthly_trend(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all head counts and return the dashboard's monthly means."""
    inputs = InputTables(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    return MonthlyTrendStream(spark, folder, inputs.types()).backfill(
        inputs["session_counts"]
    )


def stream_reconcile(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all sheets in any order and return the history; the oldest sheet takes precedence."""
    inputs = InputTables(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = ReconcileStream(spark, folder, inputs["sheet_cells"], inputs.run_date)
    return job.backfill(inputs["sheets"])


def stream_unmapped_names(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all sheets and return the review queue of unmapped titles."""
    inputs = InputTables(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    cells = inputs["sheet_cells"]
    job = UnmappedTitleStream(spark, folder, cells, inputs.lookups(), inputs.run_date)
    return job.backfill(inputs["sheets"])


def stream_lookup_upserts(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all review decisions as upserts and return both updated lookup tables."""
    inputs = InputTables(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = LookupStream(spark, folder, inputs["suggestion_replies"], inputs.lookups())
    return job.backfill(inputs["review_decisions"])
