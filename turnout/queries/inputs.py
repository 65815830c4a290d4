"""Input table access and shared defaults for the built-in jobs."""

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from turnout.cluster.scratch import new_scratch_path
from turnout.operators import reconcile, reshape, trends
from turnout.operators.lookups import (
    Lookups,
    categorise,
    mappings_in_force,
    types_in_force,
)
from turnout.plans.curation import Review
from turnout.plans.workspace import Workspace
from turnout.sources.tables import read_table

RUN_DATE_SETTING = "spark.turnout.runDate"
RUN_DATE_VARIABLE = "TURNOUT_RUN_DATE"


class InputTables:
    """Reads input tables by name, e.g. ``inputs["attendance"]``, and builds derived DataFrames."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.folder, table_name)

    @property
    def run_date(self) -> date:
        """The date from ``spark.turnout.runDate``, then ``TURNOUT_RUN_DATE``; defaults to today."""
        configured_date = self.spark.conf.get(RUN_DATE_SETTING, None) or os.environ.get(
            RUN_DATE_VARIABLE
        )
        return date.fromisoformat(configured_date) if configured_date else date.today()

    def mappings(self) -> DataFrame:
        """Return the effective title mappings."""
        return mappings_in_force(self["name_mappings"])

    def types(self) -> DataFrame:
        """Return the effective session types."""
        return types_in_force(self["session_types"])

    def lookups(self) -> Lookups:
        """Return the effective title mappings and session types."""
        return Lookups(self.mappings(), self.types())

    def review(self) -> Review:
        """Return the suggestion replies and their review decisions."""
        return Review(self["suggestion_replies"], self["review_decisions"])

    def sheet_rows(self) -> DataFrame:
        """Group the sheet cells into rows."""
        return reshape.rows_from_cells(self["sheet_cells"])

    def members(self) -> DataFrame:
        """Extract the member rows from the sheets."""
        return reshape.extract_member_rows(self["sheets"], self.sheet_rows())

    def tidy(self) -> DataFrame:
        """Unpivot the sheets to long format."""
        return reshape.tidy(self["sheets"], self.sheet_rows())

    def ranked_marks(self) -> DataFrame:
        """Return each sheet's marks per key for past sessions, with sheets ranked oldest first."""
        return reconcile.ranked_sheet_marks(
            self["sheets"], self.sheet_rows(), self.run_date
        )

    def sessions(self) -> DataFrame:
        """Return the session head counts with their categories."""
        return categorise(self["session_counts"], self.types())

    def series_totals(self, period: str = "month") -> DataFrame:
        """Sum the session head counts by series and period (month or year)."""
        return trends.series_totals(self["session_counts"], self.types(), period)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if it is not set."""
    return output_dir or new_scratch_path(spark, "output")


def open_workspace(
    spark: SparkSession, output_dir: str | None, **initial_tables
) -> Workspace:
    """Open a workspace in ``output_dir`` or a scratch folder, seeded with ``initial_tables``."""
    return Workspace(spark, resolve_output_folder(spark, output_dir), **initial_tables)
