"""The folder that stores the output and state of the ingest and curation jobs.

==================  =====================================================================
``history/``        member rows for all clubs, with raw and published titles (Parquet)
``ledger/``         names of the workbooks ingested into the history (Parquet)
``detail/``         published member rows (pipe-delimited text)
``summary/``        published attendance counts (pipe-delimited text)
``name_mappings``   title mappings (CSV file or folder)
``session_types``   session types (CSV file or folder)
``lookup_copies/``  snapshots of every saved version of both lookups (Parquet)
``reports/``        the last run's rejected files and replies, and unresolved titles (Parquet)
==================  =====================================================================
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from turnout.cluster import filesystem
from turnout.cluster.bundles import bundle
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import anti_join
from turnout.operators.lookups import (
    Lookups,
    map_titles,
    mappings_in_force,
    types_in_force,
)
from turnout.operators.reconcile import BUNDLE_KEY
from turnout.schemas import ATTENDANCE, BOOLEAN, LEDGER, LONG, STRING, extend_schema
from turnout.sources.delimited import (
    DETAIL_FORMAT,
    MAPPINGS_FORMAT,
    SUMMARY_FORMAT,
    TYPES_FORMAT,
    TextFormat,
)
from turnout.sources.stored import BundledTable, StoredTable
from turnout.sources.tables import write_table

# ``session_name`` is the last published title; ``file_id`` identifies the source workbook.
# Rows imported from an external table stay unpublished until their club's first run.
HISTORY = extend_schema(
    ATTENDANCE, raw_session_name=STRING, file_id=LONG, is_published=BOOLEAN
)
_HISTORY_BUNDLE_KEY = (
    "club_id",
    "raw_session_name",
    "session_name",
    "member_name",
    "is_published",
)


def to_history_bundles(attendance: DataFrame, mappings: DataFrame) -> DataFrame:
    """Convert external member rows with raw titles into history bundles."""
    import_defaults = {"file_id": lit(None).cast(LONG), "is_published": lit(False)}
    bundles = bundle(attendance.select(ATTENDANCE.names), BUNDLE_KEY)
    return map_titles(bundles, mappings).withColumns(import_defaults)


def with_raw_titles(history: DataFrame) -> DataFrame:
    """Return history rows with ``session_name`` restored to the raw exported title."""
    return history.drop("session_name").withColumnRenamed(
        "raw_session_name", "session_name"
    )


class LookupFile:
    """A text lookup table that is edited by users and rewritten by jobs.

    A save writes a snapshot, a begin marker, the text and then an end marker. While a save is
    incomplete, reads use the snapshot because the text may be partially written. Otherwise a
    missing file is treated as empty.
    """

    def __init__(
        self,
        copies: StoredTable,
        path: str,
        text_format: TextFormat,
        resolve_entries: Callable[[DataFrame], DataFrame],
    ):
        self._copies = copies
        self._text = replace(text_format, keeps_empty_text=True)
        self._in_force = resolve_entries
        self.path = path

    def read(self) -> DataFrame:
        """Return the currently effective entries. Later edits and saves do not affect them."""
        spark, markers = self._copies.spark, self._notes()
        is_save_incomplete = bool(markers) and markers[-1].endswith("begun")
        is_unsaved = not markers and not filesystem.exists(spark, self.path)
        if (
            is_save_incomplete
            or is_unsaved
            or filesystem.exists(spark, f"{self.path}/_temporary")
        ):
            return self._copies.read()
        return materialise(self._in_force(self._text.read_lines(spark, self.path)))

    def save(self, entries: DataFrame) -> DataFrame:
        """Overwrite the lookup and return the stored entries."""
        self._copies.overwrite(entries)
        snapshot = self._copies.read()
        self._note("begun")
        self._text.write(snapshot, self.path)
        self._note("ended")
        return snapshot

    def take_over(self, path: str, club_id: int) -> None:
        """Replace a club's entries with those from a single-club file (no ``club_id`` column)."""
        spark = self._copies.spark
        entries = self._in_force(self._text.read_lines(spark, path, club_id))
        self.save(anti_join(self.read(), entries, ["club_id"]).unionByName(entries))

    def _notes(self) -> list[str]:
        names = filesystem.list_names(self._copies.spark, f"{self._copies.path}/saves")
        return [name for name in names if name.endswith(("begun", "ended"))]

    def _note(self, event: str) -> None:
        marker_name = f"{len(self._notes()):010d}-{event}"
        filesystem.write_text(
            self._copies.spark, f"{self._copies.path}/saves/{marker_name}", ""
        )


class Workspace:
    """An output folder in which missing tables are treated as empty.

    ``attendance``, ``ledger`` and ``lookups`` are optional external seed tables. Each is used
    until the workspace has written its own version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        attendance: DataFrame | None = None,
        ledger: DataFrame | None = None,
        lookups: Lookups | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.detail_path = f"{folder}/detail"
        self.summary_path = f"{folder}/summary"
        self.mappings = self._lookup_file(
            "name_mappings",
            MAPPINGS_FORMAT,
            mappings_in_force,
            lookups and lookups.mappings,
        )
        self.types = self._lookup_file(
            "session_types", TYPES_FORMAT, types_in_force, lookups and lookups.types
        )
        seed_history = (
            None
            if attendance is None
            else to_history_bundles(attendance, self.mappings.read())
        )
        self.history = BundledTable(
            spark, f"{folder}/history", HISTORY, _HISTORY_BUNDLE_KEY, seed_history
        )
        self.ledger = StoredTable(spark, f"{folder}/ledger", LEDGER, ledger)

    def lookups(self) -> Lookups:
        """Read the currently effective title mappings and session types."""
        return Lookups(self.mappings.read(), self.types.read())

    def read_detail(self) -> DataFrame:
        """Read the published member rows."""
        return DETAIL_FORMAT.read(self.spark, self.detail_path)

    def read_summary(self) -> DataFrame:
        """Read the published attendance counts.

        Titles are never null, so an empty title field is read as an empty string.
        """
        return SUMMARY_FORMAT.read(self.spark, self.summary_path).fillna(
            {"session_name": ""}
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named report and return the written data."""
        return write_table(df, f"{self.folder}/reports/{name}")

    def _lookup_file(
        self,
        name: str,
        text_format: TextFormat,
        resolve_entries: Callable[[DataFrame], DataFrame],
        seed_entries: DataFrame | None,
    ) -> LookupFile:
        snapshots_path = f"{self.folder}/lookup_copies/{name}"
        snapshots = StoredTable(
            self.spark, snapshots_path, text_format.schema, seed_entries
        )
        return LookupFile(
            snapshots, f"{self.folder}/{name}", text_format, resolve_entries
        )
