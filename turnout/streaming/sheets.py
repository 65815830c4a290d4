"""Streaming jobs that process sheets. All of a sheet's cells are available before it arrives."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from turnout.cluster.parallel import run_together
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import anti_join, semi_join
from turnout.operators import reshape
from turnout.operators.lookups import Lookups
from turnout.operators.reconcile import marks_per_sheet, filter_past_sessions
from turnout.schemas import (
    ATTENDANCE_KEY,
    DATE,
    LONG,
    SESSION_KEY,
    STRING,
    TIMESTAMP,
    TITLE_KEY,
    make_schema,
)
from turnout.sources.stored import KeyedTable
from turnout.streaming.job import StreamJob

RECONCILED_HISTORY = make_schema(
    club_id=LONG,
    member_name=STRING,
    session_name=STRING,
    session_date=DATE,
    attended=LONG,
    export_month=DATE,
    sheet_id=LONG,
    sheet_count=LONG,
)
REVIEW_QUEUE = make_schema(
    club_id=LONG,
    session_name=STRING,
    first_sheet_id=LONG,
    first_seen_at=TIMESTAMP,
    sheet_count=LONG,
)


def _read_sheet_rows(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Read the rows of the given sheets in a single scan, pruned by their sheet ID range."""
    min_id, max_id = sheets.agg(F.min("sheet_id"), F.max("sheet_id")).first()
    cells_in_range = cells.filter(col("sheet_id").between(min_id, max_id))
    return materialise(
        reshape.rows_from_cells(semi_join(cells_in_range, sheets, ["sheet_id"]))
    )


def _build_first_and_count_aggs(*cols: str) -> list[Column]:
    """Build aggregates that take ``cols`` from the row that sorts first and sum ``sheet_count``."""
    first_aggs = [F.min(struct(*cols))[name].alias(name) for name in cols]
    return [*first_aggs, F.sum("sheet_count").alias("sheet_count")]


class ReconcileStream(StreamJob):
    """Maintains oldest-wins history; late-arriving older sheets correct it without a full refresh."""

    def __init__(
        self, spark: SparkSession, base_path: str, cells: DataFrame, run_date: date
    ):
        super().__init__(spark, base_path)
        self.cells = cells
        self.run_date = run_date
        self.history = KeyedTable(
            spark, f"{base_path}/history", RECONCILED_HISTORY, ATTENDANCE_KEY
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sheet_rows = _read_sheet_rows(batch_df, self.cells)
        attendance = marks_per_sheet(
            reshape.extract_member_rows(batch_df, sheet_rows), self.run_date
        )
        incoming = materialise(
            attendance.withColumn("sheet_count", lit(1)).select(
                RECONCILED_HISTORY.names
            )
        )
        affected_sessions = materialise(incoming.select(*SESSION_KEY).distinct())
        oldest_aggs = _build_first_and_count_aggs(
            "export_month", "sheet_id", "attended"
        )
        run_together(
            self.spark,
            lambda: self.history.accumulate(
                incoming, oldest_aggs, affected_sessions, batch_id
            ),
            lambda: self.quarantine(
                reshape.unusable_sheets(batch_df, sheet_rows), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.history.read()


class UnmappedTitleStream(StreamJob):
    """Maintains a review queue of incoming session titles that are missing from both lookups."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        cells: DataFrame,
        lookups: Lookups,
        run_date: date,
    ):
        super().__init__(spark, base_path)
        self.cells = cells
        self.lookups = lookups
        self.run_date = run_date
        self.queue = KeyedTable(
            spark, f"{base_path}/review_queue", REVIEW_QUEUE, TITLE_KEY
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        headers = _read_sheet_rows(
            batch_df, self.cells.filter(col("row_idx") < reshape.HEADER_ROWS)
        )
        session_columns = filter_past_sessions(
            reshape.extract_session_columns(headers), self.run_date
        )
        titles = (
            session_columns.select("sheet_id", "session_name")
            .distinct()
            .join(batch_df, "sheet_id")
        )
        unmapped_titles = anti_join(
            titles, self.lookups.known_titles(), TITLE_KEY
        ).select(
            *TITLE_KEY,
            col("sheet_id").alias("first_sheet_id"),
            col("arrived_at").alias("first_seen_at"),
            lit(1).alias("sheet_count"),
        )
        unmapped_titles = materialise(unmapped_titles)
        earliest_aggs = _build_first_and_count_aggs("first_seen_at", "first_sheet_id")
        self.queue.accumulate(
            unmapped_titles, earliest_aggs, unmapped_titles.select(*TITLE_KEY), batch_id
        )

    def result(self) -> DataFrame:
        return self.queue.read()
