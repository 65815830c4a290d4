"""Streaming ingestion that deduplicates by file name (first upload wins) and updates head counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    equal_null,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from turnout.cluster import filesystem
from turnout.cluster.parallel import run_together
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import anti_join, range_partition, join_lookup, semi_join
from turnout.functions.dates import weekday_name
from turnout.functions.file_names import EXPORT_PREFIX, name_status
from turnout.operators import reshape
from turnout.operators.catalog import ARRIVAL_ORDER, FILE_KEY, workbooks_only
from turnout.operators.lookups import map_titles
from turnout.operators.reconcile import CELL_ORDER, filter_past_sessions
from turnout.operators.screening import Screening, check_content
from turnout.schemas import (
    ATTENDANCE_KEY,
    DATE,
    LONG,
    SESSIONS,
    SESSION_KEY,
    STRING,
    TIMESTAMP,
    UPLOADS,
    extend_schema,
    make_schema,
)
from turnout.sources.stored import KeyedTable
from turnout.sources.tables import write_table
from turnout.sources.uploads import read_upload_folder
from turnout.sources.workbooks import decode_workbooks
from turnout.streaming.job import StreamJob

FIRST_UPLOADS = make_schema(
    club_id=LONG, file_name=STRING, arrived_at=TIMESTAMP, file_id=LONG, batch_id=LONG
)
ACCEPTED_FILES = extend_schema(UPLOADS, displaced_id=LONG)
RECONCILED_ATTENDANCE = make_schema(
    club_id=LONG,
    member_name=STRING,
    session_name=STRING,
    session_date=DATE,
    attended=LONG,
    arrived_at=TIMESTAMP,
    file_id=LONG,
)
HEAD_COUNTS = extend_schema(SESSIONS, row_count=LONG)


class WorkbookStream(StreamJob):
    """Ingests uploads into a history table (raw titles) and a summary table (mapped titles).

    Invalid files are quarantined without blocking the club's other files. Uploads may arrive out
    of order: if the earliest upload of a file name arrives late, the previously accepted one is
    retracted. Records it took precedence over may then apply, so each batch's accepted uploads are
    kept in an immutable directory and the club's later uploads are reprocessed. Otherwise, a batch
    decodes only its own files, reads only their sessions from the history, and writes only
    changed rows.

    If ``run_date`` is omitted, as suits a long-running stream, each upload's arrival date is used
    as its cutoff.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        mappings: DataFrame,
        run_date: date | None = None,
        prefix: str = EXPORT_PREFIX,
    ):
        super().__init__(spark, base_path)
        self.mappings = mappings
        self.run_date = run_date or to_date("arrived_at")
        self.prefix = prefix
        self.uploads = KeyedTable(
            spark, f"{base_path}/uploads", FIRST_UPLOADS, FILE_KEY
        )
        self.history = KeyedTable(
            spark, f"{base_path}/history", RECONCILED_ATTENDANCE, ATTENDANCE_KEY
        )
        session_key = (*SESSION_KEY, "session_day_of_week")
        self.summary = KeyedTable(
            spark, f"{base_path}/summary", HEAD_COUNTS, session_key
        )

    def watch(
        self,
        upload_path: str,
        club_id: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume polling an upload directory, either once or every ``trigger_interval``.

        Spark's file source skips empty files and names that start with ``_`` or ``.``, so each
        micro-batch lists the directory on the executors and reads the files not yet recorded.
        """

        def ingest_new_uploads(_tick: DataFrame, batch_id: int) -> None:
            uploads = workbooks_only(
                read_upload_folder(self.spark, upload_path, club_id)
            )
            new_uploads = anti_join(
                uploads, self.uploads.read(before=batch_id), FILE_KEY
            )
            is_replay = filesystem.is_write_complete(
                self.spark, self._files_of(batch_id)
            )
            if is_replay or not new_uploads.isEmpty():
                self.apply_batch(new_uploads, batch_id)

        ticks = self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        return self._launch(ticks, ingest_new_uploads, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return workbooks_only(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted = self._admit(batch_df, batch_id)
        replacements = accepted.filter(col("displaced_id").isNotNull())
        to_read = accepted
        if not replacements.isEmpty():
            to_read = accepted.unionByName(self._covered_files(replacements, batch_id))
        files = to_read.withColumn("status", name_status(col("file_name"), self.prefix))
        sheet_rows = materialise(
            decode_workbooks(files.filter("status = 'ok'")).drop("types")
        )
        files = materialise(files.drop("file_bytes").distinct())
        checked_files = check_content(
            semi_join(files, accepted, ["file_id"]), sheet_rows
        )
        changes, _ = run_together(
            self.spark,
            lambda: materialise(
                self._changed_marks(files, sheet_rows, replacements, batch_id)
            ),
            lambda: self.quarantine(
                Screening(checked_files, sheet_rows).faults.distinct(), batch_id
            ),
        )
        updates = changes.select(*ATTENDANCE_KEY, "new.*").select(
            RECONCILED_ATTENDANCE.names
        )
        updates, is_retracted = (
            range_partition(updates, ATTENDANCE_KEY),
            col("file_id").isNull(),
        )
        run_together(
            self.spark,
            lambda: self.history.upsert(
                updates, batch_id, deleted=is_retracted, ranged=True
            ),
            lambda: self._adjust_summary(changes, batch_id),
        )

    def result(self) -> DataFrame:
        return self.summary.read()

    def _admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's uploads that are now the earliest for their file name."""
        batch_path = self._files_of(batch_id)
        if not filesystem.is_write_complete(self.spark, batch_path):
            incoming = batch_df.select(*FILE_KEY, *ARRIVAL_ORDER)
            existing = self.uploads.read(
                before=batch_id, scope=batch_df.select(*FILE_KEY)
            )
            existing = existing.select(
                *incoming.columns, col("file_id").alias("displaced_id")
            )
            first_file_id = F.min(struct(*ARRIVAL_ORDER))["file_id"].alias("file_id")
            by_file_key = existing.unionByName(
                incoming, allowMissingColumns=True
            ).groupBy(*FILE_KEY)
            first_uploads = by_file_key.agg(
                first_file_id, F.max("displaced_id").alias("displaced_id")
            )
            new_first_uploads = materialise(
                first_uploads.filter(~equal_null("file_id", "displaced_id"))
            )
            write_table(
                join_lookup(
                    batch_df, new_first_uploads, ["file_id", *FILE_KEY], "inner"
                ),
                batch_path,
            )
        accepted = self.spark.read.schema(ACCEPTED_FILES).parquet(batch_path)
        entries = accepted.withColumn("batch_id", lit(batch_id)).select(
            FIRST_UPLOADS.names
        )
        self.uploads.upsert(entries.distinct(), batch_id)
        return accepted

    def _files_of(self, batch_id: int) -> str:
        return f"{self.folder}/files/{batch_id:010d}"

    def _covered_files(self, replacements: DataFrame, batch_id: int) -> DataFrame:
        """Return prior batches' files to reprocess after a retraction: the club's later uploads."""
        cutoffs = replacements.groupBy("club_id").agg(
            F.min("arrived_at").alias("since")
        )
        active_uploads = self.uploads.read(
            before=batch_id + 1, scope=replacements.select("club_id")
        )
        later_uploads = join_lookup(active_uploads, cutoffs, ["club_id"]).filter(
            "arrived_at >= since"
        )
        later_uploads = materialise(later_uploads.filter(col("batch_id") < batch_id))
        batch_ids = later_uploads.agg(collect_set("batch_id")).first()[0] or [batch_id]
        stored_files = self.spark.read.schema(ACCEPTED_FILES).parquet(
            *map(self._files_of, batch_ids)
        )
        return semi_join(stored_files, later_uploads, ["file_id"])

    def _changed_marks(
        self,
        files: DataFrame,
        sheet_rows: DataFrame,
        replacements: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return keys whose reconciled record changed, with nullable ``old`` and ``new`` values."""
        sheets = files.select(
            col("file_id").alias("sheet_id"), "club_id", *ARRIVAL_ORDER
        )
        incoming = filter_past_sessions(reshape.tidy(sheets, sheet_rows), self.run_date)
        retracted = replacements.select(
            col("displaced_id").alias("file_id"), lit(True).alias("withdrawn")
        )
        scope = (
            reshape.extract_session_columns(sheet_rows)
            .join(sheets, "sheet_id")
            .select(*SESSION_KEY)
        )
        if not replacements.isEmpty():
            club_history = self.history.read(
                before=batch_id, scope=replacements.select("club_id")
            )
            scope = scope.union(
                semi_join(club_history, retracted, ["file_id"]).select(*SESSION_KEY)
            )
        existing = self.history.read(
            before=batch_id, scope=materialise(scope.distinct())
        )
        existing = join_lookup(existing, retracted, ["file_id"]).withColumn(
            "stored", lit(True)
        )
        candidates = existing.unionByName(incoming, allowMissingColumns=True)
        record = struct(*ARRIVAL_ORDER, *CELL_ORDER, "attended")
        candidates = range_partition(candidates, ATTENDANCE_KEY)
        reconciled = candidates.groupBy(*ATTENDANCE_KEY).agg(
            F.min(when(col("stored"), record)).alias("old"),
            F.min(when(col("withdrawn").isNull(), record)).alias("new"),
        )
        return reconciled.filter(~equal_null("old.file_id", "new.file_id"))

    def _adjust_summary(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the deltas between old and new attendance records to the stored head counts."""
        deltas = changes.groupBy(*SESSION_KEY).agg(
            F.sum(zeroifnull("new.attended") - zeroifnull("old.attended")).alias(
                "attended"
            ),
            (count("new.file_id") - count("old.file_id")).alias("row_count"),
        )
        with_weekday = deltas.withColumn(
            "session_day_of_week", weekday_name("session_date")
        )
        sessions = materialise(map_titles(with_weekday, self.mappings))
        self.summary.accumulate(
            sessions,
            [F.sum(name).alias(name) for name in ("attended", "row_count")],
            sessions.select("club_id", "session_date"),
            batch_id,
            deleted=col("row_count") == 0,
        )
