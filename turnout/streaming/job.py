"""Base class for streaming jobs, covering startup, checkpoint recovery and backfills.

Jobs do not use watermarks because late data is always accepted. Each micro-batch writes to its
stored tables with its batch ID as the version, and reads them as they were before that version.
Replays are therefore idempotent: after a restart, a batch applies only its missing updates.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from turnout.cluster import filesystem
from turnout.cluster.scratch import scratch_scope
from turnout.sources.tables import write_table

# Spark limits the files per task, so this bounds rows per task regardless of compression ratio.
_ROWS_PER_FILE = 200_000


class StreamJob(ABC):
    """A streaming job that maintains stored tables and its checkpoint under ``base_path``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``apply_batch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it stops once caught up."""
        return self._launch(self.prepare(stream_df), self.apply_batch, trigger_interval)

    def backfill(
        self, df: DataFrame, name: str = "backfill", deliveries: int = 3
    ) -> DataFrame:
        """Stream an entire table through the job and return the result.

        Rows are split into ``deliveries`` chunks in no particular order and moved into the job's
        ``inbox`` directory. The query stops after each chunk and resumes from its checkpoint for
        the next. Rerunning a backfill with the same ``name`` processes only the remaining data.
        """
        spark = self.spark
        inbox_path = f"{self.folder}/inbox"
        staging_path = f"{self.folder}/staging/{name}"

        def process_available() -> None:
            stream_df = spark.readStream.schema(df.schema).parquet(
                inbox_path, recursiveFileLookup=True
            )
            self.start(stream_df).awaitTermination()

        def read_staged(chunk_dir: str) -> DataFrame:
            return spark.read.schema(df.schema).parquet(f"{staging_path}/{chunk_dir}")

        if filesystem.list_names(spark, f"{inbox_path}/{name}"):
            process_available()
        else:
            df.limit(0).write.mode("overwrite").parquet(staging_path)
            # Write chunks separately: partitionBy would sort each task's entire input by chunk.
            chunk_expr = pmod(xxhash64(*df.columns), deliveries)
            for chunk_id in range(deliveries):
                writer = df.filter(chunk_expr == chunk_id).write.mode("overwrite")
                writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE)
                writer.parquet(f"{staging_path}/delivery={chunk_id}")
        for chunk_dir in filesystem.list_names(spark, staging_path):
            if (
                chunk_dir.startswith("delivery=")
                and not read_staged(chunk_dir).isEmpty()
            ):
                filesystem.move(
                    spark,
                    f"{staging_path}/{chunk_dir}",
                    f"{inbox_path}/{name}/{chunk_dir}",
                )
                process_available()
        return self.result()

    def quarantine(self, invalid_df: DataFrame, batch_id: int) -> None:
        """Quarantine a batch's invalid rows. Replays overwrite them rather than appending."""
        write_table(invalid_df, f"{self.folder}/quarantine/batch_id={batch_id}")

    def quarantined(self) -> DataFrame:
        """Return all quarantined rows with their ``batch_id``."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def _launch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        trigger_interval: str | None,
    ) -> StreamingQuery:
        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_fn(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
