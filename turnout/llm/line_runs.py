"""Incremental index of line hashes, stored as levels of sorted runs like an LSM tree.

Each batch of documents adds one run at level 0, and every ``fanout`` runs at a level are compacted
into one at the next, so a batch is joined against a logarithmic number of runs. A run is a Parquet
table bucketed and sorted by hash, so a batch can be merged against it without reshuffling the run.

A run's folder name encodes its level and batch range, and the run is visible only once fully
written. Runs are immutable, so a job interrupted at any point can simply be restarted. Cleanup of
runs superseded by compaction is left to a retention policy.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr
from pyspark.sql.types import StructType

from turnout.cluster import filesystem
from turnout.sources.tables import empty_table

_ENTRY_SCHEMA = "line_hash binary, n_docs long, keeper long"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)")


class Run(NamedTuple):
    """A sorted run that covers the batches ``first`` to ``last``."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's folder name."""
        return (
            f"level{self.level}-batches{self.first}-{self.last}-buckets{self.buckets}"
        )


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    older = older.toDF("line_hash", "older_docs", "older_keeper").hint("merge")
    return newer.join(older, "line_hash", "full").selectExpr(
        "line_hash",
        "coalesce(n_docs, 0) + coalesce(older_docs, 0) as n_docs",
        "greatest(keeper, older_keeper) as keeper",
    )


class LineFrequencyIndex:
    """Tracks lines that occur in at least ``min_docs`` documents, and each one's largest doc id.

    Always use the same ``min_docs`` for a folder, because counting stops once a line reaches it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 3, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs")
        self.spark = spark
        self.folder = folder
        self.min_docs = min_docs
        self.fanout = fanout

    def runs(self) -> list[Run]:
        """Return the fully written runs not superseded by compaction, oldest first."""
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, filesystem.list_names(self.spark, self.folder)
        )
        all_runs = [Run(*map(int, match.groups())) for match in matches if match]
        active_runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = active_runs and run.last <= active_runs[-1].last
            if not is_superseded and filesystem.is_write_complete(
                self.spark, self._path(run)
            ):
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Ingest the ``doc_id`` and ``line_hash`` rows of a batch of new documents.

        Batch ids must increase, and replaying an ingested batch id is a no-op. Document ids may
        arrive in any order. An entry is skipped if an existing run shows that its line is already
        common and is kept by a larger document id.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            new_run = Run(
                0, batch_id, batch_id, runs[-1].buckets if runs else shuffle_partitions
            )
            entries = lines.groupBy("line_hash").agg(
                count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").alias("keeper"),
            )
            self._write(
                new_run, self.news(entries.repartition(new_run.buckets, "line_hash"))
            )
        self._compact()

    def news(self, entries: DataFrame) -> DataFrame:
        """Drop entries that cannot change the result, using a sort-merge anti join per run."""
        for run in self.runs():
            common = self._read(run).filter(col("n_docs") >= self.min_docs)
            known = common.selectExpr(
                "line_hash as known_hash", "keeper as known_keeper"
            )
            is_redundant = expr("line_hash = known_hash and keeper <= known_keeper")
            entries = entries.join(known.hint("merge"), is_redundant, "left_anti")
        return entries

    def common_lines(self) -> DataFrame:
        """Return each common line's ``line_hash`` and ``keeper``, the document that retains it."""
        merged = self._merged(self.runs())
        return merged.filter(col("n_docs") >= self.min_docs).select(
            "line_hash", "keeper"
        )

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self.fanout :]
            if (
                len(latest_runs) < self.fanout
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            run = latest_runs[-1]._replace(
                level=latest_runs[0].level + 1, first=latest_runs[0].first
            )
            self._write(
                run, self._merged(latest_runs).repartition(run.buckets, "line_hash")
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Merge the runs from smallest to largest, so that the largest is never shuffled.

        A union followed by a groupBy would give wrong results, because Spark 4.1 treats a union of
        bucketed scans as bucketed.
        """
        if not runs:
            return empty_table(self.spark, StructType.fromDDL(_ENTRY_SCHEMA))
        return reduce(_merge_runs, map(self._read, reversed(runs)))

    def _path(self, run: Run) -> str:
        return filesystem.full_uri(self.spark, f"{self.folder}/{run.name}")

    # Spark stores bucketing metadata only in its catalog, so both methods below temporarily
    # register an external table. Dropping it does not delete the files.

    def _write(self, run: Run, entries: DataFrame) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        staging_path = filesystem.full_uri(self.spark, f"{self.folder}/draft-{table}")
        entries = entries.withColumn("keeper", col("keeper").cast("long"))
        writer = entries.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table, format="parquet", path=staging_path)
        self.spark.sql(f"drop table {table}")
        filesystem.move(self.spark, staging_path, self._path(run))

    def _read(self, run: Run) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"create table {table} ({_ENTRY_SCHEMA}) using parquet clustered by (line_hash)"
            f" sorted by (line_hash) into {run.buckets} buckets location :path",
            {"path": self._path(run)},
        )
        entries = self.spark.table(table)
        self.spark.sql(f"drop table {table}")
        return entries
