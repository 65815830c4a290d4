"""Versioned Parquet tables whose update cost scales with the number of affected clubs.

Tables are partitioned into club groups (ranges of consecutive club IDs). Plain Parquet cannot be
safely modified in place, so each update writes its groups to a new versioned directory, followed
by a small manifest mapping each group to its directories. Writing the manifest commits the update:
failed updates are invisible to readers, and retries of a committed version are skipped. No files
are deleted; directories not referenced by the last two manifests can be cleaned up by a retention
policy. Each table supports a single writer.
"""

import json
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, collect_set, lit, max_by
from pyspark.sql.types import StructType

from turnout.cluster import filesystem
from turnout.cluster.bundles import bundle, unbundle, unbundle_range_partitioned
from turnout.cluster.scratch import releasing_shuffles
from turnout.cluster.skew import range_partition, semi_join
from turnout.schemas import BOOLEAN, DATE, LONG, extend_schema
from turnout.sources.tables import (
    CLUB_GROUP,
    club_group,
    empty_table,
    collect_club_groups,
    exclude_clubs,
)

_NO_VERSION = -1
# With at most this many tasks, writing one file per task per group is cheaper than a shuffle.
_FEW_WRITERS = 16
# Bytes of stored member rows needed to keep one core busy for several tasks.
_SHARE_BYTES_PER_CORE = 3 << 20

# Manifest mapping each club group to the versioned directories that contain its rows.
Listing = dict[str, list[str]]


class StoredTable:
    """A versioned table that is updated by overwriting entire club group partitions.

    Reads fall back to ``initial_df`` until the first update, which uses it as the starting state.
    Pass ``ranged=True`` when an update is already range-partitioned by club to write it without
    another shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._file_schema = schema
        self._initial = initial_df

    def read(self, groups: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given club groups."""
        return self._scan(self._listing()[1], groups)

    def shares(self, groups: Collection[str]) -> Iterator[set[str]]:
        """Yield the groups in chunks, closing each once it has enough data to occupy all cores."""
        manifest = self._listing()[1] or {}
        target_bytes = (
            _SHARE_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        chunk, chunk_bytes = set(), 0
        for group in sorted(groups):
            chunk.add(group)
            for dir_name in manifest.get(group, ()):
                chunk_bytes += filesystem.folder_bytes(
                    self.spark, self._folder(dir_name, group)
                )
            if chunk_bytes >= target_bytes:
                yield chunk
                chunk, chunk_bytes = set(), 0
        if chunk:
            yield chunk

    def overwrite(self, df: DataFrame, ranged: bool = False) -> None:
        """Overwrite the entire table. ``df`` may be derived from the table itself."""
        version = self._listing()[0] + 1
        self._commit(version, self._write(df, version, "snapshot", ranged))

    def replace_clubs(
        self,
        clubs: DataFrame,
        df: DataFrame,
        groups: Collection[str] | None = None,
        ranged: bool = False,
    ) -> None:
        """Replace all rows for ``clubs`` with ``df``, leaving other clubs unchanged.

        Pass the clubs' ``groups`` if they are already known to save a Spark job.
        """
        last_version, manifest = self._listing()
        affected_groups = (
            None if manifest is None else groups or collect_club_groups(clubs)
        )
        merged = self._neighbours(manifest, affected_groups, clubs).unionByName(
            self._grouped(df, ranged)
        )
        unchanged = {
            group: dirs
            for group, dirs in (manifest or {}).items()
            if group not in affected_groups
        }
        self._commit(
            last_version + 1,
            unchanged | self._write(merged, last_version + 1, "snapshot", ranged=True),
        )

    def _neighbours(
        self, manifest: Listing | None, groups: Collection[str] | None, clubs: DataFrame
    ) -> DataFrame:
        """Return the rows in ``groups`` that do not belong to ``clubs``, prepared for writing."""
        return self._grouped(exclude_clubs(self._scan(manifest, groups), clubs), False)

    def _folder(self, dir_name: str, group: str) -> str:
        return f"{self.path}/{dir_name}/{CLUB_GROUP}={group}"

    def _scan(
        self, manifest: Listing | None, groups: Collection[str] | None
    ) -> DataFrame:
        if manifest is None and self._initial is not None:
            df = self._initial.select(self._file_schema.names)
            return df if groups is None else df.filter(club_group().isin(*groups))
        paths = [
            self._folder(dir_name, group)
            for group, dirs in (manifest or {}).items()
            if groups is None or group in groups
            for dir_name in dirs
        ]
        if not paths:
            return empty_table(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(*paths)

    def _grouped(self, df: DataFrame, ranged: bool) -> DataFrame:
        """Add the partition column and limit write tasks per group, even at high parallelism.

        Rebalancing coalesces a small group into one task and splits a large one by size.
        """
        with_group = df.to(self._file_schema).withColumn(CLUB_GROUP, club_group())
        if (
            ranged
            or int(self.spark.conf.get("spark.sql.shuffle.partitions")) <= _FEW_WRITERS
        ):
            return with_group
        return with_group.hint("rebalance", CLUB_GROUP)

    def _write(
        self, df: DataFrame, version: int, kind: str, ranged: bool = False
    ) -> Listing:
        """Write ``df`` to a versioned directory and return its manifest entries."""
        dir_name = f"{version:010d}-{kind}"
        writer = (
            self._grouped(df, ranged).write.mode("overwrite").partitionBy(CLUB_GROUP)
        )
        with releasing_shuffles(self.spark):
            writer.parquet(f"{self.path}/{dir_name}")
        entries = filesystem.list_names(self.spark, f"{self.path}/{dir_name}")
        return {
            entry.partition("=")[2]: [dir_name]
            for entry in entries
            if entry.startswith(CLUB_GROUP)
        }

    def _commit(self, version: int, manifest: Listing) -> None:
        filesystem.write_text(
            self.spark, f"{self.path}/{version:010d}.json", json.dumps(manifest)
        )

    def _listing(self, before: int | None = None) -> tuple[int, Listing | None]:
        """Return the latest committed version (below ``before``, if given) and its manifest."""
        names = [f"{before - 1:010d}.json"] if before else []
        if not names or not filesystem.exists(self.spark, f"{self.path}/{names[0]}"):
            names = filesystem.list_names(self.spark, self.path)
        for name in reversed(names):
            stem = name.removesuffix(".json")
            if stem.isdigit() and (before is None or int(stem) < before):
                manifest_json = filesystem.read_text(self.spark, f"{self.path}/{name}")
                return int(stem), json.loads(manifest_json)
        return _NO_VERSION, None


class BundledTable(StoredTable):
    """A table of member rows that are bundled by ``key`` for joins and shuffles.

    The first key column is the club ID. Rows are stored unbundled, but ``initial_df`` may already
    be bundled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        initial_df: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, initial_df)
        self.key = tuple(key)

    def read(self, groups: Collection[str] | None = None) -> DataFrame:
        return unbundle(super().read(groups))

    def read_bundles(self, groups: Collection[str] | None = None) -> DataFrame:
        """Return the same rows as ``read``, bundled by key."""
        return bundle(super().read(groups), self.key)

    def _neighbours(
        self, manifest: Listing | None, groups: Collection[str] | None, clubs: DataFrame
    ) -> DataFrame:
        if manifest is not None or self._initial is None:
            return super()._neighbours(manifest, groups, clubs)
        other_club_rows = exclude_clubs(self._scan(manifest, groups), clubs)
        return self._grouped(
            unbundle_range_partitioned([other_club_rows], self.key), True
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Once a group accumulates enough updates, that group alone is compacted into a new snapshot.
    """

    changes_per_snapshot = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        initial_df: DataFrame | None = None,
    ):
        super().__init__(
            spark,
            path,
            schema,
            initial_df and _with_version_columns(initial_df, _NO_VERSION),
        )
        self.key = tuple(key)
        self._file_schema = extend_schema(schema, _version=LONG, _deleted=BOOLEAN)

    def read(
        self,
        groups: Collection[str] | None = None,
        before: int | None = None,
        scope: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest version, or the table as it was prior to version ``before``.

        ``scope`` contains the club ID and other key columns, and filters the result with a semi
        join. Only its club groups are scanned, and its date range is pushed down to the scan.
        """
        _, manifest = self._listing(before)
        if scope is not None and (manifest or self._initial is not None):
            df = self._scan_scope(manifest, scope)
        else:
            df = self._scan(manifest, groups)
        needs_merge = any(len(dirs) > 1 for dirs in (manifest or {}).values())
        return self._in_force(df, needs_merge)

    def overwrite(self, df: DataFrame, ranged: bool = False) -> None:
        super().overwrite(_with_version_columns(df, _NO_VERSION), ranged)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: Column | bool = False,
        ranged: bool = False,
    ) -> None:
        """Insert or update rows by key, deleting the keys for which ``deleted`` is true."""
        last_version, manifest = self._listing(version)
        version = last_version + 1 if version is None else version
        if filesystem.exists(self.spark, f"{self.path}/{version:010d}.json"):
            return
        if manifest is None:
            manifest = (
                self._write(self._initial, version, "initial") if self._initial else {}
            )
        versioned = _with_version_columns(df, version, deleted)
        for group, dirs in self._write(versioned, version, "changes", ranged).items():
            manifest[group] = manifest.get(group, []) + dirs
        change_counts = {
            group: sum("changes" in name for name in dirs)
            for group, dirs in manifest.items()
        }
        if to_compact := {
            group
            for group in manifest
            if change_counts[group] >= self.changes_per_snapshot
        }:
            compacted = _with_version_columns(
                self._in_force(self._scan(manifest, to_compact), True), version
            )
            manifest = {
                group: dirs
                for group, dirs in manifest.items()
                if group not in to_compact
            }
            manifest |= self._write(compacted, version, "snapshot", ranged=True)
        self._commit(version, manifest)

    def accumulate(
        self,
        df: DataFrame,
        agg_exprs: Sequence[Column],
        scope: DataFrame,
        version: int,
        deleted: Column | bool = False,
    ) -> None:
        """Aggregate each key's rows in ``df`` with its existing row and upsert the result.

        ``scope`` must cover every key in ``df``; existing rows outside it are not aggregated.
        """
        existing = self.read(before=version, scope=scope).withColumn(
            "_touched", lit(False)
        )
        incoming = df.select(*self.schema.names, lit(True).alias("_touched"))
        has_updates = bool_or("_touched").alias("_touched")
        combined = range_partition(existing.unionByName(incoming), self.key)
        merged = combined.groupBy(*self.key).agg(*agg_exprs, has_updates)
        self.upsert(merged.filter("_touched"), version, deleted, ranged=True)

    def _scan_scope(self, manifest: Listing | None, scope: DataFrame) -> DataFrame:
        date_cols = [field.name for field in scope.schema if field.dataType == DATE]
        range_exprs = [array(F.min(name), F.max(name)) for name in date_cols]
        groups, *date_ranges = scope.agg(
            collect_set(club_group()), *range_exprs
        ).first()
        df = self._scan(manifest, set(groups))
        for name, (min_date, max_date) in zip(date_cols, date_ranges):
            df = df.filter(col(name).between(min_date, max_date) | col(name).isNull())
        return semi_join(df, scope, scope.columns)

    def _in_force(self, df: DataFrame, needs_merge: bool) -> DataFrame:
        if needs_merge:
            value_cols = [
                name
                for name in (*self.schema.names, "_deleted")
                if name not in self.key
            ]
            latest_aggs = [max_by(name, "_version").alias(name) for name in value_cols]
            df = range_partition(df, self.key).groupBy(*self.key).agg(*latest_aggs)
        return df.filter("not _deleted").select(self.schema.names)


def _with_version_columns(
    df: DataFrame, version: int, deleted: Column | bool = False
) -> DataFrame:
    return df.withColumns({"_version": lit(version), "_deleted": lit(deleted)})
