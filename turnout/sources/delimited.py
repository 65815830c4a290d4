"""Delimited text files for clubs, in UTF-8 with a header row and minimal quoting."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from turnout import schemas
from turnout.cluster import filesystem
from turnout.cluster.scratch import releasing_shuffles
from turnout.cluster.skew import range_partition_salted, sort_salted
from turnout.sources.tables import CLUB_GROUP, club_group, empty_table

# Quoted line breaks make a part file unsplittable, so a single task reads the whole file.
_ROWS_PER_PART = 2_000_000
# Spark would otherwise trim values and escape with backslashes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Hadoop writes checksum files on local disks, which cause reads to fail after a file is edited.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


@dataclass(frozen=True)
class TextFormat:
    """The schema, separator and sort order of a delimited file format.

    A write/read round trip preserves all values except empty strings, which become null. With
    ``keeps_empty_text``, empty strings are written as a pair of quotes and are preserved too.
    """

    schema: StructType
    separator: str
    order: tuple[str, ...]
    keeps_empty_text: bool = False

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite the folder with part files that are globally sorted in file name order."""
        self._writer(sort_salted(df.select(self.schema.names), self.order)).csv(folder)

    def replace_groups(self, df: DataFrame, folder: str) -> None:
        """Overwrite only the club group partitions present in ``df``."""
        # Each group is a range of club IDs, so its column can be derived after the shuffle.
        partitioned_df = range_partition_salted(
            df.select(self.schema.names), self.order
        )
        output_df = partitioned_df.withColumn(CLUB_GROUP, club_group())
        writer = self._writer(output_df.sortWithinPartitions(CLUB_GROUP, *self.order))
        with releasing_shuffles(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                CLUB_GROUP
            ).csv(folder)

    def empty_groups(
        self, spark: SparkSession, folder: str, groups: Collection[str]
    ) -> None:
        """Write header-only files for club group partitions that no longer have any rows."""
        for group in groups:
            self.write(
                empty_table(spark, self.schema), f"{folder}/{CLUB_GROUP}={group}"
            )

    def _writer(self, sorted_df: DataFrame) -> DataFrameWriter:
        return sorted_df.write.mode("overwrite").options(
            sep=self.separator,
            lineSep="\n",
            emptyValue='""' if self.keeps_empty_text else "",
            maxRecordsPerFile=_ROWS_PER_PART,
            **_CSV_OPTIONS,
            **_NO_CHECKSUM_FILES,
        )

    def read(
        self, spark: SparkSession, path: str, club_id: int | None = None
    ) -> DataFrame:
        """Read a file or folder, failing on a header mismatch or a malformed record.

        Return an empty DataFrame if the path does not exist. Pass ``club_id`` for a single-club
        file, which omits that column.
        """
        if not filesystem.exists(spark, path):
            return empty_table(spark, self.schema)
        fields = [f for f in self.schema if club_id is None or f.name != "club_id"]
        reader = spark.read.schema(StructType(fields)).options(
            sep=self.separator, **_CSV_OPTIONS
        )
        if self.keeps_empty_text:
            # With a sentinel nullValue, empty fields are read as null only when unquoted.
            reader = reader.option("nullValue", "\0null\0")
        reader = reader.option("recursiveFileLookup", True)
        df = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
        if club_id is not None:
            df = df.withColumn("club_id", lit(club_id).cast("long"))
        return df.select(self.schema.names)

    def read_lines(
        self, spark: SparkSession, path: str, club_id: int | None = None
    ) -> DataFrame:
        """Read a manually maintained file, adding a ``line_id`` that increases in file order.

        Spark reads part files in size order, so the ID sorts by file name, then by row position.
        """
        line_id = struct(input_file_name(), monotonically_increasing_id())
        return self.read(spark, path, club_id).select(line_id.alias("line_id"), "*")


DETAIL_FORMAT = TextFormat(
    schemas.ATTENDANCE, "|", ("club_id", "session_date", "session_name", "member_name")
)
SUMMARY_FORMAT = TextFormat(
    schemas.SESSIONS, "|", ("club_id", "session_date", "session_name")
)
MAPPINGS_FORMAT = TextFormat(schemas.MAPPINGS, ",", ("club_id", "raw_session_name"))
TYPES_FORMAT = TextFormat(schemas.TYPES, ",", ("club_id", "session_name"))
