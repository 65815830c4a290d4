"""Plain Parquet tables. Each input table is a file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    lpad,
    shiftright,
)
from pyspark.sql.types import StructType

from turnout.schemas import TABLE_SCHEMAS

CLUB_GROUP = "club_group"
_GROUP_BITS = 6


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{base_path}/{table_name}.parquet"
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an output table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from any plan that uses it."""
    return spark.range(1).select().limit(0).to(schema)


def club_group() -> Column:
    """Return the partition key: a bucket of 64 consecutive club IDs, padded to sort in ID order."""
    return lpad(shiftright("club_id", _GROUP_BITS).cast("string"), 19, "0")


def collect_club_groups(clubs: DataFrame) -> set[str]:
    """Collect the distinct partition values for ``clubs``."""
    return set(clubs.agg(collect_set(club_group())).first()[0])


def filter_to_clubs(rows: DataFrame, clubs: DataFrame) -> DataFrame:
    """Keep the rows that belong to ``clubs``, without shuffling ``rows``."""
    return _join_club_bitmasks(rows, clubs, "left_semi")


def exclude_clubs(rows: DataFrame, clubs: DataFrame) -> DataFrame:
    """Drop the rows that belong to ``clubs``, without shuffling ``rows``."""
    return _join_club_bitmasks(rows, clubs, "left_anti")


def _join_club_bitmasks(rows: DataFrame, clubs: DataFrame, how: str) -> DataFrame:
    """Join on one club bitmask per group, so the broadcast is as small as ``collect_club_groups``."""
    group_id = shiftright("club_id", _GROUP_BITS)
    club_bit = expr(
        f"shiftleft(1L, int(pmod(zeroifnull(club_id), {1 << _GROUP_BITS})))"
    )
    bitmasks = clubs.groupBy(group_id.alias("_group")).agg(
        bit_or(club_bit).alias("_clubs")
    )
    join_condition = group_id.eqNullSafe(col("_group")) & (
        col("_clubs").bitwiseAND(club_bit) != 0
    )
    return rows.join(broadcast(bitmasks), join_condition, how)
