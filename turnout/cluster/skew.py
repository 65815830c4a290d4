"""Joins, aggregations, sorting and row numbering for skewed data.

A single federation can account for a third of a table, so these helpers avoid sending all rows of
a key to one task. They also avoid broadcast hints: lookup tables grow with the number of clubs, so
Spark should broadcast them only while they are below the session's auto-broadcast threshold.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from turnout.cluster import filesystem
from turnout.cluster.scratch import materialise

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID above.
_ID_BITS_WITHIN_PARTITION = 33
# A member-level row takes about 1 byte in Parquet but over 100 bytes in a sort or hash table.
_FILE_BYTES_PER_TASK = 512 << 10
_MAX_PARTITIONS = 20_000


def _skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join so that Spark can split skewed keys in ``df`` and never broadcasts ``df``.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from a shuffle, which is not true of a lookup just aggregated on the join key. Null-safe
    equality gives the join its own partitioning, so the skew optimisation can always apply.

    An inner join may broadcast either side, and millions of attendance rows can compress to a
    deceptively small file. Inner joins therefore run as a left join that filters out unmatched rows.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    condition = " and ".join(
        f"{left} <=> {right}" for left, right in key_aliases.items()
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if how != "inner":
        return df.join(lookup_df, expr(condition), how).drop(*key_aliases.values())
    joined = df.join(
        lookup_df.selectExpr("*", "true as _found"), expr(condition), "left"
    )
    return joined.filter(f"(_found and {condition}) <=> true").drop(
        "_found", *key_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup with few rows per key, using null-safe equality."""
    return _skew_join(df, lookup_df, key, how)


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``."""
    return _skew_join(df, keys_df.select(*key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not appear in ``keys_df``."""
    return _skew_join(df, keys_df.select(*key).distinct(), key, "left_anti")


def repartition_full_parallelism(
    df: DataFrame, key: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition to full shuffle parallelism before a compute-heavy step on a small input."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, min_partitions), *key)


def estimate_num_partitions(
    df: DataFrame, bytes_per_task: int = _FILE_BYTES_PER_TASK
) -> int:
    """Estimate the partitions needed to fit member-level rows in memory from input file sizes.

    AQE sizes partitions by shuffle bytes, which understate the memory these rows need.
    """
    spark, files = df.sparkSession, df.inputFiles()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not files:
        return shuffle_partitions
    num_partitions = min(
        filesystem.total_bytes(spark, files) // bytes_per_task, _MAX_PARTITIONS
    )
    return max(
        num_partitions, min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def range_partition(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Range-partition member-level rows so that grouping by the key needs no further shuffle.

    Adjacent rows stay together and compress much better than with hash partitioning. This also
    avoids map-side aggregation of whole input splits, which is wasted when most keys are unique.
    """
    return df.repartitionByRange(estimate_num_partitions(df), *key)


def range_partition_salted(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply ``range_partition`` before a sort, with a salt so that ties can span partitions."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return range_partition(salted_df, [*order_by, "_origin"]).drop("_origin")


def sort_salted_by_input_size(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort member-level rows like ``sort_salted``, sized by ``estimate_num_partitions``."""
    return range_partition_salted(df, order_by).sortWithinPartitions(*order_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order, reducing to one per key on the map side."""
    return _extreme_per_key(df, key, order_by, "min")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order."""
    return _extreme_per_key(df, key, order_by, "max")


def _extreme_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    agg_df = df.groupBy(*key).agg(
        expr(f"{agg_func}(struct({', '.join(fields)})) as _row")
    )
    return agg_df.selectExpr(
        *[name if name in key else f"_row.{name}" for name in df.columns]
    )


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def sort_salted(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, salting with the source partition ID so that ties can span partitions."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*order_by, "_origin").drop("_origin")


def with_monotonic_id(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add a unique ID that increases in sort order, as a surrogate for wide sort keys.

    The result is materialised immediately because the sort's range boundaries are sampled, so
    recomputing it would produce different IDs.
    """
    return materialise(
        sort_salted(df, order_by).withColumn(id_col, monotonically_increasing_id())
    )


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    start: int = 1,
) -> DataFrame:
    """Number rows consecutively per key like ``row_number``, but with many tasks per key.

    A range sort splits large keys across partitions, and the monotonic IDs are consecutive within
    each. A row's number is its position among the key's rows in its partition plus the key's row
    count in all preceding partitions.
    """
    indexed_df = with_monotonic_id(df, [*key, *order_by], "_id")
    indexed_df = indexed_df.withColumn(
        "_slice", shiftright("_id", _ID_BITS_WITHIN_PARTITION)
    )
    stats = indexed_df.groupBy(*key, "_slice").agg(
        F.min("_id").alias("first"), count("*").alias("size")
    )
    prior_count = F.sum("size").over(Window.partitionBy(*key).orderBy("_slice")) - col(
        "size"
    )
    offsets = stats.select(
        *key, "_slice", (prior_count - col("first") + start).alias("_shift")
    )
    joined = join_lookup(indexed_df, offsets, [*key, "_slice"])
    return joined.select(*df.columns, (col("_id") + col("_shift")).alias(rank_col))
