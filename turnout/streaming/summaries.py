"""Streaming aggregations for session head counts and monthly average attendance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import range_partition
from turnout.operators import trends
from turnout.operators.lookups import Lookups, categorise, map_titles
from turnout.operators.reconcile import filter_past_sessions
from turnout.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SERIES_KEY,
    SESSION_KEY,
    STRING,
    make_schema,
)
from turnout.sources.stored import KeyedTable
from turnout.streaming.job import StreamJob

HEAD_COUNTS = make_schema(
    club_id=LONG,
    session_name=STRING,
    session_date=DATE,
    category=STRING,
    row_count=LONG,
    attended=LONG,
)
MONTHLY_TREND = make_schema(
    club_id=LONG,
    session_name=STRING,
    session_day_of_week=STRING,
    month_start=DATE,
    category=STRING,
    num_sessions=LONG,
    total_attended=LONG,
    avg_attended=DOUBLE,
    last_date=DATE,
)


class HeadCountStream(StreamJob):
    """Aggregates member rows into a summary of past sessions with canonical titles and categories.

    Each batch is pre-aggregated by raw title before the lookup joins, which reduces a hot key to
    one row per date. Running totals are kept in the stored summary.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, lookups: Lookups, run_date: date
    ):
        super().__init__(spark, base_path)
        self.lookups = lookups
        self.run_date = run_date
        self.summary = KeyedTable(
            spark, f"{base_path}/summary", HEAD_COUNTS, SESSION_KEY
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        attendance = filter_past_sessions(batch_df, self.run_date).filter(
            col("session_name").isNotNull()
        )
        counts = attendance.groupBy(*SESSION_KEY).agg(
            count("*").alias("row_count"), F.sum("attended").alias("attended")
        )
        sessions = categorise(
            map_titles(counts, self.lookups.mappings), self.lookups.types
        )
        agg_exprs = [
            F.max("category").alias("category"),
            F.sum("row_count").alias("row_count"),
            F.sum("attended").alias("attended"),
        ]
        sessions = materialise(sessions.select(HEAD_COUNTS.names))
        affected_dates = sessions.select("club_id", "session_date")
        self.summary.accumulate(sessions, agg_exprs, affected_dates, batch_id)

    def result(self) -> DataFrame:
        return self.summary.read()


class MonthlyTrendStream(StreamJob):
    """Aggregates session head counts into monthly averages for the dashboard.

    Spark keeps the running totals in its state store and emits only the months a batch updates.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str, types: DataFrame):
        super().__init__(spark, base_path)
        self.types = types
        key = (*SERIES_KEY, "month_start")
        self.trend = KeyedTable(spark, f"{base_path}/monthly_trend", MONTHLY_TREND, key)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return trends.period_totals(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch because state is only committed once it is fully consumed. A
        # replayed upsert or a join that turns out to be empty would not consume it.
        updates = trends.apply_default_filter(
            categorise(materialise(batch_df), self.types)
        )
        updates = updates.withColumn("avg_attended", trends.mean_attended())
        # Stateful streams have no adaptive query execution to rebalance club groups, so without
        # range partitioning every task would write a file for every group.
        partitioned = range_partition(
            updates.select(MONTHLY_TREND.names), self.trend.key
        )
        self.trend.upsert(partitioned, batch_id, ranged=True)

    def result(self) -> DataFrame:
        return self.trend.read()
