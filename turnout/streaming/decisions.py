"""Incrementally update the lookup tables from a stream of review decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from turnout.cluster.parallel import run_together
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import first_per_key, join_lookup, semi_join
from turnout.operators import review
from turnout.operators.lookups import Lookups
from turnout.operators.review import DECISION_ORDER, ENTRY_KEY, SUGGESTION_KEY
from turnout.schemas import DECISIONS, LONG, STRING, extend_schema, make_schema
from turnout.sources.stored import KeyedTable
from turnout.streaming.job import StreamJob

ENRICHED_DECISIONS = extend_schema(
    DECISIONS, club_id=LONG, topic=STRING, suggested=STRING
)
LOOKUP_ENTRIES = make_schema(
    topic=STRING,
    club_id=LONG,
    session_name=STRING,
    lookup_value=STRING,
    decision_id=LONG,
)


class LookupStream(StreamJob):
    """Applies decisions to the stored mappings and types, regardless of arrival order.

    A later "skip" retracts an accepted category. The entry then falls back to another suggestion's
    decision or to its original value, and is deleted if neither exists. The job therefore stores
    the latest decision for every suggestion and recomputes the affected entries from those.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, replies: DataFrame, lookups: Lookups
    ):
        super().__init__(spark, base_path)
        self.suggestions, self.original = run_together(
            spark,
            lambda: materialise(review.suggestions(review.extract_pairs(replies))),
            lambda: materialise(review.lookup_entries(lookups)),
        )
        self.decided = KeyedTable(
            spark, f"{base_path}/decided", ENRICHED_DECISIONS, (*ENTRY_KEY, "reply_id")
        )
        self.entries = KeyedTable(
            spark, f"{base_path}/lookups", LOOKUP_ENTRIES, ENTRY_KEY, self.original
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        decisions = materialise(join_lookup(batch_df, self.suggestions, SUGGESTION_KEY))
        is_matched = col("suggested").isNotNull()
        matched = decisions.filter(is_matched)
        affected_keys = matched.select(*ENTRY_KEY)
        decision_cols = (*DECISION_ORDER, "response", "suggested")
        latest_aggs = [
            F.max(struct(*decision_cols))[name].alias(name) for name in decision_cols
        ]
        run_together(
            self.spark,
            lambda: self.quarantine(
                decisions.filter(~is_matched).select(batch_df.columns), batch_id
            ),
            lambda: self.decided.accumulate(
                matched, latest_aggs, affected_keys, batch_id
            ),
        )

        latest_decisions = self.decided.read(before=batch_id + 1, scope=affected_keys)
        reviewed = review.rulings(review.interpret(latest_decisions)).withColumn(
            "choice", lit(0)
        )
        original = semi_join(self.original, affected_keys, ENTRY_KEY).withColumn(
            "choice", lit(1)
        )
        tombstones = affected_keys.withColumn("choice", lit(2))
        candidates = reviewed.unionByName(original).unionByName(
            tombstones, allowMissingColumns=True
        )
        entries = first_per_key(candidates, ENTRY_KEY, ["choice"])
        self.entries.upsert(entries, batch_id, deleted=col("choice") == 2)

    def result(self) -> DataFrame:
        return self.entries.read()
