"""Predict the risk that active members lapse (churn).

Training uses member snapshots from one horizon before the cutoff, labelled by their attendance up
to the cutoff. No data from the cutoff onward leaks into the risk score.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    least,
    lit,
    when,
)

from turnout.cluster.scratch import materialise
from turnout.learning import logistic
from turnout.schemas import MEMBER_KEY

HORIZON_DAYS = 90
_RECENT_WINDOW_DAYS = 30


def _member_snapshots(history: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Compute prior activity and the lapse label for each recently active member at each cutoff."""
    daily_activity = (
        history.filter(col("member_name").isNotNull())
        .filter(col("session_date") >= min(cutoffs) - timedelta(2 * HORIZON_DAYS))
        .filter(col("session_date") < max(cutoffs) + timedelta(HORIZON_DAYS))
        .groupBy(*MEMBER_KEY, "session_date")
        .agg(bool_or(col("attended") > 0).alias("active"))
    )
    active = col("active")
    age = datediff("cutoff", "session_date")
    periods = {
        "latest": age.between(1, _RECENT_WINDOW_DAYS),
        "recent": age.between(1, HORIZON_DAYS),
        "earlier": age.between(HORIZON_DAYS + 1, 2 * HORIZON_DAYS),
    }
    snapshots = (
        daily_activity.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy(*MEMBER_KEY, "cutoff")
        .agg(
            *[
                count_if(cond & active).alias(f"{name}_days")
                for name, cond in periods.items()
            ],
            *[
                count_if(cond).alias(f"{name}_chances")
                for name, cond in periods.items()
            ],
            F.max(when(active & (age > 0), col("session_date"))).alias("last_active"),
            F.min(when(age > 0, age)).alias("days_unlisted"),
            (~bool_or(active & age.between(1 - HORIZON_DAYS, 0))).alias("lapsed"),
        )
    )
    return snapshots.filter("recent_days > 0")


def _lapse_features() -> dict[str, Column]:
    """Return feature expressions in [0, 1], where higher values indicate greater lapse risk."""

    def smoothed_rate(period: str) -> Column:
        return (col(f"{period}_days") + 0.25) / (col(f"{period}_chances") + 1)

    inactivity = datediff("cutoff", "last_active") / HORIZON_DAYS
    missed_visits = inactivity * (col("recent_days") + col("earlier_days")) / 2
    return {
        "time since the last visit": inactivity,
        "usual visits missed in that time": missed_visits / (missed_visits + 3),
        "gone from the exports": least(col("days_unlisted") / 14, lit(1.0)),
        "few recent visits": 1 / col("recent_days"),
        "few visits in the last month": 1 / (col("latest_days") + 1),
        "last month below the quarter": smoothed_rate("recent")
        / (smoothed_rate("recent") + smoothed_rate("latest")),
        "quarter below the one before": smoothed_rate("earlier")
        / (smoothed_rate("earlier") + smoothed_rate("recent")),
    }


def predict_lapse_risk(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``lapse_risk`` for each member who attended in the 90 days before the cutoff.

    ``lapsed`` is true if the history shows no attendance in the 90 days starting at the cutoff.
    """
    training_cutoff = cutoff - timedelta(HORIZON_DAYS)
    features = _lapse_features().values()
    snapshots = materialise(_member_snapshots(history, [training_cutoff, cutoff]))
    snapshots = snapshots.withColumns(
        {"signals": array(*features), "label": col("lapsed")}
    )
    model = logistic.fit(
        snapshots.filter(col("cutoff") == training_cutoff), len(features)
    )
    current = snapshots.filter(col("cutoff") == cutoff)
    scored = logistic.with_probability(current, model, "lapse_risk")
    return scored.select(
        *MEMBER_KEY, "recent_days", "last_active", "lapsed", "lapse_risk"
    )
