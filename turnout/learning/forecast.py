"""Forecast each series' monthly mean as a smoothed level times an annual seasonal factor.

Seasonality is modelled by a sine and a cosine term over the calendar year. New or small series have
too little data to estimate it, so coefficients are shrunk toward their category's estimate across
all clubs. Fitting is non-iterative: one aggregation per series and one per category.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    min_by,
    month,
    sin,
    when,
    zeroifnull,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup
from turnout.functions.dates import month_index
from turnout.operators.trends import mean_attended
from turnout.schemas import SERIES_KEY

_ACTIVE_WITHIN_MONTHS = 3
# Exponential decay for the level: each month's weight relative to the following month.
_DECAY = 0.7
# Only nearly complete years are used to estimate seasonality.
_FULL_YEAR_MONTHS = 10
# Weight of the seasonal prior, in evidence units. Each attendance contributes about half a unit.
_PRIOR_WEIGHT = 60
# Cap on the seasonal effect, as a fraction of the level.
_MAX_SEASONAL_AMPLITUDE = 0.9
_FOURIER_BASIS = {"sine": sin, "cosine": cos}


def _fourier_term(term: str) -> Column:
    return _FOURIER_BASIS[term](month("month_start") * (math.pi / 6))


def _sufficient_statistics(monthly: DataFrame, first_month: date) -> DataFrame:
    """Aggregate the months before ``first_month`` into one row of fit statistics per series."""
    age = month_index(lit(first_month)) - month_index("month_start")
    attended = col("total_attended")
    sessions = col("num_sessions")
    year_window = Window.partitionBy(*SERIES_KEY, floor((col("age") - 1) / 12))
    year_mean = F.sum(attended).over(year_window) / F.sum(sessions).over(year_window)
    is_valid_year = (count("*").over(year_window) >= _FULL_YEAR_MONTHS) & (
        year_mean > 0
    )
    history = monthly.withColumn("age", age).filter("age > 0")
    history = history.withColumn("expected", when(is_valid_year, year_mean * sessions))

    weight = F.pow(lit(_DECAY), "age")
    expected = col("expected")
    sum_exprs = {"attended": weight * attended, "held": weight * sessions}
    for term in _FOURIER_BASIS:
        sum_exprs[f"{term}_held"] = weight * sessions * _fourier_term(term)
        sum_exprs[f"{term}_excess"] = (attended - expected) * _fourier_term(term)
        sum_exprs[f"{term}_evidence"] = expected * _fourier_term(term) ** 2
    return history.groupBy(*SERIES_KEY, "category").agg(
        *[zeroifnull(F.sum(expr)).alias(name) for name, expr in sum_exprs.items()],
        min_by(mean_attended(), "age").alias("baseline_avg"),
        F.min("age").alias("age"),
    )


def _fit(stats: DataFrame) -> DataFrame:
    """Estimate the ``level``, ``sine`` and ``cosine`` parameters of each active series."""
    pooled = stats.groupBy("category").agg(
        *[
            (
                F.sum(f"{term}_excess") / (F.sum(f"{term}_evidence") + _PRIOR_WEIGHT)
            ).alias(term)
            for term in _FOURIER_BASIS
        ]
    )

    def shrink_coefficient(term: str) -> Column:
        excess = col(f"{term}_excess") + _PRIOR_WEIGHT * col(term)
        return excess / (col(f"{term}_evidence") + _PRIOR_WEIGHT)

    amplitude_scale = greatest(
        hypot(*_FOURIER_BASIS) / _MAX_SEASONAL_AMPLITUDE, lit(1.0)
    )
    exposure = col("held") + sum(
        col(term) * col(f"{term}_held") for term in _FOURIER_BASIS
    )
    return (
        join_lookup(
            stats.filter(col("age") <= _ACTIVE_WITHIN_MONTHS), pooled, ["category"]
        )
        .withColumns({term: shrink_coefficient(term) for term in _FOURIER_BASIS})
        .withColumns({term: col(term) / amplitude_scale for term in _FOURIER_BASIS})
        .withColumn("level", greatest(col("attended") / exposure, lit(0.0)))
    )


def forecast_means(monthly: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Forecast the active series from ``first_month`` onward, using only earlier months.

    The output contains ``forecast_avg``, ``baseline_avg`` (the series' last observed monthly mean)
    and ``actual_avg`` for months already present in ``monthly``.
    """
    horizon = array(*[add_months(lit(first_month), offset) for offset in range(months)])
    fitted = _fit(materialise(_sufficient_statistics(monthly, first_month)))
    future = fitted.withColumn("month_start", explode(horizon))
    seasonal_factor = 1 + sum(
        col(term) * _fourier_term(term) for term in _FOURIER_BASIS
    )
    forecast = F.round(col("level") * seasonal_factor, 6).alias("forecast_avg")
    key = [*SERIES_KEY, "month_start"]
    holdout = monthly.filter(col("month_start") >= first_month)
    actuals = holdout.select(*key, mean_attended().alias("actual_avg"))
    return future.join(actuals, key, "left").select(
        *key, "baseline_avg", "actual_avg", forecast
    )
