"""Week-ahead forecasts of each room's daily message count, using seasonal exponential smoothing.

The forecast blends two estimates: the room's smoothed count for that weekday, and its smoothed
weekly total distributed by the service-wide weekday seasonality. The discount factor and blend
weight are fitted by backtesting on the most recent weeks of history.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
    zeroifnull,
)

from chatloom.functions.clock import floor_div, utc_day
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_tables

FORECAST_START = date(2025, 3, 24)
# Candidate weekly discount factors, and the number of recent weeks used to validate them.
DISCOUNT_FACTORS = (1.0, 0.85, 0.6, 0.3)
VALIDATION_WEEKS = 4
WEEKDAYS = range(7)


class WeeklySeasonality(NamedTuple):
    """The number of past weeks with messages, and each weekday's share of the messages."""

    n_weeks: int
    shares: list[float]


class SmoothingParams(NamedTuple):
    """Fitted parameters. ``own_weight`` is the blend weight of the room's own weekday pattern."""

    discount: float = 1.0
    own_weight: float = 0.0


def weekly_counts(messages: DataFrame, first_day: date) -> DataFrame:
    """Count each room's messages by ``weeks_back`` and ``weekday``, both 0 on ``first_day``."""
    day_offset = datediff(utc_day("date_added"), lit(first_day))
    weeks_back = (-floor_div(day_offset, 7)).alias("weeks_back")
    weekday = pmod(day_offset, lit(7)).alias("weekday")
    return messages.groupBy("room_id", weeks_back, weekday).count()


def compute_seasonality(history: DataFrame) -> WeeklySeasonality:
    """Compute weekday seasonality from the history of all rooms."""
    totals = history.agg(count_distinct("weeks_back"), _sum_by_weekday(col("count")))
    n_weeks, counts = totals.first()
    return WeeklySeasonality(n_weeks, [count / (sum(counts) or 1) for count in counts])


def _sum_by_weekday(value: Column) -> Column:
    return array(
        *[zeroifnull(F.sum(when(col("weekday") == day, value))) for day in WEEKDAYS]
    )


def estimate_weeks(
    counts: DataFrame,
    seasonality: WeeklySeasonality,
    target_weeks: list[int],
    discounts: tuple[float, ...],
) -> DataFrame:
    """Return actual and estimated counts per room, ``discount``, target week and ``weekday``.

    Both estimates, ``own`` and ``pooled``, use only the weeks before the target week.
    """
    discount = col("discount")
    lag = col("weeks_back") - col("target")
    n_prior_weeks = greatest(seasonality.n_weeks - col("target"), lit(1))
    weight_sum = when(
        discount < 1, (1 - discount**n_prior_weeks) / (1 - discount)
    ).otherwise(n_prior_weeks)
    weighted_count = when(lag > 0, col("count") * discount ** (lag - 1) / weight_sum)
    weekly_stats = (
        counts.withColumn("target", explode(lit(target_weeks)))
        .withColumn("discount", explode(lit(list(discounts))))
        .groupBy("room_id", "target", "discount")
        .agg(
            _sum_by_weekday(when(lag == 0, col("count"))).alias("actuals"),
            _sum_by_weekday(weighted_count).alias("pattern"),
            zeroifnull(F.sum(weighted_count)).alias("level"),
        )
    )
    weekday = col("weekday")
    return weekly_stats.select(
        "*", posexplode("actuals").alias("weekday", "actual")
    ).withColumns(
        {
            "own": col("pattern")[weekday],
            "pooled": col("level") * lit(seasonality.shares)[weekday],
        }
    )


def fit_smoothing(
    history: DataFrame, seasonality: WeeklySeasonality
) -> SmoothingParams:
    """Return the parameters that minimize squared error over the latest weeks of ``history``."""
    target_weeks = list(range(1, min(VALIDATION_WEEKS, seasonality.n_weeks // 2) + 1))
    if not target_weeks:
        return SmoothingParams()
    # For each discount, fit the blend weight by regressing the pooled estimate's residual y on x.
    x = col("own") - col("pooled")
    y = col("actual") - col("pooled")
    regression_sums = (
        estimate_weeks(history, seasonality, target_weeks, DISCOUNT_FACTORS)
        .groupBy("discount")
        .agg(F.sum(x * x), F.sum(x * y), F.sum(y * y))
    )
    squared_errors = {}
    for discount, xx, xy, yy in sorted(regression_sums.collect()):
        weight = min(1.0, max(0.0, xy / xx)) if xx else 0.0
        squared_errors[SmoothingParams(discount, weight)] = (
            yy - 2 * weight * xy + weight**2 * xx
        )
    return min(squared_errors, key=squared_errors.get)


def forecast_traffic(
    messages: DataFrame, rooms: DataFrame, first_day: date
) -> DataFrame:
    """Return each room's forecast and actual counts for the seven days from ``first_day``."""
    counts = materialize(weekly_counts(messages, first_day))
    history = counts.filter(col("weeks_back") > 0)
    seasonality = compute_seasonality(history)
    discount, own_weight = fit_smoothing(history, seasonality)
    forecast = own_weight * col("own") + (1 - own_weight) * col("pooled")
    room_days = rooms.select(
        col("id").alias("room_id"), explode(lit(list(WEEKDAYS))).alias("weekday")
    )
    estimates = estimate_weeks(counts, seasonality, [0], (discount,))
    return (
        room_days.join(estimates, ["room_id", "weekday"], "left")
        .select(
            "room_id",
            date_add(lit(first_day), "weekday").alias("day"),
            "actual",
            forecast.alias("forecast"),
        )
        .fillna(0, ["actual", "forecast"])
    )


def room_traffic_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast each room's daily message count for one week, using only earlier messages."""
    return forecast_traffic(
        *read_tables(spark, data_dir, "messages", "rooms"), first_day
    )
