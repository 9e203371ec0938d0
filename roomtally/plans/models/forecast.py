"""Forecast each client's daily chat volume as a recent level times a weekday profile.

The profile is estimated from the client's full history, and the level is an exponentially
weighted mean. Both are refitted several times with outliers capped relative to the previous
fit, so that one outage or campaign inflates neither its weekday nor the following weeks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.plans.volume.days import daily_chats

HALF_LIFE_DAYS = 14
REFITS = 4

# Pseudocount added to each weekday to smooth the profiles of low-volume clients.
PROFILE_PRIOR = 10


def daily_forecast(rooms: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day``, using only earlier chats.

    ``actual_chats`` is the observed count. ``naive_chats`` is the seasonal naive baseline: the
    same weekday in the last training week. Clients with no earlier chats are omitted.
    """
    day, count = F.col("day"), F.col("chats")
    is_training = day < first_day
    weight = F.when(
        is_training, F.pow(0.5, F.datediff(F.lit(first_day), day) / HALF_LIFE_DAYS)
    )
    daily = _fill_missing_days(
        daily_chats(rooms), first_day, first_day + timedelta(days=days - 1)
    )

    fitted = _with_fit(daily.withColumn("weight", weight), F.when(is_training, count))
    outlier_cap = 1.5 * F.col("fit") + 3 * F.sqrt("fit") + 1
    for _ in range(REFITS):
        fitted = _with_fit(fitted, F.when(is_training, F.least(count, outlier_cap)))

    is_last_week = is_training & (day >= first_day - timedelta(days=7))
    return fitted.select(
        "clientid",
        "day",
        count.alias("actual_chats"),
        _weekday_sum(F.when(is_last_week, count)).alias("naive_chats"),
        F.col("fit").alias("forecast_chats"),
    ).filter(~is_training)


def _with_fit(daily: DataFrame, observed: Column) -> DataFrame:
    """Add a ``fit`` column estimated from ``observed``, which is null in the forecast period."""
    window = Window.partitionBy("clientid")
    weight = F.col("weight")
    profile = F.col("profile")
    level = F.sum(weight * observed).over(window) / F.sum(weight * profile).over(window)
    profiled = daily.withColumn("profile", _weekday_sum(observed) + PROFILE_PRIOR)
    return profiled.withColumn("fit", level * profile)


def _weekday_sum(chats: Column) -> Column:
    return F.zeroifnull(
        F.sum(chats).over(Window.partitionBy("clientid", F.weekday("day")))
    )


def _fill_missing_days(daily: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return zero-filled daily counts up to ``last_day`` for clients seen before ``first_day``."""
    first_seen = F.array_min(F.map_keys("counts"))
    return (
        daily.filter(F.col("day") <= last_day)
        .groupBy("clientid")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "chats"))).alias("counts")
        )
        .filter(first_seen < first_day)
        .withColumn("day", F.explode(F.sequence(first_seen, F.lit(last_day))))
        .select(
            "clientid",
            "day",
            F.zeroifnull(F.col("counts")[F.col("day")]).alias("chats"),
        )
    )
