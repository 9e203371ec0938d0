"""Chat load by hour and weekday, for shift and capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import (
    SECONDS_PER_HOUR,
    epoch_second,
    month_start,
    shift_month,
)
from roomtally.functions.measures import count_where, row_count
from roomtally.operators.ranking import top_n_per_group
from roomtally.rooms import chats, filter_by_period


def heatmap(rooms: DataFrame, month: date) -> DataFrame:
    """Return the load in all 168 hours of the week for each client with chats in ``month``."""
    first_day = shift_month(month, 0)
    next_month = shift_month(month, 1)
    weekdays = [
        (first_day.weekday() + day) % 7 for day in range((next_month - first_day).days)
    ]
    weekday_counts = F.lit([weekdays.count(weekday) for weekday in range(7)])

    hour_of_week = (F.weekday("ended_at") * 24 + F.hour("ended_at")).alias("cell")
    map_entries = F.collect_list(F.struct("cell", F.struct("chats", "agent_chats")))
    per_client = (
        chats(filter_by_period(rooms, month, months=1))
        .groupBy("clientid", hour_of_week)
        .agg(*_chat_counts())
        .groupBy("clientid")
        .agg(
            F.map_from_entries(map_entries).alias("loads"),
            F.sum("chats").alias("total"),
        )
    )
    cell = F.col("cell")
    chat_count, agent_chat_count = (
        F.coalesce(F.col("loads")[cell][name], F.lit(0))
        for name in ("chats", "agent_chats")
    )
    weekday = F.floor(cell / 24).cast("int")
    return per_client.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    ).select(
        "clientid",
        weekday.alias("weekday"),
        (cell % 24).alias("hour"),
        chat_count.alias("chats"),
        agent_chat_count.alias("agent_chats"),
        (chat_count / weekday_counts[weekday]).alias("chats_per_day"),
        (chat_count / F.col("total")).alias("share"),
    )


def peak_hours(rooms: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the busiest hours of the day per client and month. Ties go to the earlier hour."""
    keys = ["clientid", "month"]
    hourly_counts = (
        chats(rooms)
        .groupBy(*keys, F.hour("ended_at").alias("hour"))
        .agg(row_count().alias("chats"))
        .withColumn(
            "share", F.col("chats") / F.sum("chats").over(Window.partitionBy(keys))
        )
    )
    top_hours = top_n_per_group(hourly_counts, keys, [F.desc("chats"), "hour"], top_n)
    return top_hours.select(*keys, "position", "hour", "chats", "share")


def peak_window(rooms: DataFrame) -> DataFrame:
    """Return the one-hour sliding window in which the most chats ended, per client and month.

    Chats are pre-aggregated per second and partitioned by day, with the previous day's last hour
    replicated as overlap. This caps window partitions at 90,000 rows regardless of client size.
    """
    ended = F.col("ended_at")
    partition_days = F.sequence(
        ended.cast("date"),
        (ended + F.lit(timedelta(seconds=SECONDS_PER_HOUR - 1))).cast("date"),
    )
    day_window = Window.partitionBy("clientid", "day").orderBy("second")

    def moving_sum(count_col: str) -> Column:
        # Spark recomputes a sliding frame for every row, but sums a growing frame incrementally.
        running_total, lagged_total = (
            F.sum(count_col).over(
                day_window.rangeBetween(Window.unboundedPreceding, offset)
            )
            for offset in (0, -SECONDS_PER_HOUR)
        )
        return running_total - F.coalesce(lagged_total, F.lit(0))

    sliding_counts = (
        chats(rooms)
        .groupBy("clientid", "ended_at")
        .agg(*_chat_counts())
        .withColumns({"second": epoch_second(ended), "day": F.explode(partition_days)})
        .withColumns(
            {
                "peak_chats": moving_sum("chats"),
                "agent_chats": moving_sum("agent_chats"),
            }
        )
        .filter(F.col("day") == ended.cast("date"))
        .withColumns({"month": month_start(ended), "peak_at": ended})
    )
    peaks = top_n_per_group(
        sliding_counts, ["clientid", "month"], [F.desc("peak_chats"), "peak_at"], 1
    )
    return peaks.select("clientid", "month", "peak_at", "peak_chats", "agent_chats")


def _chat_counts() -> list[Column]:
    return [
        row_count().alias("chats"),
        count_where(labels.closed_by_human()).alias("agent_chats"),
    ]
