"""Checks for late-arriving chats and gaps in exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.dates import SECONDS_PER_HOUR, month_start, seconds_between
from roomtally.functions.measures import count_where, row_count
from roomtally.rooms import chats


def export_lateness(
    rooms: DataFrame, allowed_lag_sec: int = 48 * SECONDS_PER_HOUR, report_day: int = 3
) -> DataFrame:
    """Count chats per client and month by the lag between chat end and first export.

    ``missed_report`` counts chats that arrived too late for a run at the start of
    ``report_day`` in the following month.
    """
    first_exports = (
        chats(rooms)
        .groupBy("clientid", "roomcode", "ended_at")
        .agg(F.min("exported_at").alias("exported_at"))
    )
    ended_at = F.col("ended_at")
    exported_at = F.col("exported_at")
    lag = seconds_between(ended_at, exported_at)
    run_date = F.date_add(F.last_day(ended_at.cast("date")), report_day)
    return first_exports.groupBy("clientid", month_start(ended_at).alias("month")).agg(
        row_count().alias("chats"),
        count_where(lag < 0).alias("negative_lag"),
        count_where(lag.between(0, allowed_lag_sec)).alias("on_time"),
        count_where(lag > allowed_lag_sec).alias("late"),
        count_where(exported_at.cast("date") >= run_date).alias("missed_report"),
        F.max(lag).alias("max_lag_sec"),
    )


def export_gaps(raw: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Find gaps of one or more days between a client's consecutive exports.

    ``expected_rows`` estimates the missing rows from the daily average over the preceding
    ``lookback_days``. A high value suggests lost exports; a low one, a low-volume client.
    """
    window = Window.partitionBy("clientid").orderBy("day_number")
    daily_rate = (
        F.sum("rows").over(window.rangeBetween(1 - lookback_days, 0)) / lookback_days
    )
    gap_days = F.datediff("resumed", "day") - 1
    return (
        raw.groupBy("clientid", F.col("exported_at").cast("date").alias("day"))
        .agg(row_count().alias("rows"))
        .withColumn("day_number", F.unix_date("day"))
        .withColumns({"resumed": F.lead("day").over(window), "daily_rate": daily_rate})
        .filter(gap_days > 0)
        .select(
            "clientid",
            F.date_add("day", 1).alias("first_day"),
            F.date_sub("resumed", 1).alias("last_day"),
            gap_days.alias("days"),
            (F.col("daily_rate") * gap_days).alias("expected_rows"),
        )
    )
