"""Tail latency of agent responses: percentiles, outliers and slow streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.measures import count_where, row_count
from roomtally.operators.percentiles import exact_percentiles
from roomtally.rooms import agent_chats, filter_not_null
from roomtally.sources.scratch import materialize_lookup


def percentiles(rooms: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and max of each response time metric per client and month."""
    duration_cols = [
        F.col(f"{name}_response_sec").alias(name)
        for name in ("first", "total", "average")
    ]
    durations = agent_chats(rooms).unpivot(
        ["clientid", "month"], duration_cols, "measure", "seconds"
    )
    return exact_percentiles(
        durations.filter(F.col("seconds").isNotNull()),
        ["clientid", "month", "measure"],
        "seconds",
        {"p50_sec": 50, "p90_sec": 90, "p99_sec": 99, "max_sec": 100},
    )


def outliers(rooms: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return chats whose first response time exceeds their client's upper Tukey fence.

    The fence is ``Q3 + iqr_multiplier * IQR``, where IQR is the interquartile range.
    """
    timed_chats = _chats_with_response_time(rooms)
    quartiles = exact_percentiles(
        timed_chats, ["clientid"], "first_response_sec", {"q1": 25, "q3": 75}
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    client_fences = materialize_lookup(
        quartiles.select("clientid", upper_fence.alias("fence_sec"))
    )
    return (
        timed_chats.join(client_fences, "clientid")
        .filter(F.col("first_response_sec") > F.col("fence_sec"))
        .select(
            "clientid",
            "roomcode",
            "agent",
            "ended_at",
            "first_response_sec",
            "fence_sec",
        )
    )


def slow_streaks(rooms: DataFrame, target_sec: int = 60) -> DataFrame:
    """Find runs of consecutive days where most of a client's first responses missed the target."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("clientid").orderBy("day"))
    return (
        _chats_with_response_time(rooms)
        .groupBy("clientid", "day")
        .agg(
            row_count().alias("timed_chats"),
            count_where(F.col("first_response_sec") > target_sec).alias("slow_chats"),
        )
        .filter(2 * F.col("slow_chats") > F.col("timed_chats"))
        .withColumn("run", F.unix_date("day") - row_number)
        .groupBy("clientid", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            row_count().cast("int").alias("days"),
            F.sum("timed_chats").alias("timed_chats"),
            F.sum("slow_chats").alias("slow_chats"),
        )
        .drop("run")
    )


def _chats_with_response_time(rooms: DataFrame) -> DataFrame:
    return filter_not_null(agent_chats(rooms), "first_response_sec")
