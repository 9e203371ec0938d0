"""Monthly metrics per client, grouped by year and month."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import month_index, months_up_to
from roomtally.functions.measures import (
    count_where,
    pooled_mean,
    row_count,
    share_where,
    sum_columns,
)
from roomtally.operators.periods import with_previous_month
from roomtally.rooms import chats, filter_by_period

_ROLLUP_DIMENSIONS = {"client": "clientid", "month": "month", "channel": "chatchannel"}

# Each rollup task holds up to eight aggregation groups per input room.
ROLLUP_ROOMS_PER_TASK = 200_000


def scorecard(rooms: DataFrame, last_month: date, months: int = 6) -> DataFrame:
    """Return key metrics per client and month up to ``last_month``, including empty months."""
    response_sec = F.when(labels.closed_by_human(), F.col("first_response_sec"))
    per_user = (
        chats(filter_by_period(rooms, last_month, months))
        .groupBy("clientid", "month", "userid")
        .agg(
            row_count().alias("chats"),
            count_where(labels.closed_by_bot()).alias("bot_chats"),
            F.sum(labels.rating()).alias("points"),
            F.count(labels.rating()).alias("ratings"),
            F.sum(response_sec.cast("double")).alias("waited"),
            F.count(response_sec).alias("waits"),
        )
    )
    monthly_metrics = per_user.groupBy("clientid", "month").agg(
        F.sum("chats").alias("chats"),
        F.count("userid").alias("unique_users"),
        count_where(F.col("userid").isNotNull() & (F.col("chats") > 1)).alias(
            "recurring_users"
        ),
        pooled_mean("bot_chats", "chats").alias("bot_share"),
        pooled_mean("points", "ratings").alias("avg_score"),
        pooled_mean("waited", "waits").alias("avg_first_response_sec"),
    )
    month_array = F.lit(months_up_to(last_month, months))
    date_spine = (
        rooms.select("clientid").distinct().withColumn("month", F.explode(month_array))
    )
    return date_spine.join(monthly_metrics, ["clientid", "month"], "left").fillna(
        0, ["chats", "unique_users", "recurring_users"]
    )


def month_over_month(rooms: DataFrame) -> DataFrame:
    """Return each client's monthly chat count with month-over-month and year-over-year change."""
    window = Window.partitionBy("clientid").orderBy(month_index(F.col("month")))

    def lag_chats(months: int) -> Column:
        return F.coalesce(
            F.sum("chats").over(window.rangeBetween(-months, -months)), F.lit(0)
        )

    def relative_change(baseline_col: str) -> Column:
        return F.try_divide(F.col("chats") - F.col(baseline_col), F.col(baseline_col))

    return (
        chats(rooms)
        .groupBy("clientid", "month")
        .agg(row_count().alias("chats"))
        .withColumns(
            {"previous_month_chats": lag_chats(1), "previous_year_chats": lag_chats(12)}
        )
        .withColumn("month_change", relative_change("previous_month_chats"))
        .withColumn("year_change", relative_change("previous_year_chats"))
    )


def peer_ranking(rooms: DataFrame) -> DataFrame:
    """Rank clients within each month by volume, bot share and mean rating."""
    month_window = Window.partitionBy("month")

    def rank_by(metric: Column) -> Column:
        return F.when(
            metric.isNotNull(), F.rank().over(month_window.orderBy(metric.desc()))
        )

    monthly_metrics = (
        chats(rooms)
        .groupBy("month", "clientid")
        .agg(
            row_count().alias("chats"),
            share_where(labels.closed_by_bot()).alias("bot_share"),
            F.avg(labels.rating()).alias("avg_score"),
        )
    )
    return monthly_metrics.withColumns(
        {
            "peers": row_count().over(month_window),
            "volume_rank": rank_by(F.col("chats")),
            "bot_rank": rank_by(F.col("bot_share")),
            # Round so that equal means tie regardless of floating-point summation order.
            "score_rank": rank_by(F.round("avg_score", 12)),
        }
    )


def rollup(rooms: DataFrame, rooms_per_task: int = ROLLUP_ROOMS_PER_TASK) -> DataFrame:
    """Count chats and exact distinct users for every grouping set of client, month and channel.

    A cube with a distinct count would shuffle each user once per grouping set. Instead, counts
    are repartitioned by user once and all eight sets are aggregated from there. Spark would size
    those partitions by shuffle bytes, which greatly understate the expanded data, so the rooms
    are counted first to set the partition count.
    """
    num_tasks = max(
        rooms.count() // rooms_per_task,
        rooms.sparkSession.sparkContext.defaultParallelism,
    )
    dimensions = list(_ROLLUP_DIMENSIONS.values())
    levels = [
        "+".join(subset) or "total"
        for size in range(len(dimensions) + 1)
        for subset in combinations(_ROLLUP_DIMENSIONS, size)
    ]
    masked_dimensions = {
        column: F.when(F.col("level").contains(name), F.col(column))
        for name, column in _ROLLUP_DIMENSIONS.items()
    }
    totals = sum_columns("chats", "bot_chats")
    return (
        chats(rooms)
        .groupBy("userid", *dimensions)
        .agg(
            row_count().alias("chats"),
            count_where(labels.closed_by_bot()).alias("bot_chats"),
        )
        .repartition(num_tasks, "userid")
        .withColumn("level", F.explode(F.lit(levels)))
        .withColumns(masked_dimensions)
        .groupBy("userid", "level", *dimensions)
        .agg(*totals)
        .groupBy("level", *dimensions)
        .agg(*totals, F.count("userid").alias("unique_users"))
    )


def menu_share_shift(rooms: DataFrame) -> DataFrame:
    """Compute the month-over-month change in each menu entry's share of a client's chats.

    ``total_shift`` is the total variation distance: the share of chats that would have to
    change entry to restore the previous month's distribution.
    """
    counts = (
        chats(rooms.filter(F.col("main_menu").isNotNull()))
        .groupBy("clientid", "month", "main_menu")
        .agg(row_count().alias("chats"))
    )
    change = F.col("share") - F.col("previous_share")
    shift = F.sum(F.abs(change)).over(Window.partitionBy("clientid", "month")) / 2
    return with_previous_month(counts, ["clientid"], "main_menu", "chats").select(
        *counts.columns,
        "previous_chats",
        change.alias("share_change"),
        shift.alias("total_shift"),
    )
