"""Per-user aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import count_where, row_count
from roomtally.rooms import user_chats


def recurring_users(rooms: DataFrame) -> DataFrame:
    """Return the users with more than one chat per client and month.

    A ``rooms`` value of 1 means the user recurs only because the same room was re-exported.
    """
    # A bitmask of active days avoids a second distinct count, which would double the shuffle.
    day_bitmask = F.bit_or(F.expr("shiftleft(1L, dayofmonth(day))"))
    return (
        user_chats(rooms)
        .groupBy("clientid", "month", "userid")
        .agg(
            row_count().alias("chats"),
            F.count_distinct("roomcode").alias("rooms"),
            F.bit_count(day_bitmask).cast("bigint").alias("active_days"),
            *_first_and_last_chat(),
        )
        .filter(F.col("chats") > 1)
    )


def user_profiles(rooms: DataFrame) -> DataFrame:
    """Return each user's activity, top channel, latest menu entry and mean rating across clients.

    Requires one shuffle. Per-user aggregation state is bounded by the number of days and channels.
    """
    timestamped_menu = F.when(
        F.col("main_menu").isNotNull(), F.struct("ended_at", "main_menu")
    )
    return (
        user_chats(rooms)
        .groupBy("userid")
        .agg(
            row_count().alias("chats"),
            count_where(labels.closed_by_bot()).alias("bot_chats"),
            F.size(F.collect_set("day")).cast("bigint").alias("active_days"),
            *_first_and_last_chat(),
            F.mode("chatchannel", deterministic=True).alias("main_channel"),
            F.max(timestamped_menu)["main_menu"].alias("last_menu"),
            F.avg(labels.rating()).alias("avg_score"),
        )
    )


def _first_and_last_chat() -> list[Column]:
    return [
        F.min("ended_at").alias("first_chat_at"),
        F.max("ended_at").alias("last_chat_at"),
    ]
