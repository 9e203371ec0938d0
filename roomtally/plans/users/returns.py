"""Analyses that pair each chat with the same user's next chat at the same client.

The data is heavily skewed towards the shared guest id, so these queries avoid sorting all of a
user's chats in a single task; see ``roomtally.operators.chunks``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import SECONDS_PER_DAY, month_start, seconds_between
from roomtally.functions.measures import count_where, row_count, sum_where
from roomtally.operators.chunks import HotKeys
from roomtally.operators.sequences import with_next, with_next_event
from roomtally.rooms import rated_rooms, user_chats

_USER = ["clientid", "userid"]


def repeat_contact_rate(rooms: DataFrame) -> DataFrame:
    """Compute how often users return within 24 hours and 7 days, by client, month and closer."""
    counts = [
        count_where(F.col("closer") == kind).alias(kind) for kind in labels.CLOSER_KINDS
    ]

    def aggregate_with_next(df: DataFrame, chunked: bool) -> DataFrame:
        per_timestamp = df.distinct().groupBy(*_USER, "ended_at").agg(*counts)
        return with_next(per_timestamp, _USER, ["ended_at"], chunked)

    ended_at = F.col("ended_at")
    closer = labels.closer_kind().alias("closer")
    gap_sec = seconds_between(ended_at, F.col("next.ended_at"))
    return (
        HotKeys.of(rooms, "userid")
        .apply(
            user_chats(rooms).select(*_USER, "roomcode", ended_at, closer),
            aggregate_with_next,
        )
        .withColumns({"month": month_start(ended_at), "gap": gap_sec})
        .unpivot(
            ["clientid", "month", "gap"],
            list(labels.CLOSER_KINDS),
            "closer",
            "contacts",
        )
        .filter(F.col("contacts") > 0)
        .groupBy("clientid", "month", "closer")
        .agg(
            F.sum("contacts").alias("contacts"),
            sum_where(F.col("gap") <= SECONDS_PER_DAY, "contacts").alias(
                "repeated_24_hours"
            ),
            sum_where(F.col("gap") <= 7 * SECONDS_PER_DAY, "contacts").alias(
                "repeated_7_days"
            ),
        )
        .withColumn("repeat_rate", F.col("repeated_7_days") / F.col("contacts"))
    )


def channel_switches(rooms: DataFrame) -> DataFrame:
    """Compute each client's channel transition frequencies between a user's consecutive chats."""
    order_cols = ["ended_at", "roomcode", "chatchannel"]

    def add_next_chat(df: DataFrame, chunked: bool) -> DataFrame:
        return with_next(df.distinct(), _USER, order_cols, chunked)

    contacts = user_chats(rooms.filter(F.col("chatchannel").isNotNull())).select(
        *_USER, *order_cols
    )
    gap_sec = seconds_between(F.col("ended_at"), F.col("next.ended_at"))
    group_cols = ["clientid", "from_channel", "to_channel"]
    share = F.col("moves") / F.sum("moves").over(
        Window.partitionBy("clientid", "from_channel")
    )
    return (
        HotKeys.of(rooms, "userid")
        .apply(contacts, add_next_chat)
        .filter(F.col("next").isNotNull())
        .withColumn("from_channel", F.col("chatchannel"))
        .withColumn("to_channel", F.col("next.chatchannel"))
        .groupBy(group_cols)
        .agg(row_count().alias("moves"), F.avg(gap_sec).alias("avg_gap_sec"))
        .select(*group_cols, "moves", share.alias("share"), "avg_gap_sec")
    )


def low_score_followup(rooms: DataFrame) -> DataFrame:
    """Return each low rating with the user's next chat in a different room, if any."""
    identified_rooms = rooms.filter(F.col("userid").isNotNull() & labels.has_roomcode())
    low_ratings = (
        rated_rooms(identified_rooms)
        .filter(labels.is_low(F.col("csat_score")))
        .select(*_USER, "roomcode", F.col("csat_submitted_at").alias("at"))
    )
    chat_ends = user_chats(rooms).select(
        *_USER, "roomcode", F.col("ended_at").alias("at")
    )
    hot_keys = HotKeys.of(rooms, "userid")
    return with_next_event(
        low_ratings, chat_ends, _USER, "at", hot_keys, unlike="roomcode"
    ).select(
        *_USER,
        "roomcode",
        F.col("at").alias("submitted_at"),
        F.col("next.roomcode").alias("next_roomcode"),
        F.col("next.at").alias("next_chat_at"),
        seconds_between(F.col("at"), F.col("next.at")).alias("gap_sec"),
    )
