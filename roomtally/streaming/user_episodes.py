"""Sessionize each user's chats into support episodes from a stream of raw rooms."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import count_where, row_count
from roomtally.operators.spans import merge_spans
from roomtally.rooms import typed_rooms, user_chats
from roomtally.sources.keyed_tables import PERIOD, KeyedTable, period_of
from roomtally.sources.scratch import staged
from roomtally.streaming.job import StreamJob

# A longer gap between consecutive chats starts a new episode.
MAX_GAP = timedelta(minutes=30)

_USER_KEYS = ["clientid", "userid"]
_EPISODE_SCHEMA = (
    "clientid string, userid string, first_chat_at timestamp_ntz, last_chat_at timestamp_ntz, "
    f"chats bigint, agent_chats bigint, {PERIOD} string"
)

# Sentinel period for the few episodes whose merge window crosses a month boundary.
_CROSS_MONTH_PERIOD = "between-months"


class UserEpisodes(StreamJob):
    """Maintains the ``episodes`` table. A late-arriving chat can extend an episode or merge two.

    Each batch looks up its users' episodes on the dates of their chats and writes only the
    episodes that changed.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return user_chats(typed_rooms(stream_df)).select(
            *_USER_KEYS, "ended_at", "closedby"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ended_at = F.col("ended_at")
        first_chat_at = F.col("first_chat_at")
        grouped_chats = batch_df.groupBy(
            *_USER_KEYS, ended_at.alias("first_chat_at"), ended_at.alias("last_chat_at")
        )
        agent_chat_count = count_where(labels.closed_by_human()).alias("agent_chats")
        periods = F.explode(
            F.array(period_of(first_chat_at), F.lit(_CROSS_MONTH_PERIOD))
        ).alias(PERIOD)
        with (
            staged(
                grouped_chats.agg(row_count().alias("chats"), agent_chat_count)
            ) as chats_df,
            self._episodes().lookup(
                chats_df.select(periods, *_USER_KEYS)
            ) as existing_df,
            staged(
                _filter_episodes_on_chat_days(existing_df, chats_df)
            ) as candidates_df,
            staged(
                _merge_spans(candidates_df.drop(PERIOD).unionByName(chats_df))
            ) as merged_df,
        ):
            self._episodes().upsert(
                merged_df.subtract(candidates_df),
                candidates_df.subtract(merged_df),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._episodes().read().drop(PERIOD)

    def _episodes(self) -> KeyedTable:
        return self.keyed(
            "episodes", _EPISODE_SCHEMA, [PERIOD, *_USER_KEYS, "first_chat_at"]
        )


def _reach() -> tuple[Column, Column]:
    """Return an episode's merge window: the earliest and latest time at which a chat can join it."""
    return F.col("first_chat_at") - F.lit(MAX_GAP), F.col("last_chat_at") + F.lit(
        MAX_GAP
    )


def _filter_episodes_on_chat_days(
    episodes_df: DataFrame, chats_df: DataFrame
) -> DataFrame:
    """Return the episodes whose merge window overlaps a date on which the same user has a chat."""
    days = F.explode(F.sequence(*(bound.cast("date") for bound in _reach())))
    chat_days_df = chats_df.select(
        *_USER_KEYS, F.col("first_chat_at").cast("date").alias("day")
    ).distinct()
    candidates_df = episodes_df.withColumn("day", days).join(
        chat_days_df, [*_USER_KEYS, "day"], "left_semi"
    )
    return candidates_df.select(episodes_df.columns).distinct()


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    start_period, end_period = map(period_of, _reach())
    episodes_df = merge_spans(
        spans_df, _USER_KEYS, "first_chat_at", "last_chat_at", MAX_GAP
    )
    period = F.when(start_period == end_period, end_period).otherwise(
        _CROSS_MONTH_PERIOD
    )
    return episodes_df.withColumn(PERIOD, period)
