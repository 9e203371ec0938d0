"""Hourly chat counts by channel, updated incrementally from a stream of raw rooms."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions.dates import hour_start
from roomtally.functions.labels import channel_bucket
from roomtally.functions.measures import count_where
from roomtally.rooms import chats, typed_rooms
from roomtally.sources.keyed_tables import PERIOD, KeyedTable, period_of
from roomtally.sources.scratch import staged
from roomtally.streaming.job import StreamJob

# A chat is late if the delay between its end and its export exceeds this threshold.
LATENESS_THRESHOLD = timedelta(hours=72)

_CHAT_COLUMNS = [PERIOD, "clientid", "roomcode", "ended_at", "chatchannel", "late"]
_SEEN_SCHEMA = (
    f"{PERIOD} string, clientid string, roomcode string, ended_at timestamp_ntz, "
    "chatchannel string, late boolean"
)
_HOUR_KEYS = ["clientid", "hour_start"]
_CHANNEL_COLUMNS = {
    f"channel_{name}": name for name in (*schema.CHANNELS, schema.OTHER)
}
_COUNT_COLUMNS = ("total_chats", *_CHANNEL_COLUMNS, "late_chats")


class HourlyChannels(StreamJob):
    """Maintains the ``hours`` table, deduplicating re-exported chats.

    Late chats are counted separately and appended to ``late_chats``.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.col("exported_at") > F.col("ended_at") + F.lit(LATENESS_THRESHOLD)
        derived_columns = {PERIOD: period_of(F.col("month")), "late": is_late}
        return (
            chats(typed_rooms(stream_df))
            .withColumns(derived_columns)
            .select(_CHAT_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = self.keyed("chats", _SEEN_SCHEMA, _CHAT_COLUMNS)
        with (
            staged(batch_df.distinct()) as incoming_df,
            seen_table.lookup(incoming_df) as duplicates_df,
            staged(incoming_df.subtract(duplicates_df)) as new_df,
        ):
            # Once the chats are recorded as seen, a replayed batch would treat them all as duplicates.
            if seen_table.manifest().batch != batch_id:
                self.append(
                    "late_chats", new_df.filter("late").drop("late", PERIOD), batch_id
                )
                self._hours().add(_aggregate_hourly_counts(new_df), batch_id)
                seen_table.upsert(new_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self._hours().read()

    def _hours(self) -> KeyedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        return self.keyed(
            "hours",
            f"clientid string, hour_start timestamp_ntz, {counts_ddl}",
            _HOUR_KEYS,
        )


def _aggregate_hourly_counts(chats_df: DataFrame) -> DataFrame:
    is_on_time = ~F.col("late")
    bucket = channel_bucket(F.col("chatchannel"))
    return chats_df.groupBy(
        "clientid", hour_start(F.col("ended_at")).alias("hour_start")
    ).agg(
        count_where(is_on_time).alias("total_chats"),
        *(
            count_where(is_on_time & (bucket == channel)).alias(name)
            for name, channel in _CHANNEL_COLUMNS.items()
        ),
        count_where(~is_on_time).alias("late_chats"),
    )
