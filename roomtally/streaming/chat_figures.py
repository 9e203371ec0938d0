"""Monthly chat and user metrics per client, updated incrementally from a stream of raw rooms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import count_where, row_count, sum_columns
from roomtally.rooms import chats, typed_rooms
from roomtally.sources.keyed_tables import PERIOD, KeyedTable, period_of
from roomtally.sources.scratch import staged
from roomtally.streaming.job import StreamJob

_MONTH_KEYS = ["clientid", "month"]
_USER_KEYS = [PERIOD, *_MONTH_KEYS, "userid"]
_COUNT_COLUMNS = (
    "incoming_chats",
    "unique_users",
    "recurring_users",
    "closed_by_bot",
    "closed_by_agent",
)
_USERS_SCHEMA = (
    f"{PERIOD} string, clientid string, month date, userid string, chats_so_far bigint"
)


class ChatMetrics(StreamJob):
    """Maintains monthly metrics in the ``figures`` table.

    Each micro-batch looks up its users' previous chat counts in ``users`` to identify new and
    newly recurring users. This makes even the distinct user counts additive across batches.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        chats_df = chats(typed_rooms(stream_df)).withColumn(
            PERIOD, period_of(F.col("month"))
        )
        return chats_df.select(*_USER_KEYS, "closedby")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        users_table = self.keyed("users", _USERS_SCHEMA, _USER_KEYS)
        per_user_df = batch_df.groupBy(_USER_KEYS).agg(
            row_count().alias("incoming_chats"),
            count_where(labels.closed_by_bot()).alias("closed_by_bot"),
            count_where(~labels.closed_by_bot()).alias("closed_by_agent"),
        )
        with staged(per_user_df) as new_df, users_table.lookup(
            new_df.select(_USER_KEYS)
        ) as existing_df:
            joined_df = new_df.join(existing_df, _USER_KEYS, "left").fillna(
                0, "chats_so_far"
            )
            deltas_df = joined_df.groupBy(_MONTH_KEYS).agg(
                *sum_columns("incoming_chats", "closed_by_bot", "closed_by_agent"),
                _count_users_reaching(1).alias("unique_users"),
                _count_users_reaching(2).alias("recurring_users"),
            )
            self._figures().add(deltas_df, batch_id)
            total = F.col("chats_so_far") + F.col("incoming_chats")
            users_table.upsert(
                joined_df.dropna().withColumn("chats_so_far", total), batch=batch_id
            )

    def result(self) -> DataFrame:
        return self._figures().read()

    def _figures(self) -> KeyedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        return self.keyed(
            "figures", f"clientid string, month date, {counts_ddl}", _MONTH_KEYS
        )


def _count_users_reaching(threshold: int) -> Column:
    """Count the users whose monthly chat count first reaches ``threshold`` in this batch."""
    prior_chats = F.col("chats_so_far")
    reaches_threshold = (prior_chats < threshold) & (
        prior_chats + F.col("incoming_chats") >= threshold
    )
    return count_where(F.col("userid").isNotNull() & reaches_threshold)
