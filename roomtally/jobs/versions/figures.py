"""Maintain monthly metrics per client, in sync with the current rooms table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import month_start
from roomtally.functions.measures import count_where, row_count
from roomtally.functions.parsing import parse_time
from roomtally.jobs.versions.current import CurrentRoomsTable
from roomtally.rooms import chats
from roomtally.sources.keyed_tables import KeyedTable
from roomtally.sources.scratch import materialize, staged, staged_lookup

# Columns of the current rooms table that are required to compute the metrics.
METRIC_INPUT_COLUMNS = (
    "roomcode",
    "userid",
    "roomstatus",
    "closedby",
    "chatendtime",
    "clientid",
    "exported_at",
)

_METRIC_COLUMNS = ("chats", "users", "bot")
_SCHEMA = "clientid string, month date, chats bigint, users bigint, bot bigint"
_CLIENT_MONTH_KEYS = ["clientid", "month"]


@dataclass(frozen=True)
class MonthlyMetricsTable:
    """The table at ``path`` with chat, unique user and bot chat counts per client and month."""

    rooms: CurrentRoomsTable
    path: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.rooms.spark, self.path, _SCHEMA, _CLIENT_MONTH_KEYS)

    def rebuild(self) -> None:
        """Recompute all metrics from the current rooms."""
        self.table.replace(_figures(_with_end_month(self.rooms.read())))

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Merge updates into the rooms table and recompute only the affected client-months.

        Returns all metrics before and after the refresh, with a ``restated`` flag.
        """
        previous_metrics = materialize(self.read())
        merge_plan = self.rooms.prepare(updates)
        with (
            staged_lookup(
                _with_end_month(merge_plan.touched())
                .select(_CLIENT_MONTH_KEYS)
                .dropna()
                .distinct()
            ) as affected_keys,
            staged_lookup(merge_plan.changes.select("roomcode")) as changed_roomcodes,
        ):
            affected_rooms = _with_end_month(self.rooms.read()).join(
                affected_keys, _CLIENT_MONTH_KEYS, "left_semi"
            )
            unchanged_rooms = affected_rooms.join(
                changed_roomcodes, "roomcode", "left_anti"
            )
            merged_rooms = unchanged_rooms.union(
                _with_end_month(merge_plan.changes).select(unchanged_rooms.columns)
            )
            # Write metrics first: after the merge, a retry cannot recover the old client-months.
            with staged(_figures(merged_rooms)) as recomputed:
                self.table.upsert(recomputed, removed=affected_keys)
        self.rooms.apply(merge_plan)
        return _compare_metrics(previous_metrics, self.read())


def _with_end_month(raw: DataFrame) -> DataFrame:
    parsed = raw.withColumn("ended_at", parse_time(F.col("chatendtime")))
    return parsed.withColumn("month", month_start(F.col("ended_at")))


def _figures(rooms: DataFrame) -> DataFrame:
    return (
        chats(rooms)
        .groupBy(_CLIENT_MONTH_KEYS)
        .agg(
            row_count().alias("chats"),
            F.count_distinct("userid").alias("users"),
            count_where(labels.closed_by_bot()).alias("bot"),
        )
    )


def _compare_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = before.alias("before").join(
        after.alias("after"), ["clientid", "month"], "full"
    )
    counts = [
        F.coalesce(f"{state}.{name}", F.lit(0)).alias(f"{name}_{state}")
        for name in _METRIC_COLUMNS
        for state in ("before", "after")
    ]
    old, new = (
        F.array([f"{name}_{state}" for name in _METRIC_COLUMNS])
        for state in ("before", "after")
    )
    return joined.select("clientid", "month", *counts).withColumn(
        "restated", old != new
    )
