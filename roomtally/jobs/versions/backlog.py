"""Compute each client's daily backlog of open rooms.

To avoid exploding rooms into one row per open day, each open interval emits a +1 delta at its
start and a -1 delta at its end. The backlog is the running sum of these deltas.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import count_where, sum_where
from roomtally.operators.chunks import HotKeys
from roomtally.operators.history import build_version_history
from roomtally.operators.ranking import max_row_per_key
from roomtally.schema import OPEN_STATUSES, QUEUED, STORED_COLUMNS
from roomtally.sources.scratch import materialize_lookup

# An open room counts as aged if it was also open on each of the previous AGED_DAYS days.
AGED_DAYS = 7

_LEVEL_COLUMNS = ("open_rooms", "queued_rooms", "aged_rooms")
_FLOW_SIGNS = {"entered_rooms": 1, "cleared_rooms": -1}


def compute_daily_backlog(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return end-of-day counts of open, queued and aged rooms, with daily inflow and outflow.

    A room's state comes from its latest row as of that day. A client has a row for each day, up
    to the latest export, on which it has an open room or had one the day before.
    """
    rows = raw.select(*STORED_COLUMNS).unionByName(updates, allowMissingColumns=True)
    rows = rows.filter(labels.has_roomcode()).withColumn(
        "day", F.col("exported_at").cast("date")
    )
    last_day = F.lit(rows.agg(F.max("day")).first()[0]).cast("date")
    level = F.col("level")
    sign = F.col("sign")
    day = F.col("day")
    is_open = level == "open_rooms"
    client_window = Window.partitionBy("clientid").orderBy("day")
    fill_until = F.coalesce(F.date_sub(F.lead("day").over(client_window), 1), last_day)
    return (
        _intervals_to_deltas(_build_validity_intervals(rows))
        .filter(day <= last_day)
        .groupBy("clientid", "day")
        .agg(
            *(sum_where(level == name, sign).alias(name) for name in _LEVEL_COLUMNS),
            *(
                count_where(is_open & (sign == flow_sign)).alias(name)
                for name, flow_sign in _FLOW_SIGNS.items()
            ),
        )
        .withColumns(
            {
                "until": fill_until,
                **{name: F.sum(name).over(client_window) for name in _LEVEL_COLUMNS},
            }
        )
        .filter((F.col("open_rooms") > 0) | (F.col("cleared_rooms") > 0))
        .withColumn(
            "until", F.when(F.col("open_rooms") > 0, F.col("until")).otherwise(day)
        )
        .select("*", F.posexplode(F.sequence(day, "until")).alias("since", "later"))
        .withColumns(
            {
                name: F.col(name) * (F.col("since") == 0).cast("int")
                for name in _FLOW_SIGNS
            }
        )
        .select("clientid", F.col("later").alias("day"), *_LEVEL_COLUMNS, *_FLOW_SIGNS)
    )


def _build_validity_intervals(rows: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` dates when a room is open or queued for a client."""
    status = F.col("roomstatus")
    conditions = {
        "open_rooms": status.isin(*OPEN_STATUSES),
        "queued_rooms": status == QUEUED,
    }
    client_columns = [
        F.when(condition, F.col("clientid")).alias(level)
        for level, condition in conditions.items()
    ]

    def build_intervals(exports: DataFrame, chunked: bool) -> DataFrame:
        latest_per_day = max_row_per_key(
            exports, ["roomcode", "day"], ["exported_at", "update_id"]
        )
        levels = latest_per_day.unpivot(
            ["roomcode", "day"], client_columns, "level", "clientid"
        )
        return build_version_history(
            levels, ["roomcode", "level"], "day", ["clientid"], chunked
        )

    ever_open_keys = materialize_lookup(
        rows.filter(conditions["open_rooms"]).select("roomcode").distinct()
    )
    ever_open_rows = rows.join(ever_open_keys, "roomcode", "left_semi")
    return (
        HotKeys.of(rows, "roomcode")
        .apply(ever_open_rows, build_intervals)
        .dropna(subset="clientid")
    )


def _intervals_to_deltas(intervals: DataFrame) -> DataFrame:
    level = F.col("level")
    start = F.col("valid_from")
    end = F.col("valid_to")
    aged_from = F.date_add(start, AGED_DAYS)
    aged_level = F.when(
        (level == "open_rooms") & (end.isNull() | (aged_from < end)), "aged_rooms"
    )

    def build_delta(level: Column, day: Column, sign: int) -> Column:
        return F.struct(
            level.alias("level"), day.alias("day"), F.lit(sign).alias("sign")
        )

    start_deltas = [build_delta(level, start, 1), build_delta(aged_level, aged_from, 1)]
    end_deltas = [build_delta(level, end, -1), build_delta(aged_level, end, -1)]
    return intervals.select("clientid", F.inline(F.array(*start_deltas, *end_deltas)))
