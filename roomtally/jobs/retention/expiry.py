"""Delete rooms past the retention cutoff after saving their monthly metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import month_start
from roomtally.functions.measures import row_count
from roomtally.functions.parsing import parse_time
from roomtally.jobs.retention.store import RoomStore
from roomtally.operators.tallies import MEMBERS, REPEATERS, Tally
from roomtally.sources.keyed_tables import KeyedTable
from roomtally.sources.scratch import staged_lookup

_CLIENT_MONTH_KEYS = ["clientid", "month"]
_METRIC_COLUMNS = ("chats", "bot_chats", "unique_users", "recurring_users")


def get_metrics_table(store: RoomStore) -> KeyedTable:
    """Return the metrics table. A client-month is marked ``final`` once any of its rows expires."""
    count_ddl = ", ".join(f"{name} bigint" for name in ("total_rows", *_METRIC_COLUMNS))
    schema = f"clientid string, month date, {count_ddl}, final boolean"
    return KeyedTable(
        store.spark, f"{store.folder}/figures", schema, _CLIENT_MONTH_KEYS
    )


def expire_rooms(store: RoomStore, cutoff: date) -> DataFrame:
    """Delete all rows of rooms that were last exported before ``cutoff``.

    Rows without a room code expire based on their own export time. Returns the saved metrics per
    client and chat end month, with cumulative ``deleted_rows`` and remaining ``kept_rows``.
    """
    rows = store.read()
    metrics_table = get_metrics_table(store)
    is_before_cutoff = F.col("exported_at").cast("date") < cutoff
    renewal_flags = rows.groupBy("roomcode").agg(
        (F.bool_or(is_before_cutoff) & F.bool_or(~is_before_cutoff)).alias("renewed")
    )
    with staged_lookup(renewal_flags.filter("renewed")) as renewed_rooms:
        is_expired = is_before_cutoff & F.col("renewed").isNull()
        flagged_rows = rows.join(renewed_rooms, "roomcode", "left").withColumn(
            "expired", is_expired
        )
        finalized_keys = (
            metrics_table.read()
            .filter("final")
            .select(F.struct(*_CLIENT_MONTH_KEYS).alias("place"))
        )
        metrics = _figures().of(flagged_rows, by=["clientid"])
        metrics_table.upsert(
            metrics.join(
                finalized_keys,
                F.struct(*_CLIENT_MONTH_KEYS) == F.col("place"),
                "left_anti",
            )
        )
        store.rewrite(
            flagged_rows.filter(~is_expired).select(rows.columns),
            flagged_rows.filter(is_expired),
        )

    retained_groups = store.read().groupBy(
        F.struct("clientid", _chat_end_month().alias("month")).alias("place")
    )
    saved_metrics = metrics_table.read().withColumn(
        "place", F.struct(*_CLIENT_MONTH_KEYS)
    )
    joined = saved_metrics.join(
        retained_groups.agg(row_count().alias("kept_rows")), "place", "left"
    ).fillna(0)
    deleted_count = (F.col("total_rows") - F.col("kept_rows")).alias("deleted_rows")
    return joined.select(
        *_CLIENT_MONTH_KEYS, deleted_count, "kept_rows", *_METRIC_COLUMNS
    )


def _chat_end_month() -> Column:
    return month_start(parse_time(F.col("chatendtime")))


def _figures() -> Tally:
    is_chat = labels.is_resolved() & labels.has_roomcode()
    return Tally(
        where=F.lit(True),
        keys={"month": _chat_end_month()},
        counts={
            "chats": is_chat,
            "bot_chats": is_chat & labels.closed_by_bot(),
            "total_rows": F.lit(True),
            "expiring": F.col("expired"),
        },
        member=F.when(is_chat, F.col("userid")),
        columns=[
            "chats",
            "bot_chats",
            "total_rows",
            F.col(MEMBERS).alias("unique_users"),
            F.zeroifnull(REPEATERS).alias("recurring_users"),
            (F.col("expiring") > 0).alias("final"),
        ],
    )
