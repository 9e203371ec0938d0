"""Track the history of each room's ``roomstatus`` and ``closedby``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import month_start, seconds_between
from roomtally.functions.measures import count_where, row_count, share_where
from roomtally.operators.chunks import HotKeys
from roomtally.operators.history import build_version_history
from roomtally.operators.ranking import max_row_per_key
from roomtally.schema import OPEN_STATUSES

_VERSION_KEYS = ("roomcode", "exported_at")
_STATE_COLUMNS = ("roomstatus", "closedby")


def build_status_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each room's SCD Type 2 history, with version numbers and validity by export time.

    Ties on export time go to the update with the highest ID or, if there is no update, to the
    greatest state in sort order.
    """

    def build_history(exports: DataFrame, chunked: bool) -> DataFrame:
        deduplicated = max_row_per_key(exports, _VERSION_KEYS, ["update_id"])
        return build_version_history(
            deduplicated, ["roomcode"], "exported_at", _STATE_COLUMNS, chunked
        )

    rows = raw.select(*_VERSION_KEYS, *_STATE_COLUMNS).unionByName(
        updates.select(*_VERSION_KEYS, *_STATE_COLUMNS, "update_id"),
        allowMissingColumns=True,
    )
    return HotKeys.of(rows, "roomcode").apply(
        rows.filter(labels.has_roomcode()), build_history
    )


def compute_reopen_rates(history: DataFrame) -> DataFrame:
    """Compute how often a resolved room is reopened in its next version, by month and closer type.

    ``history`` comes from ``build_status_history``, so months and delays are based on export times.
    """
    reopenings = history.filter(F.col("roomstatus").isin(*OPEN_STATUSES)).select(
        "roomcode",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("reopened_at"),
    )
    is_reopened = F.col("reopened_at").isNotNull()
    delay = seconds_between(F.col("valid_from"), F.col("reopened_at"))
    return (
        history.filter(labels.is_resolved())
        .join(reopenings, ["roomcode", "version"], "left")
        .groupBy(
            month_start(F.col("valid_from")).alias("month"),
            labels.closer_kind().alias("closer"),
        )
        .agg(
            row_count().alias("resolutions"),
            count_where(is_reopened).alias("reopened"),
            share_where(is_reopened).alias("reopen_rate"),
            F.avg(delay).alias("avg_delay_sec"),
        )
    )
