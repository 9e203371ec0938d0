"""Column profiling, spelling checks and report reconciliation for stored rooms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions import labels, text
from roomtally.functions.dates import month_start
from roomtally.functions.measures import (
    count_where,
    most_frequent,
    row_count,
    sum_where,
)
from roomtally.functions.parsing import PARSERS

# Columns that the reports filter or group on by exact string match.
LABEL_COLUMNS = ("roomstatus", "closedby", "chatchannel", "main_menu", "recipename")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile room columns per client: missing and malformed values, cardinality and mode.

    All statistics derive from the counts per distinct value, so the columns share one scan and
    each distinct value is parsed once.
    """
    column = F.col("column_name")
    value = F.col("value")
    counts = (
        raw.unpivot("clientid", list(schema.ROOM_COLUMNS), "column_name", "value")
        .groupBy("clientid", "column_name", "value")
        .agg(row_count().alias("rows"))
    )
    is_malformed = value.isNotNull() & F.coalesce(
        *(
            F.when(column == name, parse(value).isNull())
            for name, parse in PARSERS.items()
        )
    )
    return counts.groupBy("clientid", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_where(value.isNull(), "rows").alias("null_count"),
        sum_where(F.trim(value) == "", "rows").alias("blank_count"),
        F.when(column.isin(*PARSERS), sum_where(is_malformed, "rows")).alias(
            "malformed_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent("value", "rows").alias("top_value"),
        F.max(F.when(value.isNotNull(), F.col("rows"))).alias("top_count"),
    )


def spelling_variants(raw: DataFrame) -> DataFrame:
    """Find labels that differ from a more common one only in case, padding or Unicode form.

    The reports match strings exactly, so they omit these rows or group them separately.
    """
    keys = ["column_name", "folded"]
    counts = (
        raw.unpivot([], list(LABEL_COLUMNS), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(row_count().alias("row_count"))
        .withColumn("folded", text.folded(F.trim("value")))
    )
    canonical = counts.groupBy(keys).agg(
        most_frequent("value", "row_count").alias("usual_value"),
        F.max("row_count").alias("usual_count"),
    )
    return (
        counts.join(canonical, keys)
        .filter(F.col("value") != F.col("usual_value"))
        .drop("folded")
    )


def reconcile_reports(rooms: DataFrame) -> DataFrame:
    """Count rows the reports exclude, double-count or leave unbucketed, per client and month."""
    is_resolved = F.col("roomstatus").eqNullSafe(schema.RESOLVED)
    is_loose_match = F.col("roomstatus").rlike(rf"(?i)^ *{schema.RESOLVED} *\z")
    is_reported = is_resolved & labels.has_roomcode()
    distinct_rooms = F.count_distinct(F.when(is_reported, F.col("roomcode")))
    return rooms.groupBy("clientid", month_start(F.col("ended_at")).alias("month")).agg(
        row_count().alias("input_rows"),
        count_where(~is_resolved & is_loose_match).alias("near_resolved"),
        count_where(~is_resolved & ~is_loose_match.eqNullSafe(True)).alias(
            "other_status"
        ),
        count_where(is_resolved & ~labels.has_roomcode()).alias("no_roomcode"),
        count_where(is_reported).alias("reported_chats"),
        (count_where(is_reported) - distinct_rooms).alias("repeated_chats"),
        count_where(is_reported & F.col("closedby").isNull()).alias("no_closer"),
        count_where(is_reported & F.col("chatchannel").isNull()).alias("no_channel"),
        count_where(is_reported & F.col("useros").isNull()).alias("no_device"),
        count_where(is_reported & labels.closed_by_assistant()).alias(
            "assistant_chats"
        ),
    )
