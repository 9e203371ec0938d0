"""Parse raw rooms into typed columns and filter them into the base datasets for analysis.

``typed_rooms`` is the only place where export strings are parsed. It only adds columns,
so Spark prunes the parsers that a query does not use and reads only the raw columns it needs.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions import labels
from roomtally.functions.dates import month_start, months_up_to
from roomtally.functions.evaluation import evaluate_once
from roomtally.functions.flows import last_step
from roomtally.functions.parsing import PARSERS

_TEXT_COLUMNS = {typed: raw for raw, typed in schema.TYPED_COLUMNS.items()}


class MissingColumnsError(ValueError):
    """Raised when the input is missing mandatory export columns."""


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Rename columns to their standard names and validate that the mandatory ones exist.

    Matching is case-insensitive and accepts any alias of the menu column. If several columns
    map to the same name, the first keeps it and the rest are suffixed with their position.
    """
    names: list[str] = []
    for position, header in enumerate(raw.columns):
        name = schema.standard_name(header)
        names.append(f"{name}_{position}" if name in names else name)
    missing = [name for name in schema.MANDATORY_COLUMNS if name not in names]
    if missing:
        raise MissingColumnsError(
            f"mandatory columns are missing: {', '.join(missing)}"
        )
    return raw if names == raw.columns else raw.toDF(*names)


def typed_rooms(raw: DataFrame) -> DataFrame:
    """Add parsed timestamp, duration, score and bucket columns. Malformed values become null.

    Input that is already typed is returned unchanged.
    """
    if _typed_columns().keys() <= set(raw.columns):
        return raw
    return standardize_columns(raw).withColumns(_typed_columns())


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        **{
            typed: PARSERS[raw](F.col(raw))
            for raw, typed in schema.TYPED_COLUMNS.items()
        },
        "channel": labels.channel_bucket(F.col("chatchannel")),
        "device": labels.device_family(F.col("useros")),
        "last_step": last_step(F.col("recipeflow")),
    }


def has_menu(rooms: DataFrame) -> bool:
    """Return whether the typed rooms include the optional menu column."""
    return schema.MENU_COLUMN in rooms.columns


def filter_not_null(rooms: DataFrame, *columns: str) -> DataFrame:
    """Return the rows where all the given typed columns are non-null."""
    for column in columns:
        if _TEXT_COLUMNS[column] in rooms.columns:
            rooms = rooms.filter(F.col(_TEXT_COLUMNS[column]).isNotNull())
        rooms = rooms.withColumn(column, evaluate_once(column)).filter(
            F.col(column).isNotNull()
        )
    return rooms


def filter_by_month_number(rooms: DataFrame, month: int) -> DataFrame:
    """Return the rooms that ended in the given month (1-12) of any year."""
    if schema.END_MONTH in rooms.columns:
        return rooms.filter(F.month(schema.END_MONTH) == month)
    return _prefilter_by_end_month(rooms, [f"{month:02}"]).filter(
        F.month("ended_at") == month
    )


def filter_by_period(rooms: DataFrame, last_month: date, months: int) -> DataFrame:
    """Return the rooms that ended in the ``months`` calendar months up to ``last_month``."""
    period = months_up_to(last_month, months)
    if schema.END_MONTH in rooms.columns:
        return rooms.filter(F.col(schema.END_MONTH).isin(period))
    candidates = _prefilter_by_end_month(rooms, _format_months(period))
    return candidates.filter(month_start(F.col("ended_at")).isin(period))


def prefilter_by_months(
    rooms: DataFrame, time_cols: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Before parsing, drop the rooms where none of the typed ``time_cols`` falls in ``months``."""

    def month_predicate(time_col: str) -> Column:
        if _TEXT_COLUMNS[time_col] in rooms.columns:
            return _month_text_matches(_TEXT_COLUMNS[time_col], _format_months(months))
        return month_start(F.col(time_col)).isin(*months)

    return rooms.filter(reduce(operator.or_, map(month_predicate, time_cols)))


def chats(rooms: DataFrame) -> DataFrame:
    """Return resolved rooms with a code and a valid end time, adding its ``day`` and ``month``."""
    valid = filter_not_null(
        rooms.filter(labels.is_resolved() & labels.has_roomcode()), "ended_at"
    )
    ended_at = F.col("ended_at")
    return valid.withColumns(
        {"day": ended_at.cast("date"), "month": month_start(ended_at)}
    )


def user_chats(rooms: DataFrame) -> DataFrame:
    """Return chats with a user id. The shared guest id is treated as a regular user."""
    return chats(rooms.filter(F.col("userid").isNotNull()))


def agent_chats(rooms: DataFrame) -> DataFrame:
    """Return chats closed by a human agent, with the agent's name in ``agent``."""
    return chats(rooms.filter(labels.closed_by_human())).withColumn(
        "agent", F.col("closedby")
    )


def agent_rooms(rooms: DataFrame) -> DataFrame:
    """Return resolved rooms closed by a human agent, even those without a code or end time."""
    return rooms.filter(labels.is_resolved() & labels.closed_by_human())


def rated_rooms(rooms: DataFrame) -> DataFrame:
    """Return rooms of any status that have a submitted CSAT survey with a score."""
    return filter_not_null(rooms, "csat_submitted_at", "csat_score")


def _prefilter_by_end_month(
    rooms: DataFrame, month_strings: Sequence[str]
) -> DataFrame:
    """Filter by month before parsing, using a substring match on the raw end time if present."""
    if "chatendtime" not in rooms.columns:
        return rooms
    candidates = rooms.filter(_month_text_matches("chatendtime", month_strings))
    return candidates.withColumn("ended_at", evaluate_once("ended_at"))


def _month_text_matches(time_col: str, month_strings: Sequence[str]) -> Column:
    return F.substring(time_col, len("dd-") + 1, len(month_strings[0])).isin(
        *month_strings
    )


def _format_months(months: Sequence[date]) -> list[str]:
    return [f"{month.month:02}-{month.year:04}" for month in months]
