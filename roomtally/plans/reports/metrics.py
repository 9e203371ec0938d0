"""Metric definitions for the ten monthly report tables.

Each is an aggregation over typed rooms: ``chat_metrics().of(rooms)`` builds a single table,
while a report run computes all ten in one pass.

``month`` is always a month number, so the same month in different years is grouped together;
filter the rooms first to report on a specific period. Five reports cover all months, and five
cover the report month or months.

Chats are counted as rows with a room code, without deduplication: a room that was exported
twice counts twice.
"""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions import labels
from roomtally.functions.measures import round_half_up
from roomtally.operators.tallies import MEMBERS, REPEATERS, Tally

# Maps each typed response time column to its output column.
RESPONSE_AVERAGES = {
    "first_response_sec": "avg_FirstAgentFirstResponseTime_sec",
    "total_response_sec": "avg_TotalAgentResponseTime_sec",
    "average_response_sec": "AverageAgentResponseTime_sec",
}


def chat_metrics() -> Tally:
    """Count resolved chats, unique and recurring users, and bot and agent closures per month.

    The automatic assistant counts as an agent here.
    """
    has_roomcode = labels.has_roomcode()
    closed_by_bot = labels.closed_by_bot()
    return Tally(
        where=labels.is_resolved(),
        keys={"month": F.month("ended_at")},
        counts={
            "incoming_chats": has_roomcode,
            "closed_by_bot": has_roomcode & closed_by_bot,
            "closed_by_agent": has_roomcode & ~closed_by_bot,
        },
        member=F.col("userid"),
        columns=[
            "incoming_chats",
            F.col(MEMBERS).alias("unique_users"),
            F.when(F.col("month").isNotNull(), F.col(REPEATERS)).alias(
                "recurring_users"
            ),
            "closed_by_bot",
            "closed_by_agent",
        ],
    )


def channel_metrics(*months: int) -> Tally:
    """Count the report month's resolved chats per hour of day, by channel and device family."""
    buckets = {"channel": schema.CHANNELS, "device": schema.DEVICE_PREFIXES}
    bucket_conditions = {
        f"{column}_{name}": labels.has_roomcode() & (F.col(column) == name)
        for column, names in buckets.items()
        for name in (*names, schema.OTHER)
    }
    hourly = hourly_metrics(*months)
    return replace(hourly, counts={**hourly.counts, **bucket_conditions})


def hourly_metrics(*months: int) -> Tally:
    """Count the report month's resolved chats per hour of day."""
    return _total_chats(
        labels.is_resolved() & _ended_in(months), hour=F.hour("ended_at")
    )


def weekday_metrics(*months: int) -> Tally:
    """Count the report month's resolved chats per weekday, from Monday (0) to Sunday (6)."""
    return _total_chats(
        labels.is_resolved() & _ended_in(months), weekday=F.weekday("ended_at")
    )


def csat_metrics() -> Tally:
    """Aggregate CSAT surveys by month sent: responses, respondents and mean score.

    Includes rooms of any status. ``month_`` repeats the month when any user responded more
    than once; downstream consumers expect that column.
    """
    is_answered = labels.is_answered()
    closed_by_bot = labels.closed_by_bot()
    return Tally(
        where=F.col("csat_triggered_at").isNotNull(),
        keys={"month": F.month("csat_triggered_at")},
        counts={
            "total_submitted_csat": is_answered,
            "total_triggered_csat": F.lit(True),
            "bot_submitted_csat": is_answered & closed_by_bot,
            "agent_submitted_csat": is_answered & ~closed_by_bot,
        },
        means={"score": labels.rating()},
        member=F.when(is_answered, F.col("userid")),
        columns=[
            "total_triggered_csat",
            "total_submitted_csat",
            F.col(MEMBERS).alias("unique_user_submitted_csat"),
            "bot_submitted_csat",
            "agent_submitted_csat",
            round_half_up(F.col("score"), 2).alias("avg_csat_score"),
            F.when(F.col(REPEATERS).isNotNull(), F.col("month")).alias("month_"),
            F.col(REPEATERS).alias("recurring_user_submitted_csat"),
        ],
    )


def menu_metrics() -> Tally:
    """Count resolved chats per month and main-menu entry."""
    menu_entry = F.col(schema.MENU_COLUMN)
    return Tally(
        where=labels.is_resolved() & menu_entry.isNotNull(),
        keys={"month": F.month("ended_at"), "main_menu": menu_entry},
        counts={"main_menu_chat_counts": labels.has_roomcode()},
    )


def drops_metrics(*months: int) -> Tally:
    """Count the report month's bot-closed rooms of any status by last flow step."""
    return _total_chats(
        labels.closed_by_bot() & _ended_in(months), drops_at=F.col("last_step")
    )


def agent_metrics() -> Tally:
    """Compute monthly mean response times in seconds for resolved rooms closed by a human."""
    return Tally(
        where=labels.is_resolved() & labels.closed_by_human(),
        keys={"month": F.month("ended_at")},
        means={column: F.col(column) for column in RESPONSE_AVERAGES},
        columns=[
            round_half_up(F.col(c), 1).alias(name)
            for c, name in RESPONSE_AVERAGES.items()
        ],
    )


def recipe_metrics() -> Tally:
    """Count resolved chats per month and recipe (bot script) name."""
    month = F.month("ended_at")
    recipe = F.col("recipename")
    return _total_chats(labels.is_resolved(), month=month, RecipeName=recipe)


def bot_closure_metrics(*months: int) -> Tally:
    """Count the report month's resolved, bot-closed chats by closing comment."""
    condition = labels.is_resolved() & labels.closed_by_bot() & _ended_in(months)
    return _total_chats(condition, closing_comment=F.col("closingcomment"))


def _ended_in(months: tuple[int, ...]) -> Column:
    return F.month("ended_at").isin(list(months))


def _total_chats(condition: Column, **keys: Column) -> Tally:
    return Tally(condition, keys, counts={"total_chats": labels.has_roomcode()})
