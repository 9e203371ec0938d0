"""Classify rooms by status, closer, channel, device and rating.

String comparisons are exact, and nulls match no category, so a report's buckets may not
add up to its total.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally import schema

CLOSER_KINDS = ("bot", "assistant", "agent", "unknown")


def is_resolved() -> Column:
    return F.col("roomstatus") == schema.RESOLVED


def has_roomcode() -> Column:
    """Check for a room code. Only rows that have one count as chats."""
    return F.col("roomcode").isNotNull()


def closed_by_bot() -> Column:
    return F.col("closedby") == schema.BOT


def closed_by_assistant() -> Column:
    return F.col("closedby") == schema.ASSISTANT


def closed_by_human() -> Column:
    return ~F.col("closedby").isin(schema.BOT, schema.ASSISTANT)


def closer_kind() -> Column:
    """Classify who closed the room as ``bot``, ``assistant``, ``agent`` or ``unknown``."""
    return (
        F.when(closed_by_bot(), "bot")
        .when(closed_by_assistant(), "assistant")
        .when(closed_by_human(), "agent")
        .otherwise("unknown")
    )


def is_answered() -> Column:
    """Check whether the user submitted the CSAT survey."""
    return F.col("csat_submitted_at").isNotNull()


def rating() -> Column:
    """Return the CSAT score, or null if the survey was not submitted."""
    return F.when(is_answered(), F.col("csat_score"))


def is_valid_score(score: Column) -> Column:
    return score.between(schema.WORST_SCORE, schema.BEST_SCORE)


def is_low(score: Column) -> Column:
    return score <= schema.LOW_SCORE


def channel_bucket(channel: Column) -> Column:
    """Map a channel to ``livechat``, ``whatsapp`` or ``other``."""
    channels = schema.CHANNELS.items()
    return _first_match(
        channel, {name: channel == raw_value for name, raw_value in channels}
    )


def device_family(system: Column) -> Column:
    """Map an operating system to ``android``, ``ios``, ``macos``, ``windows`` or ``other``."""
    prefixes = schema.DEVICE_PREFIXES.items()
    return _first_match(
        system, {name: system.startswith(prefix) for name, prefix in prefixes}
    )


def _first_match(value: Column, conditions: dict[str, Column]) -> Column:
    label = F.when(value.isNull(), F.lit(None).cast("string"))
    for name, condition in conditions.items():
        label = label.when(condition, name)
    return label.otherwise(schema.OTHER)
