"""User queries over the rooms in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.users import identity, profiles, retention, returns
from roomtally.sources.tables import load_rooms, load_table, cast_to_session_timestamps


def recurring_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users in the recurring-user metric: those with multiple chats in a month."""
    return cast_to_session_timestamps(
        profiles.recurring_users(load_rooms(spark, data_dir))
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, most frequent channel, latest topic and satisfaction."""
    return cast_to_session_timestamps(
        profiles.user_profiles(load_rooms(spark, data_dir))
    )


def new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per client and month."""
    return retention.new_and_returning(load_rooms(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of users grouped by their first active month."""
    return retention.cohorts(load_rooms(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day distinct user counts per client."""
    return retention.rolling_users(load_rooms(spark, data_dir))


def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often users return soon after a chat, a measure of first-contact resolution."""
    return returns.repeat_contact_rate(load_rooms(spark, data_dir))


def channel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count channel transitions between each user's consecutive chats."""
    return returns.channel_switches(load_rooms(spark, data_dir))


def low_score_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when users returned after giving a low rating."""
    return cast_to_session_timestamps(
        returns.low_score_followup(load_rooms(spark, data_dir))
    )


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the user ids that belong to the same person to avoid double counting."""
    return identity.linked_ids(
        load_table(spark, data_dir, "chat_rooms"),
        load_table(spark, data_dir, "room_updates"),
    )
