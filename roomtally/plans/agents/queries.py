"""Entry points that run the agent analyses on the rooms table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.agents import performance, response_times
from roomtally.sources.tables import load_rooms, cast_to_session_timestamps


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly workload, response time and CSAT per agent, ranked within each client."""
    return performance.leaderboard(load_rooms(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of five rooms per agent and month for quality review."""
    return performance.review_sample(load_rooms(spark, data_dir))


def agent_adjusted_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's mean rating, adjusted for topic difficulty."""
    return performance.adjusted_scores(load_rooms(spark, data_dir))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact response time percentiles per client and month."""
    return response_times.percentiles(load_rooms(spark, data_dir))


def response_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chats whose first response was extremely slow for their client."""
    return cast_to_session_timestamps(
        response_times.outliers(load_rooms(spark, data_dir))
    )


def slow_response_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of days on which most of a client's first responses took over a minute."""
    return response_times.slow_streaks(load_rooms(spark, data_dir))
