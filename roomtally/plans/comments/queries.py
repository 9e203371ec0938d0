"""Entry points that run the comment analyses on the rooms table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.comments import topics, wording
from roomtally.sources.tables import load_rooms


def closing_comment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bot closure report with near-duplicate comments grouped together."""
    return wording.bot_comment_groups(load_rooms(spark, data_dir))


def closing_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms in each client's agent comments, with their mean chat ratings."""
    return wording.top_agent_terms(load_rooms(spark, data_dir))


def closing_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics found in agent comments and their monthly volume per client."""
    return topics.monthly_topics(load_rooms(spark, data_dir))
