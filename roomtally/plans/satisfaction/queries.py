"""Queries that run CSAT analyses on the rooms in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.satisfaction import scores
from roomtally.sources.tables import load_rooms


def csat_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate and score distribution for the bot, assistant and agents."""
    return scores.breakdown(load_rooms(spark, data_dir))


def csat_by_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CSAT scores by agent first response time."""
    return scores.by_response_time(load_rooms(spark, data_dir))


def csat_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose changes in each client's mean score into topic mix and score effects."""
    return scores.change_by_topic(load_rooms(spark, data_dir))
