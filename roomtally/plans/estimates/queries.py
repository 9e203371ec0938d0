"""Entry points that compute approximate metrics on the rooms table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.estimates import sketches
from roomtally.sources.scratch import new_output_path
from roomtally.sources.tables import load_rooms, write_table


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per client and month, with totals across clients and months."""
    return sketches.unique_users(load_rooms(spark, data_dir))


def approx_users_from_daily_summaries(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a user sketch per client and day, then merge them into estimates for longer periods."""
    daily_sketches = sketches.daily_user_summaries(load_rooms(spark, data_dir))
    return sketches.users_by_period(
        write_table(daily_sketches, output_path or new_output_path(spark, "users"))
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate first response time percentiles over the full history."""
    return sketches.response_percentiles(load_rooms(spark, data_dir))


def approx_frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs with at least 0.1% of rooms, typically shared, test or abusive accounts."""
    return sketches.frequent_users(load_rooms(spark, data_dir))
