"""Volume queries over the rooms in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.defaults import LAST_MONTH
from roomtally.plans.volume import days, digest, hours, months
from roomtally.sources.tables import load_rooms, cast_to_session_timestamps


def monthly_digest(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH
) -> DataFrame:
    """Each client's month at a glance: volume, satisfaction, busiest times and top topics."""
    return digest.monthly_digest(load_rooms(spark, data_dir), month)


def six_month_scorecard(
    spark: SparkSession, data_dir: str, last_month: date = LAST_MONTH
) -> DataFrame:
    """Return each client's key metrics for the six calendar months up to ``last_month``."""
    return months.scorecard(load_rooms(spark, data_dir), last_month)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's month-over-month and year-over-year volume growth."""
    return months.month_over_month(load_rooms(spark, data_dir))


def client_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients within each month by volume, bot share and satisfaction."""
    return months.peer_ranking(load_rooms(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chats and exact distinct users by client, month and channel, with all subtotals."""
    return months.rollup(load_rooms(spark, data_dir))


def menu_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each menu entry's share of chats."""
    return months.menu_share_shift(load_rooms(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chat counts per client with moving averages and a month-to-date total."""
    return days.trend(load_rooms(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chat counts per client, flagging days far above the weekday baseline."""
    return days.detect_spikes(load_rooms(spark, data_dir))


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH
) -> DataFrame:
    """Return each client's chat load for every weekday and hour in one calendar month."""
    return hours.heatmap(load_rooms(spark, data_dir), month)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours of the day per client and month."""
    return hours.peak_hours(load_rooms(spark, data_dir))


def peak_load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest one-hour sliding window per client and month."""
    return cast_to_session_timestamps(hours.peak_window(load_rooms(spark, data_dir)))
