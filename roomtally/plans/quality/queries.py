"""Queries that run data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.quality import export_checks, lateness, room_checks
from roomtally.sources.exports import read_records
from roomtally.sources.tables import load_rooms, load_table, cast_to_session_timestamps


def check_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header status, menu column, ragged records and any file it duplicates."""
    return export_checks.check_files(load_table(spark, data_dir, "export_files"))


def export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts of each client's exports and when each was first and last seen."""
    files = load_table(spark, data_dir, "export_files")
    return cast_to_session_timestamps(export_checks.header_layouts(files))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each client's exports and show where casting would be unsafe."""
    files = load_table(spark, data_dir, "export_files")
    return export_checks.infer_types(read_records(files, keep=["clientid"]))


def room_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each room column: missing and malformed values, cardinality and mode."""
    return room_checks.profile_columns(load_table(spark, data_dir, "chat_rooms"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map status, closer, channel, menu and recipe variants to their most common spelling."""
    return room_checks.spelling_variants(load_table(spark, data_dir, "chat_rooms"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported chat totals with input row counts and per-bucket counts."""
    return room_checks.reconcile_reports(load_rooms(spark, data_dir))


def export_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure export lag and count the chats that would miss an early report run."""
    return lateness.export_lateness(load_rooms(spark, data_dir))


def export_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each client's exports and estimate the number of missing rows."""
    return lateness.export_gaps(load_table(spark, data_dir, "chat_rooms"))
