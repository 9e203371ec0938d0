"""Queries that build individual monthly reports from the rooms in a data directory.

Each export query overwrites ``<export_path>/default/<month>/output/<report>`` and returns the
stored table. If no export path is given, it writes to a new directory in shared storage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.plans.defaults import REPORT_MONTH
from roomtally.plans.reports.catalog import MENU_REPORT, REPORTS
from roomtally.rooms import has_menu
from roomtally.sources.report_folders import (
    DEFAULT_CLIENT,
    preview,
    run_folder,
    write_report,
)
from roomtally.sources.scratch import new_output_path
from roomtally.sources.tables import load_rooms

log = logging.getLogger(__name__)


def chat_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export monthly chat volume, unique and recurring users, and bot and agent closures."""
    return _export_report(
        load_rooms(spark, data_dir), "chat_metrics", month, export_path
    )


def channel_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export the report month's chat counts per hour of day, by channel and device family."""
    return _export_report(
        load_rooms(spark, data_dir), "channel_metrics", month, export_path
    )


def hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export the report month's chat counts by hour of day."""
    return _export_report(
        load_rooms(spark, data_dir), "hourly_metrics", month, export_path
    )


def weekday_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export the report month's chat counts by day of the week."""
    return _export_report(
        load_rooms(spark, data_dir), "weekday_metrics", month, export_path
    )


def csat_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export monthly counts of CSAT surveys sent and answered, with the mean score."""
    return _export_report(
        load_rooms(spark, data_dir), "csat_metrics", month, export_path
    )


def menu_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export monthly chat counts per main-menu entry. Writes nothing without a menu column."""
    rooms = load_rooms(spark, data_dir)
    if not has_menu(rooms):
        log.info("the rooms have no menu column; skipping menu_metrics")
        return MENU_REPORT.build(
            rooms.withColumn(schema.MENU_COLUMN, F.lit("")).limit(0), month
        )
    return _export_report(rooms, "menu_metrics", month, export_path)


def drops_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export the report month's bot-closed chat counts by drop-off step."""
    return _export_report(
        load_rooms(spark, data_dir), "drops_metrics", month, export_path
    )


def agent_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export monthly mean response times for human agents."""
    return _export_report(
        load_rooms(spark, data_dir), "agent_metrics", month, export_path
    )


def recipe_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export chat counts per month and recipe name."""
    return _export_report(
        load_rooms(spark, data_dir), "recipe_metrics", month, export_path
    )


def bot_closure_metrics(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Export the report month's bot-closed chat counts by closing comment."""
    return _export_report(
        load_rooms(spark, data_dir), "bot_closure_metrics", month, export_path
    )


def report_preview(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Show the top ten rows of the bot closure report by chat count, without writing it."""
    table = REPORTS["bot_closure_metrics"].build(load_rooms(spark, data_dir), month)
    sorted_table = table.orderBy(F.desc("total_chats"), "closing_comment")
    return preview({"bot_closure_metrics": sorted_table})["bot_closure_metrics"]


def _export_report(
    rooms: DataFrame, report: str, month: int, export_path: str | None
) -> DataFrame:
    export_path = export_path or new_output_path(rooms.sparkSession, "reports")
    table = REPORTS[report].build(rooms, month)
    return write_report(table, run_folder(export_path, DEFAULT_CLIENT, month), report)
