"""Entry points for running the reporting jobs on the tables in a data directory.

Most jobs read back the tables they wrote and return them in long format, with one row per table
row and measure. The export path defaults to a new folder in shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.jobs.reporting import fanout, monthly
from roomtally.jobs.reporting.requests import run_requests
from roomtally.plans.defaults import LAST_MONTH, REPORT_MONTH
from roomtally.plans.reports.catalog import report_cells
from roomtally.sources.archive import restore_files
from roomtally.sources.report_folders import DEFAULT_CLIENT
from roomtally.sources.scratch import new_output_path, create_scratch_folder
from roomtally.sources.tables import load_rooms, load_table


def monthly_report_run(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Restore the archived exports as CSV files in a landing folder and publish their reports."""
    landing_dir = create_scratch_folder(spark)
    restore_files(load_table(spark, data_dir, "export_files"), landing_dir)
    export_path = export_path or new_output_path(spark, "reports")
    tables = monthly.run_from_exports(
        spark, DEFAULT_CLIENT, landing_dir, export_path, month, allow_empty=True
    )
    return report_cells(tables)


def period_report_run(
    spark: SparkSession,
    data_dir: str,
    last_month: date = LAST_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Publish reports for the six calendar months up to ``last_month``."""
    rooms = load_rooms(spark, data_dir)
    export_path = export_path or new_output_path(spark, "reports")
    return report_cells(
        monthly.run_for_period(rooms, DEFAULT_CLIENT, export_path, last_month)
    )


def client_report_fanout(
    spark: SparkSession,
    data_dir: str,
    month: int = REPORT_MONTH,
    export_path: str | None = None,
) -> DataFrame:
    """Publish each client's reports to a separate folder."""
    rooms = load_rooms(spark, data_dir)
    tables = fanout.run_for_each_client(
        rooms, export_path or new_output_path(spark, "reports"), month
    )
    return report_cells(tables, by=["clientid"])


def report_month_backfill(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> DataFrame:
    """Backfill all twelve report months and return the five single-month reports."""
    rooms = load_rooms(spark, data_dir)
    export_path = export_path or new_output_path(spark, "reports")
    tables = fanout.run_for_each_month(rooms, DEFAULT_CLIENT, export_path)
    cells = report_cells(tables, by=["report_month"], value_type="bigint")
    return cells.withColumn("report_month", F.col("report_month").cast("int"))


def requested_report_runs(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Process the report request queue and return the status of each request."""
    requests = load_table(spark, data_dir, "report_requests")
    files = load_table(spark, data_dir, "export_files")
    return run_requests(
        requests, files, output_root or new_output_path(spark, "reports")
    )
