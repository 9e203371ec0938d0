"""Fan out report runs across clients or months.

A single pass over the rooms computes the reports for all runs, and one job per report writes
them to staging. Each run then only has to move its tables to its own output folder.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally.concurrency import run_concurrently
from roomtally.jobs.reporting.monthly import MONTHS, Tables, report_month
from roomtally.operators.tallies import Tally, row_count_tally, compute_tallies
from roomtally.plans.reports.catalog import (
    MENU_REPORT,
    REPORTS,
    report_tallies,
    select_reports,
)
from roomtally.rooms import has_menu
from roomtally.sources import report_folders
from roomtally.sources.report_folders import run_folder
from roomtally.sources.scratch import create_scratch_folder
from roomtally.sources.tables import create_local_table, write_table

log = logging.getLogger(__name__)

_MONTH_COLUMN = "report_month"


@dataclass(frozen=True)
class ReportRun:
    """A report run for one ``source``, published to ``folder`` or previewed if that is unset."""

    source: str
    month: int
    folder: str | None
    has_menu: bool = True

    @property
    def reports(self) -> list[str]:
        return [report.name for report in select_reports(self.has_menu)]


class FailedRunsError(RuntimeError):
    """Raised when some runs fail to publish. All other runs are still published."""


def run_for_each_client(
    rooms_df: DataFrame, export_path: str, month: int | None
) -> Tables:
    """Publish every client's reports from its own rooms.

    Returns each report read back from all output folders, with a ``clientid`` column.
    """
    spark, month, include_menu = (
        rooms_df.sparkSession,
        report_month(month),
        has_menu(rooms_df),
    )
    with_source_df = rooms_df.withColumn("source", F.col("clientid"))
    tables = build_reports_by_source(
        with_source_df, [month], include_menu, sizes=row_count_tally()
    )
    clients = [row.source for row in tables.pop("sizes").collect()]
    folders = {client: run_folder(export_path, client, month) for client in clients}
    runs = [
        ReportRun(client, month, folder, include_menu)
        for client, folder in folders.items()
    ]
    _raise_on_failed_runs(publish_runs(spark, tables, runs))
    return _read_published_reports(spark, tables, folders, "clientid")


def run_for_each_month(rooms_df: DataFrame, client: str, export_path: str) -> Tables:
    """Publish one client's reports for all twelve report months.

    Returns each single-month report read back from all output folders, with a string
    ``report_month`` column.
    """
    spark = rooms_df.sparkSession
    include_menu = has_menu(rooms_df)
    tables = build_reports_by_source(
        rooms_df.withColumn("source", F.lit(client)), MONTHS, include_menu
    )
    runs = [
        ReportRun(client, month, run_folder(export_path, client, month), include_menu)
        for month in MONTHS
    ]
    _raise_on_failed_runs(publish_runs(spark, tables, runs))
    single_month_tables = {
        name: df for name, df in tables.items() if REPORTS[name].one_month
    }
    return _read_published_reports(
        spark,
        single_month_tables,
        {str(run.month): run.folder for run in runs},
        _MONTH_COLUMN,
    )


def build_reports_by_source(
    rooms_df: DataFrame,
    months: Sequence[int],
    include_menu: bool = True,
    **extra_tallies: Tally,
) -> Tables:
    """Compute the reports and ``extra_tallies`` from typed rooms, grouped by ``source``.

    Single-month reports are also grouped by ``report_month``.
    """
    tallies = {
        name: (
            tally.split_by(_MONTH_COLUMN, F.month("ended_at"))
            if REPORTS[name].one_month
            else tally
        )
        for name, tally in report_tallies(months, include_menu).items()
    }
    return compute_tallies(rooms_df, tallies | extra_tallies, by=["source"])


def publish_runs(
    spark: SparkSession, tables: Tables, runs: Sequence[ReportRun]
) -> list[ReportRun]:
    """Publish runs from the output of ``build_reports_by_source`` and return those that failed."""
    staging_folder = create_scratch_folder(spark)
    staged_tables = _stage_reports(spark, tables, runs, staging_folder)
    schemas = {name: _get_report_schema(df) for name, df in tables.items()}

    def publish_run(run_index: int) -> bool:
        run = runs[run_index]
        try:
            for name in run.reports:
                partition_path = f"{staging_folder}/{name}/run={run_index}"
                report_folders.commit_report(
                    spark, partition_path, schemas[name], run.folder, name
                )
            if not run.has_menu:
                report_folders.clear_report(spark, run.folder, MENU_REPORT.name)
        except Exception:
            log.exception("could not publish %s", run.folder)
            return False
        log.info("published %s", run.folder)
        return True

    for run_index, run in enumerate(runs):
        if not run.folder:
            log.info("preview of the reports of %s for month %d", run.source, run.month)
            run_filter = F.col("run") == str(run_index)
            report_folders.preview(
                {
                    name: staged_tables[name].filter(run_filter).drop("run")
                    for name in run.reports
                }
            )
    publish_indices = [run_index for run_index, run in enumerate(runs) if run.folder]
    return [
        runs[i]
        for i, succeeded in zip(
            publish_indices, run_concurrently(spark, publish_run, publish_indices)
        )
        if not succeeded
    ]


def _stage_reports(
    spark: SparkSession, tables: Tables, runs: Sequence[ReportRun], staging_folder: str
) -> Tables:
    """Write each report to ``<staging_folder>/<report>/run=<index in runs>``."""
    runs_df = create_local_table(
        spark,
        run=[str(run_index) for run_index in range(len(runs))],
        source=[run.source for run in runs],
        report_month=[str(run.month) for run in runs],
    ).withColumn(_MONTH_COLUMN, F.col(_MONTH_COLUMN).cast("int"))

    def stage_report(name: str) -> DataFrame:
        join_keys = ["source", _MONTH_COLUMN] if REPORTS[name].one_month else ["source"]
        report_df = (
            runs_df.select("run", *join_keys)
            .join(tables[name], join_keys)
            .drop(*join_keys)
        )
        return write_table(report_df, f"{staging_folder}/{name}", partition_by=["run"])

    return dict(zip(tables, run_concurrently(spark, stage_report, tables)))


def _read_published_reports(
    spark: SparkSession, tables: Tables, folders: Mapping[str, str], label_col: str
) -> Tables:
    def read_report(name: str) -> DataFrame:
        schema = _get_report_schema(tables[name])
        return report_folders.read_report_from_folders(
            spark, folders, name, schema, label_col
        )

    return dict(zip(tables, run_concurrently(spark, read_report, tables)))


def _get_report_schema(report_df: DataFrame) -> StructType:
    return StructType(
        [
            field
            for field in report_df.schema
            if field.name not in ("source", _MONTH_COLUMN)
        ]
    )


def _raise_on_failed_runs(failed_runs: Sequence[ReportRun]) -> None:
    if failed_runs:
        raise FailedRunsError(
            f"could not publish {', '.join(run.folder for run in failed_runs)}"
        )
