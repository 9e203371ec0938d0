"""Generate the ten report tables for one client and report month.

The input is read, parsed and aggregated in a single pass, so all tables see the same rooms
without caching them. The tables are then written concurrently.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.concurrency import run_concurrently
from roomtally.functions.dates import month_start, months_up_to
from roomtally.jobs.reporting.progress import Progress, get_finished_reports
from roomtally.operators.tallies import Tally, row_count_tally, compute_tallies
from roomtally.plans.reports.catalog import MENU_REPORT, REPORTS, report_tallies
from roomtally.rooms import has_menu, prefilter_by_months, typed_rooms
from roomtally.sources import exports, files, landing, report_folders
from roomtally.sources.report_folders import is_run_output, run_folder
from roomtally.sources.tables import write_table

log = logging.getLogger(__name__)

MONTHS = range(1, 13)
PERIOD_MONTHS = 6

# The report month defaults to the month of the date this many days before the run.
DEFAULT_LAG_DAYS = 30

Tables = dict[str, DataFrame]


class NoInputError(ValueError):
    """Raised when none of a run's input files is a valid export."""


def run_from_exports(
    spark: SparkSession,
    client: str,
    base_path: landing.Paths,
    export_path: str | None,
    month: int | None = None,
    resume: bool = False,
    allow_empty: bool = False,
) -> Tables:
    """Read the CSV exports under ``base_path`` and publish their reports.

    Files missing a required column are skipped, logged, and listed in ``rejected_files`` in
    the run folder. If no valid file remains, the run fails without overwriting existing reports,
    unless ``allow_empty`` is set. See ``run_from_rooms`` for the other arguments.
    """
    with _log_run(client):
        month = report_month(month)
        folder = _folder(export_path, client, month)
        parsed_exports = landing.read_folder(spark, base_path)
        tables = compute_tallies(
            typed_rooms(parsed_exports),
            {
                **_get_pending_reports(spark, report_tallies([month]), folder, resume),
                "input": exports.input_tally(),
                "files": exports.file_tally(),
            },
        )
        rejected = _get_rejected_files(parsed_exports, tables.pop("files"))
        input_stats = tables.pop("input").first()
        exports.log_rejections(rejected)
        if not (allow_empty or (input_stats and input_stats.accepted_files)):
            raise NoInputError(f"no acceptable export lies below {base_path}")
        log.info("read %d input rows", input_stats.input_rows if input_stats else 0)
        if folder:
            write_table(rejected, f"{folder}/rejected_files")
        if not (input_stats and input_stats.menu_files):
            tables.pop(MENU_REPORT.name, None)
        return publish(spark, tables, folder, resume)


def run_from_rooms(
    rooms: DataFrame,
    client: str,
    export_path: str | None,
    month: int | None = None,
    resume: bool = False,
) -> Tables:
    """Publish reports from typed rooms to ``<export_path>/<client>/<month>/output/<report>``.

    Existing tables are overwritten. With ``resume``, tables completed by the folder's latest run
    are neither recomputed nor rewritten. Without an export path, ten rows of each report are
    previewed instead.
    """
    spark = rooms.sparkSession
    with _log_run(client):
        month = report_month(month)
        folder = _folder(export_path, client, month)
        pending_reports = _get_pending_reports(
            spark, report_tallies([month], has_menu(rooms)), folder, resume
        )
        return publish(spark, build_reports(rooms, pending_reports), folder, resume)


def run_for_period(
    rooms: DataFrame,
    client: str,
    export_path: str | None,
    last_month: date,
    months: int = PERIOD_MONTHS,
) -> Tables:
    """Publish reports for the calendar months up to ``last_month``, matching on year and month.

    The folder is named like ``2024-03``. Single-month reports cover only ``last_month``.
    """
    with _log_run(client):
        if months not in MONTHS:
            raise ValueError(f"a period has 1 to 12 months, not {months}")
        folder = _folder(export_path, client, f"{last_month:%Y-%m}")
        period = months_up_to(last_month, months)
        tallies = {
            name: tally.only(month_start(F.col(REPORTS[name].dated_by)).isin(period))
            for name, tally in report_tallies(
                [last_month.month], has_menu(rooms)
            ).items()
        }
        candidates = prefilter_by_months(
            rooms, ["ended_at", "csat_triggered_at"], period
        )
        return publish(rooms.sparkSession, build_reports(candidates, tallies), folder)


def report_month(month: int | None, today: date | None = None) -> int:
    """Validate and return ``month``, or return the default for ``today`` if it is None."""
    if month is None:
        return ((today or date.today()) - timedelta(days=DEFAULT_LAG_DAYS)).month
    if month not in MONTHS:
        raise ValueError(f"the report month must be 1 to 12, not {month}")
    return month


def build_reports(rooms: DataFrame, tallies: Mapping[str, Tally]) -> Tables:
    """Compute reports in a single pass over typed rooms and log the input row count."""
    tables = compute_tallies(rooms, {**tallies, "input": row_count_tally()})
    log.info(
        "read %d input rows", sum(stats.rows for stats in tables.pop("input").collect())
    )
    return tables


def publish(
    spark: SparkSession,
    tables: Tables,
    folder: str | None,
    resume: bool = False,
    writer: Callable[[DataFrame, str, str], DataFrame] = report_folders.write_report,
) -> Tables:
    """Write reports to the run folder and return all reports the run has written so far.

    A table is marked complete once ``writer`` returns. Without a folder, the reports are
    previewed instead.
    """
    if not folder:
        return report_folders.preview(tables)
    progress = Progress.begin(spark, folder, resume)
    finished = get_finished_reports(spark, folder) if resume else {}

    def write_and_mark_finished(name: str) -> DataFrame:
        stored = writer(tables[name], folder, name)
        progress.finish(name)
        return stored

    if MENU_REPORT.name not in (*tables, *finished):
        report_folders.clear_report(spark, folder, MENU_REPORT.name)
    written = dict(
        zip(tables, run_concurrently(spark, write_and_mark_finished, tables))
    )
    return {
        name: report_folders.read_report(spark, folder, name) for name in finished
    } | written


def _get_rejected_files(
    parsed_exports: DataFrame, file_results: DataFrame
) -> DataFrame:
    """Return the ``file_path`` and rejection ``reason`` of files that produced no rooms."""
    empty_files = exports.with_target_table(
        landing.find_empty_files(files.list_input_files(parsed_exports), file_results)
    )
    all_results = file_results.select("file_path", "reason").union(
        empty_files.select("file_path", "reason")
    )
    return all_results.filter(
        F.col("reason").isNotNull() & ~is_run_output(F.col("file_path"))
    )


def _folder(export_path: str | None, client: str, month: int | str) -> str | None:
    if not client:
        raise ValueError("the client id must not be empty")
    log.info("reporting on month %s for client %r", month, client)
    return run_folder(export_path, client, month) if export_path else None


def _get_pending_reports(
    spark: SparkSession, tallies: Mapping[str, Tally], folder: str | None, resume: bool
) -> dict[str, Tally]:
    finished = get_finished_reports(spark, folder) if folder and resume else {}
    for name, attempt in finished.items():
        log.info("%s was finished by attempt %d", name, attempt)
    return {name: tally for name, tally in tallies.items() if name not in finished}


@contextmanager
def _log_run(client: str) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.exception("the report run of client %r failed", client)
        raise
    log.info("the report run of client %r is complete", client)
