"""Process a queue of report requests.

A request holds the arguments for one run (``clientid``, ``base_path``, ``export_path`` and
``last_month``), plus its ``request_id`` and ``requested_at``. Its final status is one of:

* ``rejected``: an argument is missing or out of range;
* ``no_input``: there is no valid file under the base path;
* ``preview``: the export path is empty, so the reports were only previewed;
* ``replaced``: a later request targets the same folder, so this one was skipped;
* ``written``: its tables were written to its folder;
* ``failed``: its folder could not be written; see the log for details.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.jobs.reporting.fanout import (
    ReportRun,
    publish_runs,
    build_reports_by_source,
)
from roomtally.jobs.reporting.monthly import DEFAULT_LAG_DAYS, MONTHS
from roomtally.plans.reports.catalog import REPORTS
from roomtally.rooms import typed_rooms
from roomtally.sources import exports
from roomtally.sources.files import sanitize_relative_path
from roomtally.sources.scratch import materialize_lookup, materialize


def run_requests(requests: DataFrame, files: DataFrame, output_root: str) -> DataFrame:
    """Run all requests against a table of export files and return the status of each request.

    Export paths are resolved under ``output_root`` and cannot escape it. The files are scanned
    once for the whole queue, and only those needed by valid requests are parsed.
    """
    validated_requests = validate_requests(requests)
    valid_requests = validated_requests.filter("valid")
    requested_files = files.withColumn(
        "source", F.explode(_ancestor_paths(F.col("file_path")))
    ).join(
        materialize_lookup(valid_requests.select("source").distinct()),
        "source",
        "left_semi",
    )
    rooms = typed_rooms(exports.parse_exports(requested_files, keep=["source"]))
    months = valid_requests.agg(F.collect_set("report_month")).first()[0]
    reports = build_reports_by_source(rooms, months, inputs=exports.input_tally())
    outcomes = materialize(
        _assign_request_status(validated_requests, reports.pop("inputs"))
    )

    runs = {}
    for request in outcomes.filter(
        F.col("status").isin("written", "preview")
    ).collect():
        folder = (
            request.run_folder
            and f"{output_root}/{sanitize_relative_path(request.run_folder)}"
        )
        runs[request.request_id] = ReportRun(
            request.source, request.report_month, folder, request.menu_files > 0
        )
    failed_runs = publish_runs(requests.sparkSession, reports, list(runs.values()))

    has_failed = F.col("request_id").isin(
        [request_id for request_id, run in runs.items() if run in failed_runs]
    )
    is_written = (F.col("status") == "written") & ~has_failed
    table_count = len(REPORTS) - (F.col("menu_files") == 0).cast("int")
    return outcomes.select(
        "request_id",
        "report_month",
        F.when(has_failed, "failed").otherwise(F.col("status")).alias("status"),
        F.concat("run_folder", F.lit("/output")).alias("folder"),
        F.when(is_written, F.col("input_rows")).alias("input_rows"),
        F.when(is_written, table_count).alias("tables_written"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``report_month``, ``valid`` and ``source`` (the base path); strip trailing slashes."""
    default_month = F.month(
        F.date_sub(F.col("requested_at").cast("date"), DEFAULT_LAG_DAYS)
    )
    is_valid = (
        (F.col("clientid") != "")
        & (F.col("source") != "")
        & F.col("export_path").isNotNull()
        & F.col("report_month").isin(*MONTHS)
    )
    return requests.withColumns(
        {
            "source": F.rtrim("base_path", F.lit("/")),
            "export_path": F.rtrim("export_path", F.lit("/")),
            "report_month": F.coalesce("last_month", default_month),
        }
    ).withColumn("valid", F.coalesce(is_valid, F.lit(False)))


def _ancestor_paths(path: Column) -> Column:
    """Return all ancestor folders of ``path``, so that prefix matching can use an equi-join."""
    parts = F.split(path, "/")
    folders = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(
        folders, lambda _, depth: F.array_join(F.slice(parts, 1, depth + 1), "/")
    )


def _assign_request_status(
    validated_requests: DataFrame, input_stats: DataFrame
) -> DataFrame:
    no_write_status = (
        F.when(~F.col("valid"), "rejected")
        .when(F.zeroifnull("accepted_files") == 0, "no_input")
        .when(F.col("export_path") == "", "preview")
    )
    folder = F.concat_ws("/", "export_path", "clientid", "report_month")
    newest_first = Window.partitionBy("run_folder").orderBy(
        F.desc("requested_at"), F.desc("request_id")
    )
    write_status = F.when(F.row_number().over(newest_first) == 1, "written").otherwise(
        "replaced"
    )
    return (
        validated_requests.join(input_stats, "source", "left")
        .withColumn("run_folder", F.when(no_write_status.isNull(), folder))
        .withColumn("status", F.coalesce(no_write_status, write_status))
    )
