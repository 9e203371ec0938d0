"""Read and write monthly reports at ``<export>/<client>/<month>/output/<report>``."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally.concurrency import run_concurrently
from roomtally.sources import files
from roomtally.sources.tables import (
    create_empty_table,
    create_local_table,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)

DEFAULT_CLIENT = "default"
PREVIEW_ROWS = 10


def run_folder(export_path: str, client: str, month: int | str) -> str:
    """Return the run folder for a client and report month."""
    return f"{export_path.rstrip('/')}/{files.sanitize_relative_path(client)}/{month}"


def report_path(folder: str, report: str) -> str:
    """Return the path of a report within a run folder."""
    return f"{folder}/output/{report}"


def is_run_output(file_path: Column) -> Column:
    """Check whether a file is run output, which may share a directory tree with the exports."""
    return file_path.rlike("/[0-9-]+/(output/[a-z_]+|progress|rejected_files)/[^/]+$")


def write_report(table: DataFrame, folder: str, report: str) -> DataFrame:
    """Overwrite a report and return the stored data. An empty report is still readable."""
    log.info("writing %s", report_path(folder, report))
    return write_table(table, report_path(folder, report))


def commit_report(
    spark: SparkSession, staging_path: str, schema: StructType, folder: str, report: str
) -> None:
    """Publish the files in ``staging_path``, if any, as a report in a run folder.

    A new report is simply moved into place. A Spark job is needed only to overwrite an existing
    report, copy to another file system, or write an empty table.
    """
    path = report_path(folder, report)
    if files.exists(spark, staging_path) and files.move(spark, staging_path, path):
        files.write_note(spark, f"{path}/_SUCCESS", "")
    else:
        write_report(read_table(spark, staging_path, schema), folder, report)


def read_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    return spark.read.parquet(files.literal(report_path(folder, report)))


def read_report_from_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    report: str,
    schema: StructType,
    key_column: str,
) -> DataFrame:
    """Read a report from many run folders in one scan, with each folder's key in ``key_column``."""
    paths = [
        files.qualify_path(spark, report_path(folder, report))
        for folder in folders.values()
    ]
    keys_df = create_local_table(spark, **{"_path": paths, key_column: list(folders)})
    parent_path = F.regexp_extract(
        files.uri_to_path(F.col("_metadata.file_path")), "(?s)^(.*)/", 1
    )
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    reports_df = reader.parquet(*map(files.literal, paths))
    return (
        reports_df.withColumn("_path", parent_path).join(keys_df, "_path").drop("_path")
    )


def clear_report(spark: SparkSession, folder: str, report: str) -> None:
    """Truncate a report from a previous run so that it is not mistaken for current output."""
    if files.exists(spark, f"{report_path(folder, report)}/_SUCCESS"):
        stale_df = read_report(spark, folder, report)
        write_report(create_empty_table(spark, stale_df.schema), folder, report)


def preview(reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Show ten untruncated rows of each report and return those same rows. Nothing is written."""
    spark = next(iter(reports.values())).sparkSession

    def collect_preview(table: DataFrame) -> DataFrame:
        return spark.createDataFrame(table.limit(PREVIEW_ROWS).toArrow(), table.schema)

    previews = dict(
        zip(reports, run_concurrently(spark, collect_preview, reports.values()))
    )
    for name, preview_df in previews.items():
        print(name)
        preview_df.show(PREVIEW_ROWS, truncate=False)
    return previews
