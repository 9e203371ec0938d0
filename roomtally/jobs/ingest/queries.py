"""Run the ingestion jobs on the tables in a data folder.

If no output folder is given, a job creates one in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.dates import month_start
from roomtally.jobs.ingest import load
from roomtally.jobs.ingest.compact import compact_exports
from roomtally.schema import ROOM_COLUMNS
from roomtally.sources import landing
from roomtally.sources.archive import restore_files
from roomtally.sources.scratch import new_output_path, create_scratch_folder
from roomtally.sources.tables import load_table, cast_to_session_timestamps


def read_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived exports as CSV files and load them into one raw table."""
    folder = create_scratch_folder(spark)
    restore_files(load_table(spark, data_dir, "export_files"), folder)
    labels = {
        "file_id": landing.extract_partition_value("file_id").cast("bigint"),
        "clientid": landing.extract_partition_value("clientid"),
    }
    rooms_df = load.load_exports(
        spark, folder, output or new_output_path(spark, "exports"), labels
    )
    return rooms_df.select(*labels, *ROOM_COLUMNS)


def compact_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived exports and compact them into gzip files by client and month."""
    folder = create_scratch_folder(spark)
    partition_cols = ["clientid", "month"]
    archive_df = load_table(spark, data_dir, "export_files")
    restore_files(
        archive_df.withColumn("month", month_start(F.col("modified_at"))),
        folder,
        partition_cols,
    )
    labels = {name: landing.extract_partition_value(name) for name in partition_cols}
    counts_df = compact_exports(
        spark, folder, output or new_output_path(spark, "compacted"), labels
    )
    return counts_df.withColumn("month", F.col("month").cast("date"))


def normalize_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rooms with parsed timestamps, durations and scores; malformed values become null."""
    raw_df = load_table(spark, data_dir, "chat_rooms")
    return cast_to_session_timestamps(
        load.write_typed_rooms(raw_df, output or new_output_path(spark, "typed"))
    )


def quarantine_bad_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid rooms separately, and return each invalid row with all its errors."""
    raw_df = load_table(spark, data_dir, "chat_rooms")
    invalid_df = load.quarantine(raw_df, output or new_output_path(spark, "rooms"))
    return cast_to_session_timestamps(
        invalid_df.select("roomcode", "clientid", "exported_at", "faults")
    )
