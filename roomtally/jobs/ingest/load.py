"""Load exports from a landing folder into raw, typed and clean room tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.concurrency import run_concurrently
from roomtally.functions.dates import month_start
from roomtally.plans.quality.faults import with_validation_errors
from roomtally.rooms import has_menu, typed_rooms
from roomtally.sources import exports, files, landing
from roomtally.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

NORMALIZED_COLUMNS = (
    "roomcode",
    "userid",
    "clientid",
    "roomstatus",
    "closedby",
    *schema.TYPED_COLUMNS.values(),
    "channel",
    "device",
    "last_step",
    schema.MENU_COLUMN,
    "recipeid",
    "recipename",
    "closingcomment",
    "exported_at",
)


class RowCountError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def load_exports(
    spark: SparkSession,
    paths: landing.Paths,
    folder: str,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write the records of CSV exports to ``<folder>/loaded/table=raw_rooms``, and return them.

    ``table=files`` beside it lists all files, with a ``reason`` for those that were rejected.
    Both have ``file_path`` and ``modified_at``, and the ``labels`` that are computed from them.
    """
    path = f"{folder}/loaded"
    table_col = F.col(exports.TABLE)
    parsed_df = landing.read_folder(spark, paths, labels)
    written_df = write_table(
        exports.with_target_table(parsed_df), path, partition_by=[exports.TABLE]
    )
    record_unread_files(
        files.list_input_files(parsed_df), written_df, path, labels or {}
    )
    rooms_df = written_df.filter(table_col == exports.RAW_ROOMS).drop(
        exports.TABLE, "reason"
    )
    log.info("read %d rows", rooms_df.count())
    return rooms_df


def read_loaded_files(
    spark: SparkSession, folder: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Read the ``labels``, ``file_path`` and ``reason`` of each loaded file as strings."""
    schema_ddl = ", ".join(
        f"{name} string" for name in (*labels, "file_path", "reason")
    )
    return read_table(
        spark, f"{folder}/loaded/{exports.TABLE}={exports.FILES}", schema_ddl
    )


def record_unread_files(
    input_files_df: DataFrame,
    written_df: DataFrame,
    path: str,
    labels: Mapping[str, Column],
) -> None:
    """Append entries for input files that yielded no lines to the table just written at ``path``.

    Logs these files along with all other rejected files.
    """
    processed_df = written_df.filter(F.col(exports.TABLE) == exports.FILES)
    unread_df = exports.with_target_table(
        landing.find_empty_files(input_files_df, processed_df).withColumns(labels)
    )
    unread_df.select(written_df.columns).write.mode("append").partitionBy(
        exports.TABLE
    ).parquet(path)
    is_rejected = (F.col(exports.TABLE) == exports.FILES) & F.col("reason").isNotNull()
    exports.log_rejections(
        read_table(written_df.sparkSession, path, written_df.schema).filter(is_rejected)
    )


def write_typed_rooms(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the typed rooms. All ten reports can run on it.

    The table is partitioned by chat end month, so single-month reports can prune partitions.
    """
    rooms_df = typed_rooms(raw_df)
    if not has_menu(rooms_df):
        rooms_df = rooms_df.withColumn(schema.MENU_COLUMN, F.lit(None).cast("string"))
    output_df = rooms_df.select(
        *NORMALIZED_COLUMNS, month_start(F.col("ended_at")).alias(schema.END_MONTH)
    )
    return write_table(output_df, path, partition_by=[schema.END_MONTH]).drop(
        schema.END_MONTH
    )


def quarantine(raw_df: DataFrame, folder: str) -> DataFrame:
    """Split raw rooms into ``table=clean`` and ``table=quarantine`` under ``<folder>/checked``.

    Both partitions are written in a single pass, with all input columns unchanged. Returns the
    quarantined rows, with their validation errors in ``faults``.
    """
    faults_col = F.col("faults")
    validated_df = with_validation_errors(raw_df).withColumns(
        {
            "table": F.when(faults_col == "", "clean").otherwise("quarantine"),
            "faults": F.when(faults_col != "", faults_col),
        }
    )
    written_df = write_table(validated_df, f"{folder}/checked", partition_by=["table"])
    valid_df, invalid_df = (
        written_df.filter(F.col("table") == name) for name in ("clean", "quarantine")
    )
    input_count, valid_count, invalid_count = run_concurrently(
        raw_df.sparkSession, lambda df: df.count(), [raw_df, valid_df, invalid_df]
    )
    if valid_count + invalid_count != input_count:
        raise RowCountError(
            f"read {input_count} rows, but wrote {valid_count} clean and {invalid_count} faulty"
        )
    log.info("%d of %d rows are in quarantine", invalid_count, input_count)
    return invalid_df.drop("table")
