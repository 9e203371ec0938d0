"""Batch and streaming readers for folders of CSV exports.

All files follow the same code path regardless of size, layout or compression: one listing, and one
scan in which each task streams the lines of whole files through ``csv_records``.
"""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.sources import csv_records, files
from roomtally.sources.tables import create_empty_table, create_file_stream_reader

Paths = str | list[str]

# Small files are coalesced into tasks of about this size, unless that would leave cores idle.
TASK_BYTES = 8 * 1024 * 1024

# These settings disable file splitting and give each file its own partition.
_NO_SPLIT_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
    str(1 << 44),
)

# Split lines on LF only, so that every CR reaches the parser.
_LINE_READ_OPTIONS = {"format": "text", "lineSep": "\n", "recursiveFileLookup": True}


def read_folder(
    spark: SparkSession,
    paths: Paths,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Recursively read the given folders or glob patterns into records and validation rows.

    The layout matches ``exports.parse_exports``. Each row has its file's ``file_path`` and
    ``modified_at``, plus any ``derived_columns`` computed from them. Files with no lines produce
    no rows; use ``find_empty_files`` to identify them.
    """
    scan_df = _no_split_session(spark).read.load(paths, **_LINE_READ_OPTIONS)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.input_size_in_bytes(scan_df) // TASK_BYTES,
    )
    lines_df = _with_file_metadata(scan_df)
    # A union is bound to the session of its first DataFrame, while the scan keeps its own config.
    caller_session_df = (
        create_empty_table(spark, lines_df.schema).limit(0).union(lines_df)
    )
    return _parse_lines(caller_session_df.coalesce(num_partitions)).withColumns(
        derived_columns or {}
    )


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the files that arrive in a folder, with the same schema as ``read_folder``."""
    scan_df = create_file_stream_reader(_no_split_session(spark), files_per_batch).load(
        files.literal(folder), **_LINE_READ_OPTIONS
    )
    return _parse_lines(
        _with_file_metadata(scan_df).coalesce(spark.sparkContext.defaultParallelism)
    )


def find_empty_files(listed_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return validation rows for listed files that were not validated as they have no lines."""
    unmatched_df = listed_df.join(
        validated_df.select("file_path"), "file_path", "left_anti"
    )
    empty_df = create_empty_table(listed_df.sparkSession, csv_records.PARSED_DDL)
    padded_df = empty_df.unionByName(unmatched_df, allowMissingColumns=True)
    return _select_output_columns(
        padded_df.withColumn("status", F.lit(csv_records.EMPTY))
    )


def extract_partition_value(partition_key: str) -> Column:
    """Extract the value of a ``partition_key=value`` segment of ``file_path``; null if absent."""
    values = F.regexp_extract_all("file_path", F.lit(f"/{partition_key}=([^/]*)"))
    value = F.replace(
        F.try_element_at(values, F.lit(-1)), F.lit("__HIVE_DEFAULT_PARTITION__")
    )
    return F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def client_id_from_path(
    spark: SparkSession, landing_path: str, depth: int = 1
) -> Column:
    """Derive the client ID from ``file_path``, using its ``clientid=`` partition if present.

    Otherwise the ID is the first ``depth`` folders, at most, under ``landing_path``. Deeper
    folders, such as date folders, are ignored.
    """
    relative_path = F.substr(
        "file_path", F.lit(len(files.qualify_path(spark, landing_path)) + 2)
    )
    parent_path = F.regexp_extract(relative_path, "(?s)^(.*)/", 1)
    return F.coalesce(
        extract_partition_value("clientid"), F.substring_index(parent_path, "/", depth)
    )


def _no_split_session(spark: SparkSession) -> SparkSession:
    """Return a session with the caller's config in which a single task reads each whole file."""
    session = _get_child_session(spark)
    current_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | _NO_SPLIT_CONF).items():
        is_hadoop_key = not key.startswith("spark.")
        if current_conf.get(key) != value and (
            is_hadoop_key or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


@lru_cache
def _get_child_session(spark: SparkSession) -> SparkSession:
    return spark.newSession()


def _with_file_metadata(scan_df: DataFrame) -> DataFrame:
    split_error = F.raise_error(
        F.concat(F.lit("an export was split: "), "_metadata.file_path")
    )
    line = F.when(F.col("_metadata.file_block_start") > 0, split_error).otherwise(
        F.col("value")
    )
    modified_at = F.unix_millis("_metadata.file_modification_time").alias("modified_at")
    return scan_df.select(
        F.col("_metadata.file_path").alias("uri"), modified_at, line.alias("line")
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    return _select_output_columns(
        lines_df.mapInArrow(csv_records.parse_files, csv_records.PARSED_DDL)
    )


def _select_output_columns(parsed_df: DataFrame) -> DataFrame:
    validation = F.when(
        F.col("status").isNotNull(),
        F.struct("file_path", *csv_records.VALIDATION_FIELDS),
    )
    modified_at = (
        F.timestamp_millis("modified_at").cast("timestamp_ntz").alias("modified_at")
    )
    return parsed_df.select(
        "file_path", modified_at, validation.alias("file"), *schema.ROOM_COLUMNS
    )
