"""Validate the headers of the platform's CSV exports and parse their room records.

An archive table such as ``export_files`` has one row per file, with the full text in ``content``.
``parse_exports`` turns those into records and validation rows, as ``landing`` does for files in
a folder.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions import csv_text
from roomtally.functions.evaluation import codegen_barrier
from roomtally.operators.tallies import Tally
from roomtally.sources.csv_records import ACCEPTED, EMPTY, REJECTED

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTIONS = 100

# The partition column of loaded exports, and its two values.
TABLE = "table"
RAW_ROOMS = "raw_rooms"
FILES = "files"


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Validate each file's header against the mandatory columns.

    Adds ``status``, ``missing_columns``, ``menu_column`` (as spelled in the file) and ``header``
    (the file's normalized column names).
    """

    def normalize_name(name: Column) -> Column:
        is_menu = F.lower(name).isin(*schema.MENU_HEADERS)
        return F.when(is_menu, schema.MENU_COLUMN).otherwise(F.lower(name))

    missing = F.array_except(F.lit(sorted(schema.MANDATORY_COLUMNS)), "header")
    status = (
        F.when(F.col("_line") == "", EMPTY)
        .when(F.size(missing) > 0, REJECTED)
        .otherwise(ACCEPTED)
    )
    return (
        files_df.withColumn("_line", csv_text.extract_header_record(F.col("content")))
        .withColumn("_spelled", csv_text.fields(F.col("_line")))
        .withColumn("header", F.transform("_spelled", normalize_name))
        .withColumn("status", status)
        .withColumns(
            {
                "missing_columns": F.when(
                    F.col("status") == REJECTED, F.array_join(missing, ",")
                ),
                "menu_column": F.get(
                    "_spelled", _header_index(F.lit(schema.MENU_COLUMN))
                ),
            }
        )
        .drop("_line", "_spelled")
    )


def parse_exports(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the records of accepted files plus one validation row per file, in a single scan.

    Records have the room columns, matched by header name and null where empty. Validation rows
    have their result in the ``file`` struct instead. Both retain the input columns in ``keep``.
    """
    is_accepted = F.col("status") == ACCEPTED
    validation = F.struct("file_path", "status", "missing_columns", "menu_column")
    lines_df = (
        validate_headers(files_df)
        .select(
            *keep,
            validation.alias("file"),
            F.when(is_accepted, F.col("content")).alias("content"),
            F.transform(F.lit(list(schema.ROOM_COLUMNS)), _header_index).alias(
                "positions"
            ),
        )
        .select(
            "*",
            F.posexplode_outer(csv_text.records(F.col("content"))).alias(
                "line", "record"
            ),
        )
    )
    is_record = F.coalesce(F.col("line") > 0, F.lit(False))
    parsed_df = lines_df.withColumn(
        "fields", F.when(is_record, csv_text.fields(F.col("record")))
    ).select(
        *keep,
        F.when(~is_record, F.col("file")).alias("file"),
        *(
            F.get("fields", F.get("positions", index)).alias(name)
            for index, name in enumerate(schema.ROOM_COLUMNS)
        ),
    )
    room_columns = (
        F.when(F.col(name) != "", F.col(name)).alias(name)
        for name in schema.ROOM_COLUMNS
    )
    return parsed_df.select(codegen_barrier(*keep, "file", *room_columns))


def filter_records(parsed_df: DataFrame) -> DataFrame:
    """Return only the room records, dropping the validation rows."""
    return parsed_df.filter(_is_record()).drop("file")


def read_records(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the records of all accepted files, with the room columns as strings."""
    return filter_records(parse_exports(files_df, keep))


def input_tally() -> Tally:
    """Build a tally of accepted files, those with a menu column, and records in parsed exports."""
    is_accepted = F.col("file.status") == ACCEPTED
    counts = {
        "accepted_files": is_accepted,
        "menu_files": is_accepted & F.col("file.menu_column").isNotNull(),
        "input_rows": _is_record(),
    }
    return Tally(where=F.lit(True), counts=counts)


def file_tally() -> Tally:
    """Build a tally of parsed export files by ``file_path`` and rejection ``reason``, if any."""
    keys = {"file_path": F.col("file.file_path"), "reason": _rejection_reason()}
    return Tally(~_is_record(), keys, counts={"times_listed": F.lit(True)})


def with_target_table(parsed_df: DataFrame) -> DataFrame:
    """Add the target ``table``: ``raw_rooms`` for records and ``files`` for validation rows.

    Partitioning a write by this column stores both from one scan of the exports. Rejected files
    also get a ``reason``.
    """
    target_table = F.when(_is_record(), RAW_ROOMS).otherwise(FILES)
    return parsed_df.withColumns(
        {"reason": _rejection_reason(), TABLE: target_table}
    ).drop("file")


def log_rejections(rejected_df: DataFrame) -> None:
    """Log up to ``MAX_LOGGED_REJECTIONS`` rejected files, plus the total if that limit is hit."""
    rows = (
        rejected_df.select("file_path", "reason")
        .orderBy("file_path")
        .take(MAX_LOGGED_REJECTIONS)
    )
    for row in rows:
        log.warning("rejected %s: %s", row.file_path, row.reason)
    if len(rows) == MAX_LOGGED_REJECTIONS:
        log.warning("rejected %d files in all", rejected_df.count())


def _is_record() -> Column:
    return F.col("file.status").isNull()


def _rejection_reason() -> Column:
    missing_message = F.concat(F.lit("missing columns: "), "file.missing_columns")
    return F.when(F.col("file.status") == EMPTY, "no header").otherwise(missing_message)


def _header_index(name: Column) -> Column:
    """Return the zero-based index of a column's first occurrence in ``header``, or -1 if absent."""
    return F.array_position("header", name).cast("int") - 1
