"""Pre-ingestion checks for CSV export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions import csv_text
from roomtally.functions.measures import count_where, row_count
from roomtally.functions.parsing import parse_time
from roomtally.operators.groups import join_totals
from roomtally.sources import exports
from roomtally.sources.scratch import materialize

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_LEADING_ZERO_PATTERN = r"^[+-]?0[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+\.[0-9]+\z"


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file's header, count its ragged records and identify duplicate files.

    Duplicates are matched by client and SHA-256 digest to avoid shuffling file contents.
    """
    field_counts = F.transform(
        csv_text.records(F.col("content")),
        lambda record: F.size(csv_text.fields(record)),
    )
    header_width = F.size("header")
    counts = {
        "record_count": F.greatest(F.size("widths") - 1, F.lit(0)),
        "short_records": F.size(F.filter("widths", lambda width: width < header_width)),
        "long_records": F.size(F.filter("widths", lambda width: width > header_width)),
    }
    metadata_columns = [
        "file_id",
        "clientid",
        "status",
        "missing_columns",
        "menu_column",
    ]
    checked = materialize(
        exports.validate_headers(files)
        .withColumn("widths", field_counts)
        .select(
            *metadata_columns,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            F.sha2("content", 256).alias("digest"),
        )
    )
    dedup_keys = ["clientid", "digest"]
    originals = checked.groupBy(dedup_keys).agg(F.min("file_id").alias("original"))
    return join_totals(checked, originals, dedup_keys).select(
        *metadata_columns, *counts, F.nullif("original", "file_id").alias("copy_of")
    )


def header_layouts(files: DataFrame) -> DataFrame:
    """List each client's header layouts and when each was first and last seen.

    Headers that differ only in case or in the spelling of the menu column count as one layout.
    """
    return (
        exports.validate_headers(files)
        .groupBy("clientid", F.array_join("header", ",").alias("layout"), "status")
        .agg(
            row_count().alias("files"),
            F.min("modified_at").alias("first_seen_at"),
            F.max("modified_at").alias("last_seen_at"),
        )
        .filter(F.col("status") != exports.EMPTY)
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type for each client's room columns, with supporting counts.

    A single malformed value makes a column a string. ``zero_led_count`` counts the IDs that
    would lose leading zeros, and could collide with others, if the column were cast to integer.
    """
    value = F.col("value")
    unpivoted = records.unpivot(
        "clientid", list(schema.ROOM_COLUMNS), "column_name", "value"
    )
    counts = unpivoted.groupBy("clientid", "column_name").agg(
        F.count(value).alias("value_count"),
        count_where(value.rlike(_INTEGER_PATTERN)).alias("whole_count"),
        count_where(value.rlike(_DECIMAL_PATTERN)).alias("decimal_count"),
        F.count(parse_time(value)).alias("time_count"),
        count_where(value.rlike(_LEADING_ZERO_PATTERN)).alias("zero_led_count"),
    )
    value_count = F.col("value_count")
    integer_count = F.col("whole_count")
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(value_count == integer_count, "integer")
        .when(value_count == integer_count + F.col("decimal_count"), "decimal")
        .when(value_count == F.col("time_count"), "timestamp")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)
