"""Compact many small CSV exports into a few gzip files and verify that no data is lost."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.measures import count_where, row_count
from roomtally.jobs.ingest.load import RowCountError, load_exports, read_loaded_files
from roomtally.schema import ROOM_COLUMNS
from roomtally.sources import exports, files, landing
from roomtally.sources.scratch import materialize, create_scratch_folder
from roomtally.sources.tables import write_table

# Quote every value and disable trimming so that any string round-trips unchanged.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "compression": "gzip",
    "partitionOverwriteMode": "static",
}


def compact_exports(
    spark: SparkSession,
    paths: landing.Paths,
    folder: str,
    partition_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compact export records into partitioned CSV files under ``<folder>/exports``.

    ``partition_exprs`` are string columns derived from a file's ``file_path`` and ``modified_at``.
    Existing output is overwritten, and skipped files are listed in ``rejected_files``. The new
    files are read back as exports, and the job fails unless their records match the source.
    Returns source file counts and output record statistics for each partition.
    """
    keys = list(partition_exprs)
    scratch_folder = create_scratch_folder(spark)
    records_df = load_exports(spark, paths, scratch_folder, partition_exprs).select(
        *keys, *ROOM_COLUMNS
    )
    files_df = read_loaded_files(spark, scratch_folder, keys)
    write_table(
        files_df.filter(F.col("reason").isNotNull()), f"{folder}/rejected_files"
    )
    writer = (
        records_df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .options(**_CSV_WRITE_OPTIONS)
    )
    writer.partitionBy(*keys).csv(f"{folder}/exports")

    labels = {key: landing.extract_partition_value(key) for key in keys}
    written_df = landing.read_folder(spark, files.literal(f"{folder}/exports"), labels)
    dfs_to_compare = (records_df, exports.filter_records(written_df))
    expected_df, actual_df = (
        materialize(_summarize_records(df, keys)) for df in dfs_to_compare
    )
    if (
        mismatch := expected_df.subtract(actual_df)
        .union(actual_df.subtract(expected_df))
        .first()
    ):
        raise RowCountError(
            f"the compacted files differ from their sources: {mismatch}"
        )
    file_counts_df = files_df.groupBy(keys).agg(
        count_where(F.col("reason").isNull()).alias("accepted_files"),
        F.count("reason").alias("rejected_files"),
    )
    return file_counts_df.join(actual_df.drop("checksum"), keys, "left").fillna(0)


def _summarize_records(records_df: DataFrame, keys: list[str]) -> DataFrame:
    columns = list(map(F.col, ROOM_COLUMNS))
    # xxhash64 skips nulls, so replace them with empty strings, which never occur in the data.
    row_hash = F.xxhash64(*(F.coalesce(column, F.lit("")) for column in columns))
    return records_df.groupBy(keys).agg(
        row_count().alias("record_count"),
        F.count_distinct("roomcode").alias("distinct_rooms"),
        F.sum(sum(column.isNull().cast("int") for column in columns)).alias(
            "null_values"
        ),
        F.sum(F.length(F.concat_ws("", *columns))).alias("value_chars"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    )
