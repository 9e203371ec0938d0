"""Read the Parquet tables in a data folder, and write plain Parquet output.

A data folder contains ``chat_rooms``, ``room_updates``, ``export_files`` and
``report_requests``, each as a file or folder named ``<table>.parquet``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from roomtally.rooms import typed_rooms
from roomtally.sources import files


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from a data folder, casting its timestamps to ``timestamp_ntz``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")
    return _cast_columns_by_type(df, TimestampType(), TimestampNTZType())


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 5000
) -> DataFrame:
    """Stream the existing and newly arriving files of a table in a data folder."""
    # A streaming source requires a folder or a glob, and this glob also matches a single file.
    pattern = f"{data_dir.rstrip('/')}/{{{table_name}.parquet}}"
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        spark.read.parquet(pattern).schema
    )
    return _cast_columns_by_type(
        reader.parquet(pattern), TimestampType(), TimestampNTZType()
    )


def load_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rooms from a data folder's ``chat_rooms``, which may be raw or already typed."""
    return typed_rooms(load_table(spark, data_dir, "chat_rooms"))


def cast_to_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to session time zone timestamps, which any client can read."""
    return _cast_columns_by_type(df, TimestampNTZType(), TimestampType())


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with Snappy-compressed Parquet and return the stored table."""
    writer = rows.write.mode("overwrite").options(
        compression="snappy", partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))
    return stored_df.select(rows.columns) if partition_by else stored_df


def read_table(spark: SparkSession, path: str, columns: StructType | str) -> DataFrame:
    """Read the given columns from ``path``, or return an empty DataFrame if it does not exist."""
    schema = _to_struct_type(columns)
    if not files.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(files.literal(path)).select(schema.names)


def create_empty_table(spark: SparkSession, columns: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(_to_struct_type(columns)).alias("row"))
        .select("row.*")
    )


def create_local_table(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a DataFrame from strings held on the driver, such as paths."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def _to_struct_type(columns: StructType | str) -> StructType:
    return StructType.fromDDL(columns) if isinstance(columns, str) else columns


def _cast_columns_by_type(
    df: DataFrame, from_type: DataType, to_type: DataType
) -> DataFrame:
    names = [field.name for field in df.schema if field.dataType == from_type]
    return (
        df.withColumns({name: F.col(name).cast(to_type) for name in names})
        if names
        else df
    )
