"""Scratch space on storage shared by all cluster nodes.

Intermediate results are materialized there as Parquet. This truncates the lineage, lets several
branches of a plan reuse one computation, and tolerates executor loss.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upper limits for size-checked broadcast joins.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 * 1024 * 1024

# Data this small cannot hold too many distinct rows to broadcast, so the row count is skipped.
TINY_BYTES = 256 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for the session.

    In local mode, this defaults to a temporary folder. On a cluster the setting is required,
    because a temporary folder would not be shared between nodes.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all machines share"
            )
        folder = _local_temp_folder()
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for output with no caller-specified path."""
    return f"{get_shared_folder(spark)}/roomtally/{purpose}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in the shared folder. It is deleted on application exit."""
    folder = new_output_path(spark, "scratch")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are deleted on application exit."""
    return _store(rows)[0]


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but for large data: the files are deleted when the block exits."""
    materialized_df, folder = _store(rows)
    try:
        yield materialized_df
    finally:
        _remove_folder(rows.sparkSession, folder)


@contextmanager
def safety_copy(rows: DataFrame, partition_by: Sequence[str]) -> Iterator[str]:
    """Back up ``rows`` and yield the backup folder, which is deleted only if the block succeeds."""
    folder = new_output_path(rows.sparkSession, "copy")
    rows.write.partitionBy(*partition_by).parquet(folder)
    yield folder
    _remove_folder(rows.sparkSession, folder)


class LoopState:
    """Checkpointed state of an iterative computation. Only the latest checkpoint is retained."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous one."""
        previous_folder = self._folder
        materialized_df, self._folder = _store(rows)
        if previous_folder:
            _remove_folder(rows.sparkSession, previous_folder)
        return materialized_df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table of distinct rows, with a broadcast hint if it is small.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return _broadcast_if_small(*_store(rows))


@contextmanager
def staged_lookup(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_lookup``, but the files are deleted when the block exits."""
    materialized_df, folder = _store(rows)
    try:
        yield _broadcast_if_small(materialized_df, folder)
    finally:
        _remove_folder(rows.sparkSession, folder)


def _broadcast_if_small(df: DataFrame, folder: str) -> DataFrame:
    size = files.size_in_bytes(df.sparkSession, folder)
    is_small = size <= TINY_BYTES or (
        size <= BROADCAST_BYTES and df.count() <= BROADCAST_ROWS
    )
    return F.broadcast(df) if is_small else df


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='roomtally-')}"


def _store(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(files.literal(folder)), folder


def _remove_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder created by this module."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)
