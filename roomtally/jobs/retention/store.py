"""Room storage partitioned by source table and export month, with support for hard deletes.

Only changed partitions are rewritten, in place, so that no copy of the old data remains. The new
data is first staged in shared storage and recorded in a journal, which lets the next run complete
an interrupted rewrite.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.concurrency import run_concurrently
from roomtally.schema import STORED_DDL
from roomtally.sources import files
from roomtally.sources.keyed_tables import period_of
from roomtally.sources.scratch import safety_copy
from roomtally.sources.tables import create_empty_table, read_table, write_table

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ["source", "export_month"]
_SCHEMA = f"source string, update_id bigint, {STORED_DDL}, erased boolean, export_month string"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 64


@dataclass(frozen=True)
class RoomStore:
    """Room table partitioned as ``<folder>/rooms/source=<table>/export_month=<month>``."""

    spark: SparkSession
    folder: str

    def fill(self, **tables: DataFrame) -> None:
        """Overwrite the store with the given tables of raw rooms or updates."""
        rows = create_empty_table(self.spark, _SCHEMA)
        for source, table in tables.items():
            source_rows = table.withColumn("source", F.lit(source))
            rows = rows.unionByName(source_rows, allowMissingColumns=True).select(
                rows.columns
            )
        metadata_columns = {
            "erased": F.lit(False),
            "export_month": period_of(F.col("exported_at")),
        }
        files.write_note(self.spark, self._journal, "")
        with _unsorted_writes(self.spark):
            write_table(
                rows.withColumns(metadata_columns),
                f"{self.folder}/rooms",
                _PARTITION_COLUMNS,
            )

    def read(self) -> DataFrame:
        """Complete any interrupted rewrite, then return all rows."""
        # An empty or incomplete journal means that no rewrite has started.
        with suppress(json.JSONDecodeError):
            staging_path, partitions = json.loads(
                files.read_metadata_file(self.spark, self._journal)
            )
            self._finish(staging_path, partitions)
            log.warning(
                "finished a stopped rewrite; its copy %s can now be deleted",
                staging_path,
            )
        return read_table(self.spark, f"{self.folder}/rooms", _SCHEMA)

    def rewrite(self, rows: DataFrame, changed_rows: DataFrame) -> None:
        """Overwrite each partition present in ``changed_rows`` with its data from ``rows``."""
        partitions = changed_rows.agg(F.collect_set(_partition_path())).first()[0]
        if partitions:
            replacement_rows = rows.filter(_partition_path().isin(partitions))
            with _unsorted_writes(self.spark), safety_copy(
                replacement_rows, _PARTITION_COLUMNS
            ) as staging_path:
                files.write_note(
                    self.spark, self._journal, json.dumps([staging_path, partitions])
                )
                self._finish(staging_path, partitions)

    @property
    def _journal(self) -> str:
        return f"{self.folder}/rewrite.json"

    def _finish(self, staging_path: str, partitions: list[str]) -> None:
        data_schema = (
            create_empty_table(self.spark, _SCHEMA).drop(*_PARTITION_COLUMNS).schema
        )

        def overwrite_partition(partition: str) -> None:
            staged_rows = read_table(
                self.spark, f"{staging_path}/{partition}", data_schema
            )
            write_table(staged_rows, f"{self.folder}/rooms/{partition}")

        if not files.exists(self.spark, staging_path):
            raise FileNotFoundError(
                f"the copy {staging_path} is needed to finish a stopped rewrite"
            )
        run_concurrently(self.spark, overwrite_partition, partitions)
        files.write_note(self.spark, self._journal, "")


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so a task keeps one file open per output partition.

    By default, a task first sorts all its rows by partition, and uncompressed rows take many times
    their on-disk size. Here it sorts only the rows that remain after reaching the open file limit.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), _OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _partition_path() -> Column:
    """Return a row's partition path relative to the table root."""
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in _PARTITION_COLUMNS)
    )
