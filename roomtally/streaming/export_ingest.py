"""Incremental ingestion of CSV exports from a landing folder."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import count_where, row_count
from roomtally.jobs.ingest.load import record_unread_files
from roomtally.schema import STORED_DDL
from roomtally.sources import exports
from roomtally.sources.exports import FILES, RAW_ROOMS, TABLE
from roomtally.sources.files import literal, uri_to_path, read_metadata_file
from roomtally.sources.landing import client_id_from_path
from roomtally.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Appends the records of each file under ``landing`` to the raw rooms table, exactly once.

    Each micro-batch reads its files once and writes both the room records and the file listing to
    ``loaded``. Files must arrive atomically, via a rename or an object upload. The first
    ``client_depth`` folders under ``landing`` identify the client.
    """

    def __init__(
        self, spark: SparkSession, folder: str, landing: str, client_depth: int = 1
    ):
        super().__init__(spark, folder)
        self.origin = {
            "clientid": client_id_from_path(spark, landing, client_depth),
            "exported_at": F.col("modified_at"),
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return exports.with_target_table(
            stream_df.withColumns(self.origin).drop("modified_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        written_df = self.append("loaded", batch_df, batch_id, TABLE)
        record_unread_files(
            self._taken_up(batch_id),
            written_df,
            self.part("loaded", batch_id),
            self.origin,
        )

    def rooms(self) -> DataFrame:
        """Return the raw rooms ingested so far. ``exported_at`` is the source file's arrival time."""
        return self._loaded(RAW_ROOMS, f"{STORED_DDL}, file_path string")

    def files(self) -> DataFrame:
        """Return every file received so far, with a ``reason`` if it was rejected."""
        return self._loaded(FILES, "clientid string, file_path string, reason string")

    def result(self) -> DataFrame:
        """Return counts of accepted files, rejected files and stored rows per client."""
        files_by_client = self.files().groupBy("clientid")
        rooms_by_client = self.rooms().groupBy("clientid")
        file_counts_df = files_by_client.agg(
            count_where(F.col("reason").isNull()).alias("accepted_files"),
            F.count("reason").alias("rejected_files"),
        )
        row_counts_df = rooms_by_client.agg(
            row_count().alias("stored_rows"),
            F.count_distinct("roomcode").alias("distinct_rooms"),
            count_where(labels.is_resolved()).alias("resolved_rows"),
        )
        return file_counts_df.join(row_counts_df, "clientid", "left").fillna(0)

    def _loaded(self, table: str, schema: str) -> DataFrame:
        loaded_df = self.read("loaded", f"{schema}, {TABLE} string")
        return loaded_df.filter(F.col(TABLE) == table).drop(TABLE)

    def _taken_up(self, batch_id: int) -> DataFrame:
        """List a batch's input files from Spark's checkpoint, including those that yield no rows."""
        first_offset = self._log_offset(batch_id - 1) + 1
        last_offset = self._log_offset(batch_id)
        log_names = ",".join(
            f"{offset},{offset}.compact"
            for offset in range(first_offset, last_offset + 1)
        )
        log_glob = f"{literal(self.path('checkpoint/sources/0'))}/{{{log_names}}}"
        entries_df = self.spark.read.json(
            log_glob, "path string, timestamp long, batchId long"
        )
        return (
            entries_df.filter(F.col("batchId").between(first_offset, last_offset))
            .distinct()
            .select(
                uri_to_path(F.col("path")).alias("file_path"),
                F.col("timestamp").alias("modified_at"),
            )
        )

    def _log_offset(self, batch_id: int) -> int:
        """Return a batch's end offset in the file source log."""
        if batch_id < 0:
            return -1
        offsets = read_metadata_file(
            self.spark, self.path(f"checkpoint/offsets/{batch_id}")
        )
        return json.loads(offsets.splitlines()[-1])["logOffset"]
