"""Base class for checkpointed streaming jobs with idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomtally.sources.keyed_tables import KeyedTable
from roomtally.sources.tables import read_table, write_table


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``, alongside its checkpoint.

    On restart, Spark replays the uncommitted batch through ``apply``. Replays are idempotent: a
    batch overwrites its own partition of an append table, and a keyed table commits each batch only
    once. A keyed table derived from another table's previous state is updated before that table.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, running at an interval such as ``5 minutes`` or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def read(self, table: str, schema: str) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)

    def part(self, table: str, batch_id: int) -> str:
        return self.path(f"{table}/batch={batch_id}")

    def append(
        self, table: str, df: DataFrame, batch_id: int, *partition_columns: str
    ) -> DataFrame:
        """Overwrite the batch's partition of ``table`` with ``df`` and return the written rows."""
        return write_table(df, self.part(table, batch_id), partition_columns)

    def keyed(self, table: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(table), schema, keys)
