"""Skew-safe ordered processing within keys that may account for a large share of all rows.

Regular keys use one shuffle and a plain window. That would sort all rows of a hot key in one task,
so hot keys are split into chunks of consecutive rows instead. Windows run within each chunk, and
only one or two delegate rows per chunk enter a per-key window to propagate values across chunks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtally.operators.frequent import find_frequent_values

CHUNK = "_chunk"
DELEGATE = "_delegate"

# A key is hot if it fills half an average shuffle partition and has at least this many rows.
HOT_KEY_ROWS = 500

# Bounds on N in the hot key frequency threshold (1 in N rows), regardless of the partition count.
HOT_ONE_IN, FINEST_ONE_IN = 2000, 80_000


@dataclass(frozen=True)
class HotKeys:
    """The hot ``values`` of a key ``column``. They affect the query plan but never the result."""

    column: str
    values: Sequence[str] = ()

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HotKeys":
        """Detect hot keys in one scan of ``column``. There are at most ``2 * FINEST_ONE_IN``."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        inverse_support = min(max(2 * num_partitions, HOT_ONE_IN), FINEST_ONE_IN)
        hot_keys = find_frequent_values(df, column, inverse_support).filter(
            F.col("approx_rows") >= HOT_KEY_ROWS
        )
        return cls(column, [row[column] for row in hot_keys.collect()])

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        """Union the results of ``transform(df, chunked)`` for regular and hot non-null keys.

        Rows with regular keys are already partitioned by key when passed in, so aggregations and
        windows within a key need no further shuffle.
        """
        is_hot = F.col(self.column).isin(list(self.values))
        regular = transform(df.filter(~is_hot).repartition(self.column), False)
        return (
            regular.unionByName(transform(df.filter(is_hot), True))
            if self.values
            else regular
        )


def assign_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunked: bool
) -> DataFrame:
    """Assign each row a chunk id that is non-decreasing along ``order_by`` within its key.

    Chunks are range partitions, which are balanced as long as the rows have distinct sort keys.
    If ``chunked`` is false, each key is a single chunk.
    """
    if not chunked:
        return df.withColumn(CHUNK, F.lit(0))
    return df.repartitionByRange(*keys, *order_by).withColumn(
        CHUNK, F.spark_partition_id()
    )


def chunk_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and chunk."""
    return Window.partitionBy(*keys, CHUNK)


def delegate_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's delegate rows. Other rows stay partitioned by chunk."""
    return Window.partitionBy(*keys, F.when(~F.col(DELEGATE), F.col(CHUNK)))


def get_delegate_values(keys: Sequence[str], *columns: str) -> dict[str, Column]:
    """Return expressions that copy ``columns`` from a chunk's single delegate to all its rows."""
    return {
        name: F.max(F.when(F.col(DELEGATE), F.col(name))).over(chunk_window(keys))
        for name in columns
    }
