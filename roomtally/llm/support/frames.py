"""Helpers for preparing operator input, staging intermediate tables and sampling training data."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.sources.scratch import BROADCAST_ROWS, materialize, staged

Store = Callable[[DataFrame], DataFrame]

# With Spark's 64 MB default, every task holds several times that amount in off-heap memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function that stages DataFrames in shared storage until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    This suits steps with materialized results, since nothing is recomputed from their shuffles.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless the user has configured it."""
    with ExitStack() as stack:
        if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
            spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
            stack.callback(spark.conf.unset, ARROW_BATCH_SETTING)
        yield


def deduplicate_by_id(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Keep the row with the greatest ``value`` per ``key``, for operators that need unique ids.

    Rows with a null key are dropped. If the duplicate keys are few enough to broadcast, rows
    with a unique key are not shuffled.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    num_duplicate_keys = duplicate_keys.count()
    if not num_duplicate_keys:
        return rows
    if num_duplicate_keys > BROADCAST_ROWS:
        return _keep_max_per_key(rows, key, value)
    keys = F.broadcast(materialize(duplicate_keys))
    duplicate_rows, unique_rows = (
        rows.join(keys, key, how) for how in ("left_semi", "left_anti")
    )
    deduplicated = unique_rows.unionByName(
        _keep_max_per_key(duplicate_rows, key, value)
    )
    return deduplicated.select(*map(column, rows.columns))


def _keep_max_per_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Keep the row with the greatest ``value`` per ``key``.

    Each task shuffles one row per key. Ties are broken by hashing the other columns as JSON,
    because maps are not orderable.
    """
    other_columns = F.struct(
        *(column(name) for name in rows.columns if name not in (key, value))
    )
    window = Window.partitionBy(key).orderBy(
        F.desc(value), F.xxhash64(F.to_json("others"))
    )
    candidates = rows.select(key, value, other_columns.alias("others"))
    top_rows = candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") == 1
    )
    return top_rows.select(key, value, "others.*").select(*map(column, rows.columns))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id as in ``deduplicate_by_id``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return deduplicate_by_id(texts, "doc_id", "text")


def left_join_sparse(
    docs: DataFrame, right: DataFrame, right_ids: DataFrame
) -> DataFrame:
    """Left join ``docs`` to ``right``, whose ``doc_id`` values must all appear in ``right_ids``.

    If those ids are few enough to broadcast, the remaining documents are not shuffled.
    """
    ids = materialize(right_ids.select("doc_id").distinct())
    if ids.count() > BROADCAST_ROWS:
        return docs.join(right, "doc_id", "left")
    matched, unmatched = (
        docs.join(F.broadcast(ids), "doc_id", how) for how in ("left_semi", "left_anti")
    )
    return matched.join(right, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


@dataclass(frozen=True)
class SampleLimit:
    """Upper limits on the ``rows`` and ``text_bytes`` of a training sample."""

    rows: int = 20_000
    text_bytes: int = 12 * 1024 * 1024

    def draw(self, table: DataFrame, text: str) -> DataFrame:
        """Deterministically sample rows with distinct, non-null ``text``, by lowest hash.

        Hashes and sizes are ranked first so that only the sampled texts are shuffled.
        """
        key = F.xxhash64(text).alias("key")
        size = F.octet_length(text).alias("size")
        sizes = (
            table.select(key, size).filter(F.col("size") <= self.text_bytes).distinct()
        )
        candidates = sizes.orderBy("key").limit(self.rows).toArrow()
        within_budget = candidates.filter(
            np.cumsum(candidates["size"].to_numpy()) <= self.text_bytes
        )
        keys = F.broadcast(
            table.sparkSession.createDataFrame(within_budget, sizes.schema)
        )
        rows = table.filter(F.col(text).isNotNull()).select(
            key, F.struct("*").alias("row")
        )
        sample = (
            rows.join(keys, "key", "left_semi")
            .groupBy("key")
            .agg(F.min("row").alias("row"))
        )
        return sample.select("row.*")
