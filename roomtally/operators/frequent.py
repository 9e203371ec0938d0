"""Find frequent values (heavy hitters) in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.measures import row_count

SALT_COLUMN = "lane"
_SALT_BUCKETS = 256


def with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, ``lane``, for pre-aggregating per-task sketches before the final merge."""
    return df.withColumn(SALT_COLUMN, F.spark_partition_id() % _SALT_BUCKETS)


def find_frequent_values(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Return values found in at least ``1 / inverse_support`` of rows with a non-null ``column``.

    Each value has its ``approx_rows`` and the exact ``total_rows``. The sketch is sized to keep the
    count error below a quarter of the threshold. Filtering at three quarters of the threshold
    therefore gives no false negatives, and no false positives below half the threshold.
    """
    max_tracked = 12 * inverse_support
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {2 * inverse_support})"
    return (
        with_salt(df.select(F.col(column).alias("value")).dropna())
        .groupBy(SALT_COLUMN)
        .agg(
            row_count().alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        # Without a grouping key, a task with no input would fail when emitting its empty sketch.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_rows"), F.expr(top_k_expr).alias("candidates"))
        .select(F.inline("candidates").alias(column, "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * F.col("total_rows") / inverse_support)
    )
