"""Compute exact percentiles of integer values for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and one column per named percentile for each group.

    Uses the nearest-rank method: percentile p is the value at rank ceil(n * p / 100) in ascending
    order. Keys and values must be non-null.

    Value counts are bucketed by the square root of the value. The bucket totals identify which
    buckets contain the target ranks, and only those are sorted. For values up to v, neither step
    processes more than about 2 * sqrt(v) rows per group.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.sqrt(F.abs(value)))
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", bucket)
    )

    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_band_rows").over(group_window.orderBy("_band"))
    target_ranks = {
        name: F.expr(f"(value_count * {percent} + 99) div 100")
        for name, percent in percentiles.items()
    }
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumns(
            {
                "_below": cumulative_count - F.col("_band_rows"),
                "value_count": F.sum("_band_rows").over(group_window),
            }
        )
        .filter(
            F.exists(
                F.array(*target_ranks.values()),
                lambda rank: (rank - F.col("_below")).between(1, F.col("_band_rows")),
            )
        )
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        value_counts.join(target_buckets, [*keys, "_band"])
        .withColumn("_reach", F.col("_below") + F.sum("_rows").over(bucket_window))
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.min(F.when(F.col("_reach") >= rank, value)).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )
