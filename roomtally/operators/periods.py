"""Compare category totals and shares month over month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous_month(
    totals: DataFrame,
    keys: Sequence[str],
    category_col: str,
    count_col: str,
    *sum_cols: str,
) -> DataFrame:
    """Add each category's totals for the previous calendar month as ``previous_<name>``.

    ``totals`` has one row per key, ``month`` and ``category_col``. The result covers months where
    a key has totals for both that month and the previous one. A category missing from one of the
    two is zero-filled. ``share`` and ``previous_share`` are its fractions of ``count_col``.
    """
    is_previous = F.col("_months_on") == 1
    aggregates = [
        F.sum(F.when(in_period, F.col(name)).otherwise(0)).alias(prefix + name)
        for name in (count_col, *sum_cols)
        for prefix, in_period in (("", ~is_previous), ("previous_", is_previous))
    ]
    month_window = Window.partitionBy(*keys, "month")
    shares = {
        f"{prefix}share": F.try_divide(
            prefix + count_col, F.sum(prefix + count_col).over(month_window)
        )
        for prefix in ("", "previous_")
    }
    return (
        totals.withColumn("_months_on", F.explode(F.lit([0, 1])))
        .groupBy(
            *keys, F.add_months("month", "_months_on").alias("month"), category_col
        )
        .agg(*aggregates)
        .withColumns(shares)
        .dropna(subset=list(shares))
    )
