"""Merge overlapping or nearby time spans (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.measures import sum_columns


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``max_gap`` apart.

    All other columns are summed. To limit skew, spans are first merged per key and start date.
    The rows left per key and day are then bounded by the number of gaps that fit in a day,
    even for hot keys.
    """
    sum_exprs = sum_columns(
        *(name for name in spans.columns if name not in (*keys, start_col, end_col))
    )

    def merge_within_groups(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(start_col)
        prev_max_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("_apart", F.col(start_col) > prev_max_end + F.lit(max_gap))
            .withColumn("_span", F.count_if("_apart").over(window))
            .groupBy(*group_keys, "_span")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *sum_exprs
            )
        )

    daily_spans = merge_within_groups(
        spans.withColumn("_day", F.col(start_col).cast("date")), [*keys, "_day"]
    )
    return merge_within_groups(daily_spans, keys).select(spans.columns)
