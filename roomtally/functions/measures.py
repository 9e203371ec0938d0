"""Shared aggregate expressions. All of them support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    return F.count(F.lit(1))


def count_where(condition: Column) -> Column:
    """Count the rows matching ``condition``."""
    return F.count(F.when(condition, 1))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_where(condition: Column, count_col: Column | str) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, or return 0 if none match."""
    count_col = F.col(count_col) if isinstance(count_col, str) else count_col
    return F.coalesce(F.sum(F.when(condition, count_col)), F.lit(0)).cast("bigint")


def share_where(condition: Column) -> Column:
    """Return the fraction of all rows matching ``condition``."""
    return count_where(condition) / row_count()


def pooled_mean(sum_col: str, count_col: str) -> Column:
    """Compute the mean from partial sums and counts, or null if the total count is zero."""
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the lowest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def round_half_up(mean: Column, digits: int) -> Column:
    """Round half away from zero, even when floating-point error leaves a tie slightly too low."""
    return F.round(F.round(mean, 12), digits)
