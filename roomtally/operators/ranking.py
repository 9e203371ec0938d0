"""Rank and select top rows within groups, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position``.

    Spark also applies the window group limit before the shuffle, so each task sends at most ``n``
    rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on all other columns.

    Nulls sort lowest. ``aggregates`` are computed over all rows of the key and added as columns.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    columns = [
        name if name in keys else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return aggregated.select(*columns, *aggregated.columns[len(keys) + 1 :])


def with_count_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` of each row in its group by descending ``count_col``.

    Keys must be non-null. The window runs over distinct counts, and counts that sum to n have at
    most about sqrt(2n) distinct values.
    """
    higher_counts_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = F.coalesce(F.sum("_rows").over(higher_counts_window), F.lit(0))
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(F.count("*").alias("_rows"))
        .select(*keys, count_col, (preceding_rows + 1).cast("int").alias(rank_col))
    )
    return df.join(ranks, [*keys, count_col]).select(*df.columns, rank_col)
