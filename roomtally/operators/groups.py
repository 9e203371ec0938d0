"""Handle skewed group sizes, where most groups fit in one task but some do not."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.sources.scratch import materialize_lookup, materialize

GroupTransform = Callable[[DataFrame], DataFrame]


def join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``totals`` aggregated by ``keys`` back onto ``df``, allowing for skewed keys.

    A plain join would reuse the aggregate's partitioning, which keeps adaptive query execution
    from splitting a skewed partition. Rebalancing also exposes the actual size of the totals,
    so they are broadcast if small enough.
    """
    return df.join(totals.hint("rebalance"), list(keys), how)


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    size_expr: Column,
    limit: int,
    small_transform: GroupTransform,
    large_transform: GroupTransform,
) -> DataFrame:
    """Transform each group according to whether its aggregate ``size_expr`` exceeds ``limit``.

    Groups within the limit use ``small_transform``, which may collect a group into one task. The
    rest use ``large_transform``. Both must produce the same result. Keys must be non-null.
    """
    df = materialize(df)
    oversized = (
        df.groupBy(*keys).agg(size_expr.alias("_size")).filter(F.col("_size") > limit)
    )
    if oversized.isEmpty():
        return small_transform(df)
    oversized = materialize_lookup(oversized)
    return small_transform(df.join(oversized, list(keys), "left_anti")).unionByName(
        large_transform(df.join(oversized, list(keys), "left_semi"))
    )
