"""Mine frequent subsequences for all groups at once.

Implements PrefixSpan (Pei et al., 2001), one pattern length at a time. Each sequence is projected
only onto the frequent prefixes it contains, keeping the suffix after the first match.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.sources.scratch import materialize_lookup, materialize


def mine_frequent_subsequences(
    sequences: DataFrame,
    keys: Sequence[str],
    items_col: str,
    weight_col: str,
    *,
    min_count: int,
    min_percent: int,
    max_length: int,
) -> DataFrame:
    """Return each group's sequential patterns that meet the minimum support, allowing gaps.

    ``items_col`` is an array column, and ``weight_col`` holds the sequence's frequency. Keys must
    be non-null. The result has ``pattern``, its ``count``, and the group's ``total`` weight.
    """
    empty_prefix = F.array().cast(sequences.schema[items_col].dataType)
    projected = materialize(
        sequences.select(
            *keys, F.col(items_col).alias("rest"), F.col(weight_col).alias("weight")
        )
    ).withColumn("prefix", empty_prefix)
    totals = materialize_lookup(
        projected.groupBy(*keys).agg(F.sum("weight").alias("total"))
    )
    support = F.col("count")
    is_frequent = (support >= min_count) & (
        support * 100 >= F.col("total") * min_percent
    )

    levels: list[DataFrame] = []
    for _ in range(max_length):
        if levels:
            projected = _extend_prefixes(projected, levels[-1], keys)
        item_counts = (
            projected.withColumn("item", F.explode(F.array_distinct("rest")))
            .groupBy(*keys, "prefix", "item")
            .agg(F.sum("weight").alias("count"))
        )
        levels.append(
            materialize(item_counts.join(totals, list(keys)).filter(is_frequent))
        )

    pattern = F.array_append("prefix", F.col("item")).alias("pattern")
    return reduce(DataFrame.unionByName, levels).select(
        *keys, pattern, "count", "total"
    )


def _extend_prefixes(
    projected: DataFrame, frequent_items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extend each prefix with its frequent items, keeping the suffix after each first match."""
    extensions = frequent_items.groupBy(*keys, "prefix").agg(
        F.collect_list("item").alias("choices")
    )
    suffix_start = F.array_position("rest", F.col("item")).cast("int") + 1
    return (
        projected.join(materialize_lookup(extensions), [*keys, "prefix"])
        .withColumn("item", F.explode(F.array_intersect("rest", "choices")))
        .select(
            *keys,
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.slice("rest", suffix_start, F.size("rest")).alias("rest"),
            "weight",
        )
    )
