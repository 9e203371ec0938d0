"""K-modes clustering (Huang, 1998) of weighted sets, for all groups at once.

The distance between two sets is the size of their symmetric difference, and a cluster's centre is
the set of items present in a weighted majority of its members. Members stay distributed across
the executors and are only joined to their group's few centres.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.operators.ranking import top_n_per_group
from roomtally.sources.scratch import materialize_lookup, materialize


def cluster_sets(
    df: DataFrame, keys: Sequence[str], items_col: str, weight_col: str, count: int
) -> DataFrame:
    """Add each row's ``cluster``, one of ``count`` per group, and its ``distance`` to the centre.

    ``items_col`` must be an array without duplicates or nulls. Keys must be non-null. The first
    centre is the highest-weight row, and each subsequent one is the row with the largest weighted
    squared distance to its nearest centre. Centres are then updated to their cluster modes until
    convergence. Converged groups are skipped in later iterations.
    """
    keys = list(keys)
    df = materialize(df).withColumns(
        {"_items": F.col(items_col), "_weight": F.col(weight_col)}
    )
    seed_rows = top_n_per_group(df, keys, [F.desc("_weight"), "_items"], 1)
    centres = materialize_lookup(
        seed_rows.select(*keys, F.array("_items").alias("_centres"))
    )
    for _ in range(count - 1):
        centres = materialize_lookup(
            _add_farthest_centre(_assign_clusters(df, centres, keys), keys)
        )
    unconverged = centres
    while not unconverged.isEmpty():
        modes = _majority_items(_assign_clusters(df, unconverged, keys), keys).toDF(
            *keys, "_moved"
        )
        new_centres = F.coalesce("_moved", "_centres")
        updates = {
            "_centres": new_centres,
            "_moved": new_centres != F.sort_array("_centres"),
        }
        updated = materialize_lookup(
            centres.join(modes, keys, "left").withColumns(updates)
        )
        centres = updated.drop("_moved")
        unconverged = updated.filter("_moved").drop("_moved")
    return _assign_clusters(df, centres, keys).drop("_items", "_weight", "_centres")


def _assign_clusters(df: DataFrame, centres: DataFrame, keys: list[str]) -> DataFrame:
    def compute_distance(centre: Column, cluster: Column) -> Column:
        intersection_size = F.size(F.array_intersect("_items", centre))
        distance = F.size("_items") + F.size(centre) - 2 * intersection_size
        return F.struct(distance.alias("distance"), cluster.alias("cluster"))

    nearest = F.array_min(F.transform("_centres", compute_distance))
    return df.join(centres, keys).select("*", F.inline(F.array(nearest)))


def _add_farthest_centre(members: DataFrame, keys: list[str]) -> DataFrame:
    cost = F.col("_weight") * F.col("distance") ** 2
    extended_centres = F.when(cost > 0, F.array_append("_centres", F.col("_items")))
    farthest = top_n_per_group(members, keys, [cost.desc(), "_items"], 1)
    return farthest.select(
        *keys, F.coalesce(extended_centres, "_centres").alias("_centres")
    )


def _majority_items(members: DataFrame, keys: list[str]) -> DataFrame:
    # Append a null sentinel item to every member, so its summed weight is the cluster's total.
    cluster_keys = [*keys, "cluster"]
    majority_item = F.when(2 * F.col("_holders") > F.col("_members"), F.col("_item"))
    return (
        members.withColumn("_item", F.explode(F.array_append("_items", F.lit(None))))
        .groupBy(*cluster_keys, "_item")
        .agg(F.sum("_weight").alias("_holders"))
        .withColumn(
            "_members", F.max("_holders").over(Window.partitionBy(cluster_keys))
        )
        .groupBy(cluster_keys)
        .agg(F.sort_array(F.collect_list(majority_item)).alias("_centre"))
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list("_centre")).alias("_centres"))
    )
