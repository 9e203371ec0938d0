"""Partition groups of any size into tiles small enough for pairwise comparison in one task.

Each member is a row with a ``group``, an ``id`` and a ``weight``. A group is hashed into blocks of
about ``limit`` total weight, and a tile contains at most two blocks. Rows are replicated per tile,
never per pair of members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.operators.groups import join_totals


def assign_ring_tiles(members: DataFrame, limit: int) -> DataFrame:
    """Assign each member a ``tile`` shared with the next block and one shared with the previous.

    The cost is linear. A group of one or two ``blocks`` forms a single tile containing all its
    members. In larger groups, the overlap between tiles is enough to connect a dense cluster.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / limit).alias("blocks")
    )
    num_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("id"), num_blocks)
    tiles = F.when(num_blocks > 2, F.array(block, (block + 1) % num_blocks)).otherwise(
        F.array(F.lit(0))
    )
    return join_totals(members, block_counts, ["group"]).withColumn(
        "tile", F.explode(tiles)
    )


def assign_cross_tiles(members: DataFrame, limit: int) -> DataFrame:
    """Assign tiles so that each member pairs with each member of another ``party`` exactly once.

    A party is a set of members that need not be compared with each other. Two members are paired
    in a ``tile`` if their ``side`` values sum to zero. The heaviest party of a large group gets
    dedicated blocks that never share a tile with each other, so the cost of a huge cluster is its
    size times the size of the rest of the group.
    """
    party_weights = members.groupBy("group", "party").agg(
        F.sum("weight").alias("weight")
    )
    total_weight = F.sum("weight")
    heaviest = F.max(F.struct("weight", "party"))
    core_weight = F.when(total_weight > 2 * limit, heaviest["weight"]).otherwise(0)
    layouts = party_weights.groupBy("group").agg(
        F.when(core_weight > 0, heaviest["party"]).alias("core"),
        F.ceil(core_weight / limit).alias("core_blocks"),
        F.when(core_weight > 0, F.ceil((total_weight - core_weight) / limit))
        .otherwise(1)
        .alias("rest_blocks"),
        F.count("*").alias("parties"),
    )
    in_core = F.col("party").eqNullSafe(F.col("core"))
    id_hash = F.xxhash64("id")
    core_blocks, rest_blocks, block, other_block = map(
        F.col, ("core_blocks", "rest_blocks", "block", "other")
    )
    num_tiles = F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
    replicated = join_totals(
        members, layouts.filter(F.col("parties") > 1), ["group"]
    ).select(
        *members.columns,
        F.when(in_core, rest_blocks + F.pmod(id_hash, core_blocks))
        .otherwise(F.pmod(id_hash, rest_blocks))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    tile = F.shiftleft(F.least(block, other_block), 32) + F.greatest(block, other_block)
    side = F.signum(block - other_block).cast("int")
    return replicated.select(*members.columns, tile.alias("tile"), side.alias("side"))
