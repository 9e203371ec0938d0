"""Assign documents to evenly sized shards, co-locating linked ones by balanced label propagation.

Linked documents start evenly distributed. In each iteration, a join counts every document's
neighbours per shard, and documents with more neighbours in another shard request a move. Requests
are aggregated into a bounded number of batches, and quotas accept as many as shard capacity allows.
Unlinked documents then even out the shard loads. Everything runs as built-in DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from roomtally.llm.support.frames import select_unique_texts, workspace
from roomtally.operators.groups import join_totals
from roomtally.sources.scratch import LoopState, materialize

# Move requests are classified by floor(log2(gain)), capped at this value.
_MAX_GAIN = 3

# Number of request batches per gain class, with a minimum of one per pair of shards.
_RANK_BUCKETS = 16_384

# Number of hash buckets for running totals, which are computed within and then across buckets.
_BUCKETS = 8192


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for distributing documents across ``shards`` balanced shards.

    No move may push a shard above its even share by more than the fraction ``slack``.
    Propagation stops when no more moves are possible, or after ``passes`` iterations.
    """

    shards: int = 16
    slack: float = 0.005
    passes: int = 30


def shard_documents(
    docs: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Assign documents to shards, co-locating exact duplicates.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. The size is the text's
    byte length plus one, with null treated as empty. Duplicate groups larger than a shard are
    split, and a single oversized text gets a shard almost to itself. Rows with a null id are
    dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = select_unique_texts(docs).select(
        F.col("doc_id").alias("id"),
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha1(text)).alias("digest"),
    )
    with workspace() as store:
        nodes = store(doc_metadata)
        groups = nodes.groupBy("digest").agg(
            F.min("id").alias("first"), F.count("*").alias("n")
        )
        duplicates = join_totals(nodes, groups.filter(F.col("n") > 1), ["digest"])
        assigned = assign_balanced_shards(
            nodes.drop("digest"), duplicates.select("id", "first"), config
        )
    return assigned.withColumnRenamed("id", "doc_id")


def assign_balanced_shards(
    nodes: DataFrame, edges: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``nodes`` with a ``shard`` and a zero-based ``slot`` within it, in hash order.

    ``nodes`` must have a unique ``id`` and a positive ``size``, and is read several times.
    ``edges`` has two id columns; self-loops, duplicate edges and unknown ids are ignored.
    """
    total_size, mean_size = nodes.agg(F.sum("size"), F.avg("size")).first()
    edges = edges.toDF("id", "neighbour").filter(F.col("id") != F.col("neighbour"))
    with workspace() as store:
        adjacency = store(edges.union(edges.select("neighbour", "id")).distinct())
        degrees = adjacency.groupBy("id").agg(F.count("*").alias("degree"))
        with_degree = store(nodes.select("id", "size").join(degrees, "id", "left"))
        is_linked = F.col("degree").isNotNull()
        initial = store(
            _fill_least_loaded_shards(
                with_degree.filter(is_linked), [0] * config.shards
            )
        )
        capacity = (total_size or 0) * (1 + config.slack) / config.shards
        assigned = _propagate_labels(initial, adjacency, capacity, config)
        # Assign small documents last to even out the imbalance left by large ones.
        isolated = with_degree.filter(~is_linked)
        is_large = F.col("size") > F.lit(mean_size)
        for df in (isolated.filter(is_large), isolated.filter(~is_large)):
            assigned = assigned.union(
                store(
                    _fill_least_loaded_shards(
                        df, _compute_shard_loads(assigned, config)
                    )
                )
            )
        slots = _with_offset(
            assigned, ["shard"], F.lit(1), max(_BUCKETS // config.shards, 1)
        )
        return materialize(
            nodes.join(slots.selectExpr("id", "shard", "offset AS slot"), "id")
        )


def allocate_move_quotas(
    batches: Sequence[Row], loads: list[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return each shard's quota (an exclusive ``rank`` cutoff) and the resulting shard loads.

    All batches are accepted initially so that full shards can swap nodes. A shard over capacity
    then rejects its lowest-priority batches, which may cascade to their source shards.
    """
    new_loads = list(loads)
    accepted = [[] for _ in loads]
    for batch in sorted(batches, key=lambda batch: batch.rank):
        accepted[batch.target].append(batch)
        new_loads[batch.target] += batch.size
        new_loads[batch.shard] -= batch.size
    pending = set(range(len(loads)))
    while pending:
        shard = pending.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            batch = accepted[shard].pop()
            new_loads[shard] -= batch.size
            new_loads[batch.shard] += batch.size
            pending.add(batch.shard)
    return [
        incoming[-1].rank + 1 if incoming else 0 for incoming in accepted
    ], new_loads


def _propagate_labels(
    assigned: DataFrame, adjacency: DataFrame, capacity: float, config: ShardingConfig
) -> DataFrame:
    loop = LoopState()
    loads = _compute_shard_loads(assigned, config)
    idle_passes = 0
    for iteration in range(config.passes):
        requests = loop.advance(
            _build_move_requests(assigned, adjacency, iteration, config)
        )
        moves = requests.filter(F.col("target") != F.col("shard"))
        batches = (
            moves.groupBy("shard", "target", "rank")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        quotas, loads = allocate_move_quotas(
            [batch for batch in batches if batch.rank is not None], loads, capacity
        )
        is_accepted = F.col("rank") < F.get(F.lit(quotas), "target")
        shard = F.when(is_accepted, F.col("target")).otherwise(F.col("shard"))
        assigned = requests.withColumn("shard", shard).select(assigned.columns)
        idle_passes = 0 if any(quotas) else idle_passes + 1
        if not batches or idle_passes == 2:
            break
    return assigned


def _build_move_requests(
    assigned: DataFrame, adjacency: DataFrame, iteration: int, config: ShardingConfig
) -> DataFrame:
    """Add each node's ``target`` (its neighbours' most common shard) and move request ``rank``.

    Neighbours that swapped shards would remain separated, so a node gets a null rank and waits if
    its inertia exceeds the mean of its neighbours in the target shard. Inertia is the degree times
    a random factor between one and two. Its sign alternates per iteration so waiting nodes can move.
    """
    node_hash = F.pmod(F.xxhash64("id", F.lit(iteration // 2)), F.lit(1 << 40))
    nodes = assigned.withColumn(
        "inertia", (-1) ** iteration * F.col("degree") * (1 + node_hash / (1 << 40))
    )
    neighbours = nodes.selectExpr(
        "id AS neighbour", "shard AS target", "inertia AS pull"
    )
    votes = adjacency.join(neighbours, "neighbour").groupBy("id", "target")
    votes = votes.agg(F.count("*").alias("votes"), F.avg("pull").alias("pull"))
    is_current_shard = F.col("target") == F.col("shard")
    vote_summary = nodes.join(votes, "id", "left").groupBy(*nodes.columns)
    vote_summary = vote_summary.agg(
        F.max(F.struct("votes", is_current_shard, "pull", "target")).alias("best"),
        F.max(F.when(is_current_shard, F.col("votes")).otherwise(0)).alias(
            "home_votes"
        ),
    )
    gain = F.col("best.votes") - F.col("home_votes")
    gain_class = F.least(F.floor(F.log2(gain)), F.lit(_MAX_GAIN))
    num_batches = max(_RANK_BUCKETS // config.shards**2, 1)
    batch_id = (_MAX_GAIN - gain_class) * num_batches + node_hash % num_batches
    rank = F.when(
        F.col("inertia") < F.col("best.pull"), batch_id * config.shards + F.col("shard")
    )
    return vote_summary.select(*assigned.columns, "best.target", rank.alias("rank"))


def _compute_shard_loads(assigned: DataFrame, config: ShardingConfig) -> list[int]:
    load_by_shard = dict(assigned.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(config.shards)]


def _fill_least_loaded_shards(df: DataFrame, loads: list[int]) -> DataFrame:
    """Assign each row a ``shard`` by water-filling the least loaded shards to an equal load."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    cumulative_loads = enumerate(accumulate(sorted(loads)), 1)
    target_load = min(
        (total_size + load_sum) / count for count, load_sum in cumulative_loads
    )
    upper_bounds = list(accumulate(max(target_load - load, 0.0) for load in loads))
    midpoint = F.col("offset") + F.col("size") / 2
    shard = F.size(F.filter(F.lit(upper_bounds), lambda bound: bound <= midpoint))
    with_offsets = _with_offset(df, [], F.col("size"), _BUCKETS)
    return with_offsets.select(*df.columns, shard.alias("shard"))


def _with_offset(
    df: DataFrame, keys: list[str], weight: Column, num_buckets: int
) -> DataFrame:
    """Add ``offset``, the exclusive running total of ``weight`` per ``keys`` in hash order.

    Each sort is limited to one bucket, and only one row per bucket is broadcast.
    """
    df = df.withColumns(
        {"bucket": F.pmod(F.xxhash64("id"), F.lit(num_buckets)), "weight": weight}
    )
    totals = df.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))

    def exclusive_cumsum(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("weight").over(running_window) - F.col("weight")

    base_offset = exclusive_cumsum(Window.partitionBy(*keys).orderBy("bucket")).alias(
        "base"
    )
    local_offset = exclusive_cumsum(
        Window.partitionBy(*keys, "bucket").orderBy(F.xxhash64("id"), "id")
    )
    joined = df.join(
        F.broadcast(totals.select(*keys, "bucket", base_offset)), [*keys, "bucket"]
    )
    return joined.withColumn("offset", F.col("base") + local_offset)
