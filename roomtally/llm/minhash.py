"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature over each text's word shingles using universal hashing. Texts with
   identical shingle sets are reduced to one representative.
2. Bucket texts by signature band. Buckets with the same minimum document id are merged into a
   group to avoid comparing a pair once per band.
3. Compare group members in tiles of bounded size, first by signature and then by full shingle set.
   Each task emits a spanning forest instead of all matching pairs.
4. Merge the forests into connected components with large-star and small-star passes.
5. For groups that span several tiles, compare members that are still in different components in
   additional tiles. No candidate is skipped because its bucket is large.

Texts that only share boilerplate also produce large buckets. Before steps 3 and 5, they are pruned
using an exact similarity bound derived from shingle counts, which avoids comparing them pairwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.support import arrays
from roomtally.llm.support.frames import (
    Store,
    column,
    select_unique_texts,
    deduplicate_by_id,
    workspace,
)
from roomtally.llm.support.texts import Texts, Words, slice_batches
from roomtally.llm.support.tiles import assign_cross_tiles, assign_ring_tiles
from roomtally.operators.components import connected_components
from roomtally.operators.groups import join_totals
from roomtally.sources.scratch import materialize_lookup, materialize

# Number of hash values processed at a time, sized to fit in the CPU cache.
_CACHED_VALUES = 1 << 17


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``percent``. The band width is chosen so that such a pair shares no band with probability
    at most ``miss``. ``block_shingles`` bounds memory per task and does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    miss: float = 1e-5
    block_shingles: int = 300_000

    @property
    def band_width(self) -> int:
        def false_negative_rate(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (self.hashes // width)

        return max(
            (
                width
                for width in range(1, 33)
                if false_negative_rate(width) <= self.miss
            ),
            default=1,
        )

    @property
    def least_agreement(self) -> float:
        """Minimum number of equal signature values for a candidate pair: five standard deviations
        below the expected count at the similarity threshold."""
        expected = self.hashes * self.percent / 100
        return expected - 5 * math.sqrt(expected * (1 - self.percent / 100))


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each component is identified by its minimum ``doc_id``, which is the document that is kept.
    ASCII letters are lower-cased. A text shorter than a shingle counts as one shingle; a null text
    or one without words has no shingles and never matches. Texts are never truncated. Rows with a
    null id are dropped, duplicate ids resolve to the maximum text, and other columns are ignored.
    """
    return _find_duplicate_components(select_unique_texts(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    components = _find_duplicate_components(
        docs.select(F.col("doc_id").cast("long"), "text"), config
    )
    duplicate_ids = materialize_lookup(
        components.filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(
        *map(column, docs.columns)
    )


class ShingleSets:
    """Shingle sets for a batch of texts as a ragged array, with signatures and LSH band keys."""

    def __init__(self, texts: pa.Array, config: MinHashConfig) -> None:
        self.values, self.bounds = _distinct_shingles(texts, config)
        self.sizes = np.diff(self.bounds)
        self.signatures = self._minima(config.hashes)

        width = config.band_width
        positions = np.arange(config.hashes // width * width, dtype=np.uint64)
        salted_hashes = arrays.mix64(
            self.signatures[:, : len(positions)] + (positions << 32)
        )
        self.bands = (
            salted_hashes.reshape(len(texts), -1, width).sum(axis=2).view(np.int64)
        )

    def fingerprints(self) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(self.values[start:stop])
            for start, stop in pairwise(self.bounds)
        ]

    def _minima(self, num_hashes: int) -> np.ndarray:
        """Compute MinHash signatures using multiply-add hash functions with odd multipliers."""
        coefficients = arrays.mix64(np.arange(1, 2 * num_hashes + 1)).astype(np.uint32)
        multipliers, increments = coefficients.reshape(2, num_hashes, 1)
        keys = self.values.astype(np.uint32)
        non_empty = self.sizes > 0
        starts = self.bounds[:-1][non_empty]
        chunk_size = _CACHED_VALUES // (len(keys) + 1) + 1
        minima = []
        for offset in range(0, num_hashes, chunk_size):
            hashed = keys * (multipliers[offset : offset + chunk_size] | 1)
            hashed += increments[offset : offset + chunk_size]
            minima.append(np.minimum.reduceat(hashed, starts, axis=1))
        signatures = np.zeros((len(non_empty), num_hashes), np.uint32)
        signatures[non_empty] = np.concatenate(minima).T
        return signatures


def _distinct_shingles(
    texts: pa.Array, config: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
    words = Words(Texts(texts, fold_case=True))
    shingles, bounds = words.shingles(config.shingle_words, keep_short=True)
    for start, stop in pairwise(bounds):
        shingles[start:stop].sort()
    distinct_mask = arrays.run_starts(shingles, bounds)
    return shingles[distinct_mask], arrays.counts_to_bounds(
        arrays.row_sums(distinct_mask, bounds)
    )


def _find_duplicate_components(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = texts.withColumnRenamed("doc_id", "id")
    with workspace() as store:
        signatures = store(_compute_signatures(texts, config))
        non_empty = signatures.filter(F.col("n_shingles") > 0)
        representatives = non_empty.groupBy("fingerprint").agg(
            F.min("id").alias("node")
        )
        nodes = store(
            join_totals(signatures, representatives, ["fingerprint"], "left").drop(
                "fingerprint"
            )
        )
        members = store(
            _group_by_lsh_bucket(nodes.filter(F.col("id") == F.col("node")), config)
        )
        candidate_texts = texts.join(
            materialize_lookup(members.select("id").distinct()), "id", "left_semi"
        )
        components = _linked(members, candidate_texts, config, store)
        assignments = nodes.join(components, "node", "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "node", "id").alias("component_id"),
        )
        return materialize(
            assignments.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = ShingleSets(batch["text"], config)
            columns = [batch["id"], sets.sizes, sets.fingerprints(), list(sets.bands)]
            yield pa.record_batch(columns, ["id", "n_shingles", "fingerprint", "bands"])

    return texts.mapInArrow(
        hash_batches, "id long, n_shingles long, fingerprint binary, bands array<long>"
    )


def _group_by_lsh_bucket(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return texts that share an LSH bucket, using the bucket's minimum id as their ``group``."""
    weight = F.col("n_shingles") + config.hashes
    entries = signatures.select(
        "id", weight.alias("weight"), F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("group"), F.count("*").alias("n")
    )
    candidates = join_totals(entries, buckets.filter(F.col("n") > 1), ["bucket"])
    return candidates.select("group", "id", "weight").distinct()


def _linked(
    members: DataFrame, texts: DataFrame, config: MinHashConfig, store: Store
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a lower id."""

    def build_forests(tiles: DataFrame) -> DataFrame:
        tile_texts = tiles.select("group", "tile", "id", "party", "side").join(
            texts, "id"
        )
        return tile_texts.groupBy("group", "tile").applyInArrow(
            lambda tile: _build_spanning_forest(tile, config),
            "node long, component long",
        )

    candidates = prune_candidates(
        members.withColumn("party", F.col("id")), texts, config, store
    )
    ring_tiles = store(assign_ring_tiles(candidates, config.block_shingles))
    components = connected_components(
        build_forests(ring_tiles.withColumn("side", F.lit(0)))
    )
    multi_tile_members = ring_tiles.filter(F.col("blocks") > 2).select(members.columns)
    if multi_tile_members.isEmpty():
        return components
    clusters = multi_tile_members.distinct().join(
        components, F.col("id") == F.col("node"), "left"
    )
    clusters = store(
        clusters.select(*members.columns, F.coalesce("component", "id").alias("party"))
    )
    cross_edges = build_forests(
        assign_cross_tiles(
            prune_candidates(clusters, texts, config, store), config.block_shingles
        )
    )
    return connected_components(components.union(cross_edges))


def prune_candidates(
    members: DataFrame, texts: DataFrame, config: MinHashConfig, store: Store
) -> DataFrame:
    """Drop members that provably match no other cluster (``party``) in their ``group``.

    A shingle is exclusive (``private``) if it occurs in only one cluster. For two texts in different
    clusters, exclusive shingles count towards the union but not the intersection, which bounds their
    Jaccard similarity. Only groups with more than one tile of weight outside their largest cluster
    are pruned, because that is where the number of tiles grows quickly.
    """
    cluster_weights = members.groupBy("group", "party").agg(
        F.sum("weight").alias("weight")
    )
    residual_weights = cluster_weights.groupBy("group").agg(
        (F.sum("weight") - F.max("weight")).alias("rest")
    )
    large_groups = materialize_lookup(
        residual_weights.filter(F.col("rest") > 2 * config.block_shingles).select(
            "group"
        )
    )
    if large_groups.isEmpty():
        return members
    large_group_members, other_members = (
        members.join(large_groups, "group", how) for how in ("left_semi", "left_anti")
    )
    cluster_texts = texts.join(
        materialize_lookup(large_group_members.select("id", "party").distinct()), "id"
    )
    exclusive_counts = large_group_members.join(
        _count_exclusive_shingles(cluster_texts, config, store), "id", "left"
    )
    exclusive_counts = store(exclusive_counts.fillna({"private": 0}))
    min_counts = exclusive_counts.groupBy("group").agg(F.min("private").alias("fewest"))
    num_shingles = F.col("weight") - config.hashes
    can_match = 100 * (num_shingles - F.col("private")) >= config.percent * (
        num_shingles + F.col("fewest")
    )
    candidates = (
        join_totals(exclusive_counts, min_counts, ["group"])
        .filter(can_match)
        .select(members.columns)
    )
    return candidates.unionByName(other_members)


def _count_exclusive_shingles(
    texts: DataFrame, config: MinHashConfig, store: Store
) -> DataFrame:
    """Count shingles per ``id`` that occur in no other ``party``, omitting ids that have none."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            values, bounds = _distinct_shingles(batch["text"], config)
            sets = pa.ListArray.from_arrays(bounds, values.view(np.int64))
            yield batch.select(["id", "party"]).append_column("shingles", sets)

    sets = store(
        texts.mapInArrow(shingle_batches, "id long, party long, shingles array<long>")
    )
    entries = sets.select("id", "party", F.explode("shingles").alias("shingle"))
    shared_flags = entries.groupBy("shingle").agg(
        (F.min("party") != F.max("party")).alias("several")
    )
    shared_shingles = materialize_lookup(
        shared_flags.filter("several").select("shingle")
    )
    exclusive_shingles = entries.join(shared_shingles, "shingle", "left_anti")
    return exclusive_shingles.groupBy("id").agg(F.count("*").alias("private"))


def _build_spanning_forest(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Build a spanning forest over a tile's clusters, skipping pairs that are already connected.

    Each text is first compared with a small batch of preceding texts. Among dense near duplicates,
    that is enough to connect it to all the others, so the number of comparisons stays linear.
    """
    sets = ShingleSets(tile["text"].combine_chunks(), config)
    cluster_ids = tile["party"].to_numpy()
    sides = tile["side"].to_numpy()
    _, codes, doc_frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    last_seen_row = np.full(len(doc_frequencies), -1, np.int32)
    shared_counts = arrays.row_sums(doc_frequencies[codes] > 1, sets.bounds)

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, intersection_sizes: np.ndarray
    ) -> np.ndarray:
        union_sizes = sets.sizes[candidates] + sets.sizes[row] - intersection_sizes
        return candidates[100 * intersection_sizes >= config.percent * union_sizes]

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_jaccard(
            row, candidates, np.minimum(shared_counts[candidates], shared_counts[row])
        )
        candidates = candidates[(sets.bands[candidates] == sets.bands[row]).any(axis=1)]
        agreement = (sets.signatures[candidates] == sets.signatures[row]).sum(axis=1)
        candidates = candidates[agreement >= config.least_agreement]
        sizes = sets.sizes[candidates]
        last_seen_row[codes[sets.bounds[row] : sets.bounds[row + 1]]] = row
        is_shared = (
            last_seen_row[codes[arrays.concat_ranges(sets.bounds[candidates], sizes)]]
            == row
        )
        return filter_by_jaccard(
            row, candidates, arrays.row_sums(is_shared, arrays.counts_to_bounds(sizes))
        )

    roots = cluster_ids.copy()
    for row in range(1, len(tile)):
        pending = np.flatnonzero(sides[:row] == -sides[row])
        batch_size = 4
        while len(pending := pending[roots[pending] != roots[row]]):
            matched_roots = roots[
                np.append(find_matches(row, pending[:batch_size]), row)
            ]
            roots[(roots[:, None] == matched_roots).any(axis=1)] = matched_roots.min()
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
    changed = roots != cluster_ids
    return pa.table({"node": cluster_ids[changed], "component": roots[changed]})
