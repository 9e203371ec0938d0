"""Near-duplicate detection for embeddings using multi-index hashing in Hamming space.

1. Learn rotations on a bounded sample, and encode every vector as a binary code.
2. Group the index entries, without their vectors, by hash table key. Entries with a neighbour
   within the Hamming radius become candidates.
3. Fetch the original vectors for the candidates only, and compare them by cosine similarity in
   bounded tiles. A pair is counted only in the first table where it collides. Each tile emits link
   counts and a spanning forest.

Vectors that are guaranteed to link with each other form a cluster (the ``party`` column), whose
internal links are counted without any comparison. This applies to identical vectors, and to all
vectors within half the threshold angle of the centroid of a dense cluster in the sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.embeddings.quantisation import Quantiser, normalize_rows
from roomtally.llm.support import arrays
from roomtally.llm.support.frames import Store, deduplicate_by_id, workspace
from roomtally.llm.support.tiles import assign_cross_tiles
from roomtally.operators.components import connected_components
from roomtally.operators.groups import join_totals
from roomtally.sources.scratch import materialize_lookup, materialize

# Minimum neighbourhood size for a sampled vector to seed a dense cluster.
_MIN_CLUSTER_VECTORS = 8


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``cosine``.

    ``recall`` is the target recall for pairs exactly at the threshold; it is higher for more similar
    pairs. The key length is chosen so that a bucket holds about ``bucket_vectors`` vectors. The
    quantiser is fitted on at most ``sample_vectors``. ``block_vectors`` bounds memory use per task.
    """

    cosine: float = 0.95
    recall: float = 0.998
    bucket_vectors: int = 256
    sample_vectors: int = 8192
    block_vectors: int = 1024


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, config: SimilaritySearchConfig = SimilaritySearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    Each connected component is identified by its lowest ``vec_id``, which is the row marked as
    kept. Cosine similarity is computed in double precision, and no pair below the threshold is
    linked. Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked; nor are vectors of different dimensions. Rows with a null id are dropped, duplicate ids
    resolve to the greatest vector, and other columns are ignored.
    """
    input_df = embeddings_df.select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    )
    input_df = deduplicate_by_id(input_df, "id", "embedding")
    valid_df = input_df.filter(_is_valid_vector(F.col("embedding")))
    with workspace() as store:
        linked_df = input_df.select("id").join(
            _links(valid_df, config, store), "id", "left"
        )
        component_col = F.coalesce("component", "id")
        result_df = linked_df.select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component_col.alias("component_id"),
            (component_col == F.col("id")).alias("kept"),
        )
        return materialize(result_df)


def find_dense_clusters(
    sample: np.ndarray, cluster_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find dense clusters of vectors with cosine similarity of at least ``cluster_threshold`` to a seed.

    Return the centroids, and the sample with each cluster replaced by its centroid.
    """
    blocks = np.array_split(sample.astype(np.float32), len(sample) // 512 + 1)
    neighbour_counts = np.concatenate(
        [(block @ sample.T >= cluster_threshold).sum(axis=1) for block in blocks]
    )
    cluster_means = []
    unassigned = np.ones(len(sample), bool)
    for seed in np.argsort(-neighbour_counts, kind="stable")[
        : np.sum(neighbour_counts >= _MIN_CLUSTER_VECTORS)
    ]:
        if unassigned[seed]:
            in_cluster = unassigned & (sample @ sample[seed] >= cluster_threshold)
            cluster_means.append(sample[in_cluster].mean(axis=0))
            unassigned &= ~in_cluster
    centroids = normalize_rows(np.reshape(cluster_means, (-1, sample.shape[1])))
    return centroids, np.vstack([centroids, sample[unassigned]])


def _is_valid_vector(vector: Column) -> Column:
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    return (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def _links(
    vectors_df: DataFrame, config: SimilaritySearchConfig, store: Store
) -> DataFrame:
    """Compute ``n_links`` and ``component`` for each ``id``."""
    n_vectors, dim = vectors_df.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    if not n_vectors:
        return vectors_df.select(
            "id", F.lit(0).alias("n_links"), F.col("id").alias("component")
        )
    common_dim_df = vectors_df.filter(F.size("embedding") == dim)
    sample = (
        common_dim_df.orderBy(F.xxhash64("id")).limit(config.sample_vectors).toArrow()
    )
    cluster_threshold = math.cos(math.acos(config.cosine) / 2) + 1e-9
    centroids, sample = find_dense_clusters(
        _to_unit_vectors(sample["embedding"].combine_chunks(), dim), cluster_threshold
    )
    key_bits = max(8, math.ceil(math.log2(n_vectors / config.bucket_vectors)))
    quantiser = Quantiser.fit(sample, key_bits, config.cosine, config.recall)

    encoded_df = store(
        _encode_vectors(vectors_df, quantiser, centroids, cluster_threshold)
    )
    distinct_df = encoded_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        *(F.min_by(name, "id").alias(name) for name in ("crowd", "keys", "sketch")),
    )
    clusters_df = distinct_df.groupBy("crowd").agg(
        F.min("id").alias("party"), F.sum("copies").alias("size")
    )
    distinct_df = store(join_totals(distinct_df, clusters_df, ["crowd"]))

    candidates_df = store(
        _select_candidates(distinct_df, quantiser.radius, 2 * config.block_vectors)
    )
    tiles_df = assign_cross_tiles(
        candidates_df.withColumn("weight", F.lit(1)), config.block_vectors
    )
    tile_vectors_df = tiles_df.join(
        distinct_df.select("id", "copies", "keys"), "id"
    ).join(vectors_df, "id")
    matches_df = tile_vectors_df.groupBy("group", "tile").applyInArrow(
        lambda tile: _rerank(tile, config.cosine),
        "id long, links long, party long, lowest long",
    )
    matches_df = store(matches_df)
    components_df = connected_components(matches_df.select("party", "lowest")).toDF(
        "party", "component"
    )
    external_links_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
    n_links_col = F.col("size") - 1 + F.coalesce("links", F.lit(0))
    result_df = distinct_df.join(external_links_df, "id", "left").join(
        components_df, "party", "left"
    )
    component_col = F.coalesce("component", "party").alias("component")
    result_df = result_df.select("digest", n_links_col.alias("n_links"), component_col)
    return encoded_df.select("id", "digest").join(result_df, "digest")


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Resize the vectors to ``dim`` elements and L2-normalise them.

    Shorter vectors are zero-padded; longer ones have their elements summed by index modulo ``dim``.
    """
    lengths = vectors.value_lengths().to_numpy()
    column_indices = (
        arrays.concat_ranges(np.zeros(len(lengths), np.int64), lengths) % dim
    )
    flat_indices = (
        arrays.bounds_to_row_indices(arrays.counts_to_bounds(lengths)) * dim
        + column_indices
    )
    resized = np.bincount(
        flat_indices, vectors.flatten().to_numpy(), len(lengths) * dim
    )
    return normalize_rows(resized.reshape(-1, dim))


def _encode_vectors(
    vectors_df: DataFrame,
    quantiser: Quantiser,
    centroids: np.ndarray,
    cluster_threshold: float,
) -> DataFrame:
    """Compute each vector's ``digest``, binary code and cluster key (``crowd``).

    The cluster key is the index of the vector's dense cluster, or its digest if it has none.
    """
    dim = len(quantiser.mean)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["embedding"]
            unit_vectors = _to_unit_vectors(vectors, dim)
            lengths = vectors.value_lengths().to_numpy()
            keys, sketches = quantiser.encode(unit_vectors)
            digests = list(
                map(xxhash.xxh3_128_digest, vectors.to_numpy(zero_copy_only=False))
            )
            cluster_keys = list(digests)
            for row, centroid_index in np.argwhere(
                (unit_vectors @ centroids.T >= cluster_threshold)
                & (lengths == dim)[:, None]
            ):
                cluster_keys[row] = centroid_index.tobytes()
            columns = [
                batch["id"],
                digests,
                cluster_keys,
                list(keys ^ lengths[:, None]),
                list(sketches),
            ]
            yield pa.record_batch(columns, ["id", "digest", "crowd", "keys", "sketch"])

    code_schema = "keys array<long>, sketch array<long>"
    return vectors_df.mapInArrow(
        encode_batches, f"id long, digest binary, crowd binary, {code_schema}"
    )


def _select_candidates(distinct_df: DataFrame, radius: int, limit: int) -> DataFrame:
    """Select entries whose sketch is within Hamming ``radius`` of another cluster's in their bucket.

    Buckets with more than ``limit`` entries skip this filter and are returned in full.
    """

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        sketch_words = _to_matrix(bucket["sketch"]).view(np.uint64).T
        cluster_ids = bucket["party"].to_numpy()
        distances = sum(np.bitwise_count(word[:, None] ^ word) for word in sketch_words)
        is_candidate = (distances <= radius) & (cluster_ids[:, None] != cluster_ids)
        return bucket.drop_columns("sketch").filter(is_candidate.any(axis=1))

    entries_df = distinct_df.select(
        F.explode("keys").alias("group"), "id", "party", "sketch"
    )
    hot_keys_df = materialize_lookup(
        entries_df.groupBy("group").count().filter(F.col("count") > limit)
    )
    buckets = entries_df.join(hot_keys_df, "group", "left_anti").groupBy("group")
    filtered_df = buckets.applyInArrow(filter_bucket, "group long, id long, party long")
    return filtered_df.union(
        entries_df.join(hot_keys_df, "group", "left_semi").drop("sketch")
    )


def _rerank(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine similarity.

    Return each matched vector's link count (``links``) and lowest reachable cluster id (``lowest``).
    """
    unit_vectors = normalize_rows(_to_matrix(tile["embedding"]).astype(np.float64))
    keys = _to_matrix(tile["keys"])
    cluster_ids, sides, copies = (
        tile[name].to_numpy() for name in ("party", "side", "copies")
    )
    pair_mask = (cluster_ids[:, None] < cluster_ids) & (sides[:, None] == -sides)
    src, dst = np.nonzero(pair_mask & (unit_vectors @ unit_vectors.T >= min_cosine))
    for earlier_keys in keys.T[: np.argmax(keys[0] == tile["group"][0].as_py())]:
        is_new_pair = earlier_keys[src] != earlier_keys[dst]
        src, dst = src[is_new_pair], dst[is_new_pair]
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    component_ids = cluster_ids.copy()
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    result = pa.table(
        {
            "id": tile["id"],
            "links": link_counts,
            "party": cluster_ids,
            "lowest": component_ids,
        }
    )
    return result.filter(link_counts > 0)


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)
