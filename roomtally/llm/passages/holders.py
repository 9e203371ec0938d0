"""Find documents that share 64-bit keys, at a scale of nearly one key per word.

The overhead of one row per key would far exceed the key itself. Documents that are read together
form a ``block``, identified by one of their ids. A block's keys are hash-partitioned into buckets
and shuffled as one packed row per bucket. Each bucket returns its results as one row per block.

Callers process a block's results in a ``finalize`` callback. Running that work as a separate step
would require a second Python process for every task.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roomtally.llm.support import arrays
from roomtally.llm.support.texts import pack_rows, unpack_rows

Batches = Iterator[pa.RecordBatch]

COUNT_DTYPE = np.dtype("<f4")

LOOKUP_SCHEMA = "bucket long, block long, records binary"

_MARK_DTYPE = np.dtype([("key", "<i8"), ("mark", "<i4")])
_PARTIAL_DTYPE = np.dtype(
    [("key", "<i8"), ("earliest", "<i8"), ("several", "?"), ("count", "<i4")]
)
_TOTAL_DTYPE = np.dtype([("key", "<i8"), ("earliest", "<i8"), ("count", COUNT_DTYPE)])

# Each bucket holds the keys for about this much text, regardless of corpus size.
BUCKET_TEXT_BYTES = 8 * 1024 * 1024

# A row's role among the rows with the same key in one batch. The earliest row is the leader.
_ALONE, _LEADS, _LEADS_OTHER_DOCUMENTS, _FOLLOWS = range(4)


def choose_bucket_count(texts: DataFrame) -> int:
    """Return a bucket count high enough to keep buckets small and use every core."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // BUCKET_TEXT_BYTES,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )


def with_earliest_document(
    docs: DataFrame,
    extract_keys: Callable[[Batches], Iterator[pa.Table]],
    extra_fields: list[str],
    finalize: Callable[[np.ndarray], pa.Table],
    schema: str,
    num_buckets: int,
) -> DataFrame:
    """Apply ``finalize`` to rows whose ``key`` occurs in multiple documents, producing ``schema``.

    ``extract_keys`` yields one table per block, with ``key``, ``doc_id``, ``centre`` and the 32-bit
    ``extra_fields``. The ``doc_id`` and ``centre`` of each key's earliest row are added as
    ``source_id`` and ``place``.

    Most keys occur once and are filtered out in a single shuffle. Only a key's earliest row in each
    block (the leader) goes to the key's bucket. Its other rows (the followers) are spread evenly
    across buckets to avoid skew, and joined back to the leader afterwards.
    """
    position_fields = [(name, "<i4") for name in ("centre", *extra_fields)]
    request_dtype = np.dtype(
        [("key", "<i8"), ("doc_id", "<i8"), ("role", "i1"), *position_fields]
    )
    result_dtype = np.dtype(
        [*request_dtype.descr, ("source_id", "<i8"), ("place", "<i4")]
    )

    def build_lookups(batches: Batches) -> Batches:
        for table in filter(len, extract_keys(batches)):
            rows = {name: table[name].to_numpy() for name in table.column_names}
            leaders = _earliest_row_indices(rows)
            roles = np.full(len(table), _ALONE, np.int8)
            followers = np.flatnonzero(leaders != np.arange(len(table)))
            roles[followers], roles[leaders[followers]] = _FOLLOWS, _LEADS
            roles[leaders[rows["doc_id"] != rows["doc_id"][leaders]]] = (
                _LEADS_OTHER_DOCUMENTS
            )
            bucket_ids = rows["key"] % num_buckets
            bucket_ids[followers] = (bucket_ids[followers] + followers) % num_buckets
            yield _pack_lookups(
                arrays.records(request_dtype, **rows, role=roles),
                bucket_ids,
                rows["doc_id"][0],
            )

    def resolve_earliest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leaders = _earliest_row_indices(rows)
        ids = rows["doc_id"]
        roles = rows["role"]
        is_shared = np.zeros(len(ids), bool)
        is_shared[
            leaders[(ids != ids[leaders]) | (roles == _LEADS_OTHER_DOCUMENTS)]
        ] = True
        indices = np.flatnonzero(is_shared[leaders] | (roles == _FOLLOWS))
        earliest = {
            "source_id": ids[leaders[indices]],
            "place": rows["centre"][leaders[indices]],
        }
        return indices, arrays.records(result_dtype, rows.take(indices), **earliest)

    def join_followers(results: pa.Table) -> pa.Table:
        rows, _ = unpack_rows(results["records"], result_dtype)
        is_follower = rows["role"] == _FOLLOWS
        leaders = np.arange(len(rows))
        group_leaders = np.flatnonzero(~is_follower & (rows["role"] != _ALONE))
        leaders[is_follower] = np.append(group_leaders, -1)[
            _find_key_indices(rows["key"][is_follower], rows["key"][group_leaders])
        ]
        shared_rows = rows.compress(leaders >= 0)
        for name in ("source_id", "place"):
            shared_rows[name] = rows[name][leaders[leaders >= 0]]
        return finalize(shared_rows)

    return _resolve_lookups(
        docs.mapInArrow(build_lookups, LOOKUP_SCHEMA), request_dtype, resolve_earliest
    ).applyInArrow(join_followers, schema)


def with_token_counts(
    segments: DataFrame,
    finalize: Callable[[pa.Table], pa.Table],
    schema: str,
    num_buckets: int,
) -> DataFrame:
    """Add two statistics for each of ``tokens``, then apply ``finalize``, producing ``schema``.

    ``counts`` is the token's frequency across all rows, or zero if only one document contains it.
    ``earlier`` is whether a lower ``doc_id`` contains it. Lookups are pre-aggregated to one per
    token in each ``block``, so that a common token does not skew its bucket.
    """

    def build_lookups(batches: Batches) -> Batches:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for first, stop in pairwise(
                [*np.flatnonzero(arrays.run_starts(block_ids)), len(batch)]
            ):
                keys, ids, _ = _flatten_tokens(batch.slice(first, stop - first))
                totals, _ = _merge_partial_totals(
                    keys, ids, np.zeros(len(keys), bool), np.ones_like(keys)
                )
                requests = arrays.records(_PARTIAL_DTYPE, **totals)
                yield _pack_lookups(
                    requests, totals["key"] % num_buckets, block_ids[first]
                )

    def resolve_counts(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals, group_ids = _merge_partial_totals(
            *(requests[name] for name in _PARTIAL_DTYPE.names)
        )
        shared_indices = np.flatnonzero(totals["several"][group_ids])
        return shared_indices, arrays.records(_TOTAL_DTYPE, **totals).take(
            group_ids[shared_indices]
        )

    def attach_counts(rows: pa.Table, results: pa.Table) -> pa.Table:
        (keys, ids, bounds), (totals, _) = _flatten_tokens(rows), unpack_rows(
            results["records"], _TOTAL_DTYPE
        )
        key_indices = _find_key_indices(keys, totals["key"])
        counts = np.append(totals["count"], COUNT_DTYPE.type(0))[key_indices]
        seen_earlier = (key_indices >= 0) & (
            np.append(totals["earliest"], 0)[key_indices] < ids
        )
        rows = rows.append_column("counts", pack_rows(counts, bounds))
        return finalize(rows.append_column("earlier", pack_rows(seen_earlier, bounds)))

    results = _resolve_lookups(
        segments.mapInArrow(build_lookups, LOOKUP_SCHEMA),
        _PARTIAL_DTYPE,
        resolve_counts,
    )
    return (
        segments.groupBy("block").cogroup(results).applyInArrow(attach_counts, schema)
    )


def build_mark_lookups(
    keys: np.ndarray, marks: np.ndarray, block_id: int | None, num_buckets: int
) -> pa.RecordBatch:
    """Build ``LOOKUP_SCHEMA`` rows that mark keys and request their maximum marks for a block."""
    max_marks, _ = _max_by_key(keys, marks)
    return _pack_lookups(max_marks, max_marks["key"] % num_buckets, block_id)


def with_max_marks(
    df: DataFrame,
    lookups: DataFrame,
    finalize: Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to the rows of each ``block``, producing ``schema``.

    ``finalize`` also receives a function that returns the maximum mark of each key the block
    requested through ``build_mark_lookups``, or zero if the key was never marked.
    """

    def resolve_marks(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_marks, group_ids = _max_by_key(requests["key"], requests["mark"])
        marked_indices = np.flatnonzero((max_marks["mark"] > 0)[group_ids])
        return marked_indices, max_marks.take(group_ids[marked_indices])

    def finalize_block(block: pa.Table, results: pa.Table) -> pa.Table:
        max_marks, _ = unpack_rows(results["records"], _MARK_DTYPE)
        return finalize(
            block,
            lambda keys: np.append(max_marks["mark"], 0)[
                _find_key_indices(keys, max_marks["key"])
            ],
        )

    results = _resolve_lookups(lookups, _MARK_DTYPE, resolve_marks)
    return df.groupBy("block").cogroup(results).applyInArrow(finalize_block, schema)


def _resolve_lookups(
    lookups: DataFrame,
    request_dtype: np.dtype,
    resolve: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> GroupedData:
    """Resolve lookups per bucket and return the packed ``records``, grouped by requesting block.

    ``resolve`` takes a bucket's requests and returns the ascending indices of those that have a
    result, along with one result record for each.
    """

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        requests, bounds = unpack_rows(bucket["records"], request_dtype)
        indices, records = resolve(requests)
        bounds = np.searchsorted(indices, bounds)
        results = pa.table(
            {"block": bucket["block"], "records": pack_rows(records, bounds)}
        )
        return results.filter(np.diff(bounds) > 0).drop_null()

    results = lookups.groupBy("bucket").applyInArrow(
        resolve_bucket, "block long, records binary"
    )
    return results.groupBy("block")


def _pack_lookups(
    rows: np.ndarray, bucket_ids: np.ndarray, block_id: int | None
) -> pa.RecordBatch:
    """Pack a block's records into one ``LOOKUP_SCHEMA`` row per bucket in ``bucket_ids``."""
    sizes = np.bincount(bucket_ids)
    sorted_rows = rows.take(
        np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    )
    used_buckets = np.flatnonzero(sizes)
    columns = {
        "bucket": used_buckets,
        "block": pa.repeat(pa.scalar(block_id, pa.int64()), len(used_buckets)),
        "records": pack_rows(sorted_rows, arrays.counts_to_bounds(sizes[used_buckets])),
    }
    return pa.record_batch(columns)


def _earliest_row_indices(rows: np.ndarray | dict[str, np.ndarray]) -> np.ndarray:
    """Return, for each row, the index of the earliest row with the same key."""
    (order, is_new_key), leaders = arrays.group_indices(rows["key"]), np.arange(
        len(rows["key"])
    )
    duplicates = np.flatnonzero(~(is_new_key & np.roll(is_new_key, -1)))
    candidates, candidate_groups = members, group_ids = (
        order[duplicates],
        np.cumsum(is_new_key[duplicates]) - 1,
    )
    for name in ("doc_id", "centre"):
        values = rows[name][candidates]
        starts = np.flatnonzero(arrays.run_starts(candidate_groups))
        min_indices = np.flatnonzero(
            values == np.minimum.reduceat(values, starts)[candidate_groups]
        )
        candidates = candidates[min_indices]
        candidate_groups = candidate_groups[min_indices]
    leaders[members] = candidates[arrays.run_starts(candidate_groups)][group_ids]
    return leaders


def _find_key_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is missing."""
    return pc.index_in(pa.array(keys), pa.array(known_keys)).fill_null(-1).to_numpy()


def _flatten_tokens(
    rows: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened tokens, each token's document id, and the row bounds."""
    keys, bounds = unpack_rows(rows["tokens"], np.int64)
    return keys, np.repeat(rows["doc_id"].to_numpy(), np.diff(bounds)), bounds


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct key's first row index, all other row indices, and each row's group id."""
    (order, is_new_key), group_ids = arrays.group_indices(keys), np.empty(
        len(keys), np.int64
    )
    group_ids[order] = np.cumsum(is_new_key) - 1
    return order.compress(is_new_key), order.compress(~is_new_key), group_ids


def _max_by_key(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key with its maximum mark, and the output index of each input row."""
    first_rows, other_rows, group_ids = _factorize_keys(keys)
    max_marks = marks[first_rows]
    np.maximum.at(max_marks, group_ids[other_rows], marks[other_rows])
    return arrays.records(_MARK_DTYPE, key=keys[first_rows], mark=max_marks), group_ids


def _merge_partial_totals(
    keys: np.ndarray,
    earliest_ids: np.ndarray,
    is_shared: np.ndarray,
    counts: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Merge partial aggregates by key. Return the totals and the output index of each input row."""
    first_rows, other_rows, group_ids = _factorize_keys(keys)
    min_ids = earliest_ids[first_rows]
    key_is_shared = is_shared[first_rows]
    sums = counts[first_rows].astype(np.int64)
    other_groups = group_ids[other_rows]
    other_ids = earliest_ids[other_rows]
    key_is_shared[
        other_groups[is_shared[other_rows] | (other_ids != min_ids[other_groups])]
    ] = True
    np.minimum.at(min_ids, other_groups, other_ids)
    np.add.at(sums, other_groups, counts[other_rows].astype(np.int64))
    return {
        "key": keys[first_rows],
        "earliest": min_ids,
        "several": key_is_shared,
        "count": sums,
    }, group_ids
