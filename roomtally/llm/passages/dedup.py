"""Substring deduplication with compact windows.

1. For each hash function, the Cartesian tree of a text's tokens groups its passages into compact
   windows that share a min-hash. Only windows are shuffled, about one for every four words.
2. Each window is matched to the earliest window with the same min-hash, so a passage shared by a
   million documents produces a million matches rather than every pair.
3. An interval join finds the passages for which enough hash functions agree on a source position.
4. These candidates are verified against their tokens and removed.
5. The earliest document with a min-hash may contain only a fragment of a passage, masking its real
   source. Remaining passages whose min-hashes all occur elsewhere are therefore checked for exact
   matches by hash. This guarantees that every verbatim duplicate is found.
6. A near-duplicate can be masked in the same way. An exact bound, based on the tokens that occur in
   any other document, prunes passages that only share a line. Each remaining passage selects a few
   probes (rare tokens, or pairs of common ones), at least one of which any source must contain. It
   is compared with a growing sample of the documents containing those probes, until it is removed
   or all of them have been checked.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roomtally.llm.passages import holders, windows
from roomtally.llm.passages.windows import TOKEN_DTYPE, PassageConfig
from roomtally.llm.support import arrays
from roomtally.llm.support.frames import (
    Store,
    column,
    select_unique_texts,
    deduplicate_by_id,
    releasing_shuffles,
    small_batches,
    left_join_sparse,
    workspace,
)
from roomtally.llm.support.texts import (
    pack_rows,
    slice_batches,
    make_text_udf,
    unpack_rows,
)
from roomtally.operators.groups import join_totals
from roomtally.sources.scratch import materialize_lookup, materialize, staged

Batches = Iterator[pa.RecordBatch]

_CUT_SCHEMA = "first long, stop long, source_id long"
_SPANS_SCHEMA = "array<struct<first int, stop int>>"
_CANDIDATE_SCHEMA = "source_id long, shift int, first int, stop int"

# A document's windows are packed into one value. ``later`` is set if a lower id has the same key.
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("first", "<i4"),
        ("stop", "<i4"),
        ("centre", "<i4"),
        ("later", "?"),
    ]
)

# Growth factor for the number of documents sampled in each pass of the search for masked sources.
_WIDENING = 32

# After the first pass, tokens that occur in more documents than this are probed in pairs.
_FREQUENCY_THRESHOLD = 128

_PROBE_KEYS = ["probe", "partner"]
_RUN_KEYS = ["doc_id", "begin", "end"]

# Amount of text whose keys are partitioned into buckets at a time.
_BLOCK_BYTES = 8 * 1024 * 1024


def find_repeated_passages(
    docs: DataFrame, method: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``removed_words`` and ``passages`` for each document.

    A passage is kept in the document with the lowest id and removed from all others. Each entry in
    ``passages`` gives the word range [``first``, ``stop``) and the ``source_id`` that also has it.
    Matching ignores whitespace and ASCII case. Repeats within a single document are kept.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows
    without an id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    cleaned = _clean_texts(select_unique_texts(docs), method)
    lengths = F.transform(
        "passages", lambda passage: passage["stop"] - passage["first"]
    )
    removed_words = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return cleaned.select(
        "doc_id", "text", removed_words.alias("removed_words"), "passages"
    )


def drop_repeated_passages(
    docs: DataFrame, method: PassageConfig = PassageConfig()
) -> DataFrame:
    """Clean the texts as in ``find_repeated_passages`` and drop documents that become empty."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.struct("*").alias("row"))
    remaining = _clean_texts(rows, method).where(~F.col("emptied"))
    cleaned = remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return cleaned.select("row.*").select(*map(column, docs.columns))


def _clean_texts(texts: DataFrame, method: PassageConfig) -> DataFrame:
    """Return the rows with cleaned ``text``, the removed ``passages`` and an ``emptied`` flag."""
    spark = texts.sparkSession
    with workspace() as store, releasing_shuffles(spark), small_batches(spark):
        cuts = _find_cuts(texts.select("doc_id", "text"), method, store)
        cuts = materialize(_collect_spans_by_document(cuts, "cuts"))
    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    cut_udf = make_text_udf(
        windows.cut_out, f"text string, passages array<struct<{_CUT_SCHEMA}>>"
    )
    has_cuts = F.col("cuts").isNotNull()
    result = cut_udf.asNondeterministic()(
        F.when(has_cuts, F.col("text")), F.col("cuts")
    )
    return (
        left_join_sparse(texts, cuts, cuts)
        .withColumn("result", result)
        .withColumns(
            {
                "text": F.when(has_cuts, F.col("result.text")).otherwise(F.col("text")),
                "passages": F.col("result.passages"),
                "emptied": has_cuts & (F.col("result.text") == ""),
            }
        )
    )


def _find_cuts(texts: DataFrame, method: PassageConfig, store: Store) -> DataFrame:
    """Find the word ranges of ``doc_id`` that repeat an earlier ``source_id``. They may overlap."""
    num_buckets = holders.choose_bucket_count(texts)
    with workspace() as temp_store:
        matches = temp_store(_find_window_matches(texts, method, num_buckets))
        cuts = store(
            _find_cuts_by_earliest_source(
                matches, texts, method, num_buckets, temp_store
            )
        )
        removed = store(find_covered_ranges(cuts, ["doc_id"], 1, num_buckets))
        doc_windows = store(
            _select_needed_windows(matches, removed, method, num_buckets)
        )
    with staged(_extract_token_segments(texts, doc_windows, method)) as all_segments:
        segments = store(_find_candidate_sources(all_segments, method, num_buckets))
    for new_cuts in _hidden_copies(
        segments, doc_windows.drop("spans"), removed, texts, method, num_buckets, store
    ):
        cuts = cuts.union(new_cuts)
    return cuts


def _find_window_matches(
    texts: DataFrame, method: PassageConfig, num_buckets: int
) -> DataFrame:
    """Return one row per document with shared ``windows``, including the ``block`` it was read in.

    ``candidates`` are the passages for which enough earliest matches agree on a source position.
    ``suspects`` are the passages whose min-hashes are all shared.
    """

    def build_windows(batches: Batches) -> Iterator[pa.Table]:
        for block in slice_batches(batches, limit=_BLOCK_BYTES):
            tables = [
                windows.build_compact_windows(batch, method)
                for batch in slice_batches([block])
            ]
            yield pa.concat_tables(tables)

    def summarize_matches(rows: np.ndarray) -> pa.Table:
        rows = rows.take(np.argsort(rows["doc_id"]))
        doc_starts = np.flatnonzero(arrays.run_starts(rows["doc_id"]))
        ids = rows["doc_id"][doc_starts]
        is_later = rows["doc_id"] != rows["source_id"]
        spans = pa.table({name: rows[name] for name in ("doc_id", "first", "stop")})
        votes = spans.add_column(1, "shift", [rows["place"] - rows["centre"]])
        votes = votes.add_column(1, "source_id", [rows["source_id"]]).filter(is_later)
        shared_windows = arrays.records(_WINDOW_DTYPE, rows, later=is_later)
        columns = {
            "doc_id": ids,
            "block": np.repeat(ids[:1], len(ids)),
            "windows": pack_rows(shared_windows, np.append(doc_starts, len(rows))),
            "candidates": _to_span_lists(_sweep_intervals(votes, method.votes), ids),
            "suspects": _to_span_lists(_sweep_intervals(spans, method.hashes), ids),
        }
        return pa.table(columns)

    schema = "doc_id long, block long, windows binary"
    schema = f"{schema}, candidates array<struct<{_CANDIDATE_SCHEMA}>>, suspects {_SPANS_SCHEMA}"
    return holders.with_earliest_document(
        texts, build_windows, ["first", "stop"], summarize_matches, schema, num_buckets
    )


def _find_cuts_by_earliest_source(
    matches: DataFrame,
    texts: DataFrame,
    method: PassageConfig,
    num_buckets: int,
    store: Store,
) -> DataFrame:
    """Return the cuts verified against each window's earliest document, plus all verbatim cuts."""
    candidates = matches.select("doc_id", F.inline("candidates"))
    suspects = matches.select("doc_id", "suspects").where(F.size("suspects") > 0)
    needed_ids = candidates.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    )
    needed_ids = materialize_lookup(
        needed_ids.union(suspects.select("doc_id")).distinct()
    )
    tokens = store(_tokens(texts.join(needed_ids, "doc_id", "left_semi"), method))

    verified = store(_verified(candidates, tokens, method))
    suspect_docs = suspects.join(
        _collect_spans_by_document(verified, "cuts"), "doc_id", "left"
    ).join(tokens, "doc_id")
    return verified.union(_find_verbatim_cuts(suspect_docs, method, num_buckets))


def _hidden_copies(
    segments: DataFrame,
    doc_windows: DataFrame,
    removed: DataFrame,
    texts: DataFrame,
    method: PassageConfig,
    num_buckets: int,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield cuts beyond ``removed`` by checking the other earlier documents that share a window.

    A passage leaves the search once it is cut, so a cluster of near-duplicates produces few pairs.
    """
    runs = store(_find_unresolved_runs(segments, doc_windows, removed, method, np.inf))
    probes, sources = _match_probes_to_sources(
        runs, segments, method, num_buckets, store
    )
    needed_ids = materialize_lookup(
        probes.select("doc_id").union(sources.select("source_id")).distinct()
    )
    tokens = store(_tokens(texts.join(needed_ids, "doc_id", "left_semi"), method))
    doc_windows, segments = (
        df.join(needed_ids, "doc_id", "left_semi") for df in (doc_windows, segments)
    )

    # Sample sources by hash, since ranking them would send all rows of a common token to one task.
    sample_score = F.pmod(F.xxhash64("source_id"), F.lit(1 << 40)) / (1 << 40)
    sample_size = _WIDENING
    while max_sources := probes.agg(F.max("holders")).first()[0]:
        aligned = _align_candidates(
            probes,
            sources.where(sample_score * F.col("holders") <= sample_size),
            runs,
            doc_windows,
            method,
        )
        candidates = store(
            find_covered_ranges(
                aligned, ["doc_id", "source_id", "shift"], 1, num_buckets
            )
        )
        new_cuts = store(_verified(candidates, tokens, method, nudge=1))
        yield new_cuts
        if max_sources <= sample_size:
            return
        pending_ids = materialize_lookup(
            probes.where(F.col("holders") > sample_size).select("doc_id").distinct()
        )
        removed, sample_size = (
            removed.union(new_cuts.drop("source_id")),
            sample_size * _WIDENING,
        )
        pending_dfs = (
            df.join(pending_ids, "doc_id", "left_semi")
            for df in (segments, doc_windows, removed)
        )
        runs = store(_find_unresolved_runs(*pending_dfs, method, _FREQUENCY_THRESHOLD))
        probes, sources = _match_probes_to_sources(
            runs, segments, method, num_buckets, store
        )


def _match_probes_to_sources(
    runs: DataFrame,
    segments: DataFrame,
    method: PassageConfig,
    num_buckets: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Return probes with an earlier match and their sources, both with a ``holders`` count."""
    group_keys = [*_PROBE_KEYS, "source_size"]
    probes = runs.select(*_RUN_KEYS, F.inline("probes"))
    sources = _find_probe_sources(segments, probes, method, num_buckets, store)
    totals = sources.groupBy(group_keys).agg(
        F.count("*").alias("holders"), F.min("source_id").alias("lowest")
    )
    can_match = (F.col("source_size") <= F.col("size")) & (
        F.col("lowest") < F.col("doc_id")
    )
    matched = store(join_totals(probes, totals, _PROBE_KEYS).where(can_match))
    return matched, sources.join(
        materialize_lookup(matched.select(*group_keys, "holders").distinct()),
        group_keys,
    )


def _select_needed_windows(
    matches: DataFrame, removed: DataFrame, method: PassageConfig, num_buckets: int
) -> DataFrame:
    """Select all ``windows`` whose key a later document has in a passage not fully ``removed``.

    A document's ``spans`` are the passages covered by enough of these windows, plus a margin.
    """

    def build_lookups(docs: pa.Table, cuts: pa.Table) -> pa.Table:
        docs, cuts = docs.sort_by("doc_id"), _sort_by_keys(cuts, ["doc_id", "first"])
        (shared, bounds), ids = (
            unpack_rows(docs["windows"], _WINDOW_DTYPE),
            docs["doc_id"].to_numpy(),
        )
        window_prefixes = arrays.bounds_to_row_indices(bounds) << 32
        cut_prefixes = np.searchsorted(ids, cuts["doc_id"]) << 32
        cut_starts, cut_stops = (
            cut_prefixes | cuts[name].to_numpy() for name in ("first", "stop")
        )
        removed_until = np.append(-1, cut_stops)[
            np.searchsorted(cut_starts, window_prefixes | shared["first"], "right")
        ]
        is_needed = shared["later"] & (
            (window_prefixes | shared["stop"]) + method.words - 1 > removed_until
        )
        return pa.table(
            holders.build_mark_lookups(
                shared["key"], is_needed, docs["block"][0].as_py(), num_buckets
            )
        )

    def filter_windows(docs: pa.Table, get_marks: Callable) -> pa.Table:
        docs = docs.sort_by("doc_id")
        (shared, bounds), ids = (
            unpack_rows(docs["windows"], _WINDOW_DTYPE),
            docs["doc_id"].to_numpy(),
        )
        needed_indices = np.flatnonzero(get_marks(shared["key"]))
        needed = shared.take(needed_indices)
        bounds = np.searchsorted(needed_indices, bounds)
        window_doc_ids = np.repeat(ids, np.diff(bounds))
        spans = pa.table(
            {"doc_id": window_doc_ids, "first": needed["first"], "stop": needed["stop"]}
        )
        columns = {
            "doc_id": ids,
            "windows": pack_rows(
                needed.take(np.argsort(_build_search_keys(needed, bounds))), bounds
            ),
            "spans": _to_span_lists(
                _pad_spans(_sweep_intervals(spans, method.votes), method), ids
            ),
        }
        return pa.table(columns).filter(np.diff(bounds) > 0)

    docs = matches.select("block", "doc_id", "windows")
    cuts = removed.join(
        matches.select("doc_id", F.col("block").alias("home")), "doc_id"
    )
    cogrouped = docs.groupBy("block").cogroup(cuts.groupBy("home"))
    schema = f"doc_id long, windows binary, spans {_SPANS_SCHEMA}"
    return holders.with_max_marks(
        docs,
        cogrouped.applyInArrow(build_lookups, holders.LOOKUP_SCHEMA),
        filter_windows,
        schema,
    )


def _extract_token_segments(
    texts: DataFrame, doc_windows: DataFrame, method: PassageConfig
) -> DataFrame:
    """Extract 64-bit ``tokens``, starting at ``first``, around passages covered by enough windows.

    Documents that are read together form a ``block``, identified by the id of the first one.
    """
    spans = materialize_lookup(
        doc_windows.select("doc_id", "spans").where(F.size("spans") > 0)
    )

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, bounds = method.tokens(batch["text"])
        row_indices = batch["spans"].value_parent_indices().to_numpy()
        first, stop = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        lengths = (
            np.minimum(stop + method.width - 1, np.diff(bounds)[row_indices]) - first
        )
        segment_tokens = tokens[
            arrays.concat_ranges(bounds[row_indices] + first, lengths)
        ]
        packed = pack_rows(segment_tokens, arrays.counts_to_bounds(lengths))
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "first": first,
            "tokens": packed,
        }
        return pa.record_batch(columns)

    def extract_blocks(batches: Batches) -> Batches:
        for block in slice_batches(batches, limit=_BLOCK_BYTES // 2):
            segments = pa.concat_batches(
                [extract_segments(batch) for batch in slice_batches([block])]
            )
            yield segments.append_column(
                "block", pa.repeat(block["doc_id"][0], len(segments))
            )

    schema = "doc_id long, first int, tokens binary, block long"
    return texts.join(spans, "doc_id").mapInArrow(extract_blocks, schema)


def _find_candidate_sources(
    segments: DataFrame, method: PassageConfig, num_buckets: int
) -> DataFrame:
    """Return segments that could contain a match, with token counts and minimum ``source_size``."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, bounds = unpack_rows(batch["tokens"], np.uint64)
        shared_positions = np.flatnonzero(
            unpack_rows(batch["counts"], holders.COUNT_DTYPE)[0] > 0
        )
        runs = windows.find_candidate_source_runs(
            tokens, shared_positions, method, bounds
        )
        starts, _, sizes = np.array(runs, np.int32).reshape(-1, 3).T
        min_sizes = np.full(len(batch), method.width + 1, np.int32)
        np.minimum.at(min_sizes, np.searchsorted(bounds, starts, "right") - 1, sizes)
        return batch.append_column("source_size", pa.array(min_sizes)).filter(
            min_sizes <= method.width
        )

    def filter_segments(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            map(filter_batch, slice_batches(rows.to_batches(), "tokens"))
        )

    schema = (
        f"{segments.schema.toDDL()}, counts binary, earlier binary, source_size int"
    )
    return holders.with_token_counts(segments, filter_segments, schema, num_buckets)


def _find_unresolved_runs(
    segments: DataFrame,
    doc_windows: DataFrame,
    removed: DataFrame,
    method: PassageConfig,
    frequency_threshold: float,
) -> DataFrame:
    """Find passages ``begin`` to ``end`` that could be cut further, with their later ``windows``.

    For at least one of the ``probes``, any source must contain the ``probe`` token near its
    ``partner``, and a passage of at most ``size`` distinct tokens.
    """

    def find_segment_runs(row: dict) -> Iterator[tuple]:
        tokens = np.frombuffer(row["tokens"], np.int64)
        offset = row["first"]
        uncut = np.ones(len(tokens) + method.shingle_words - 1, bool)
        for cut in row["cuts"] or []:
            uncut[max(cut["first"] - offset, 0) : max(cut["stop"] - offset, 0)] = False
        seen_earlier = np.frombuffer(row["earlier"], bool)
        runs = defaultdict(list)
        if uncut.any() and seen_earlier.any():
            counts = np.frombuffer(row["counts"], holders.COUNT_DTYPE) * seen_earlier
            for first, stop, *probe in windows.probes(
                tokens, counts, uncut, method, frequency_threshold
            ):
                runs[offset + first, offset + stop].append(tuple(probe))
        for (begin, end), probes in runs.items():
            run_windows = np.frombuffer(row["windows"], _WINDOW_DTYPE)
            run_windows = run_windows.compress(
                run_windows["later"]
                & (run_windows["first"] < end)
                & (run_windows["stop"] > begin)
            )
            yield row["doc_id"], begin, end, run_windows.tobytes(), probes

    def find_runs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "tokens"):
            batch_runs = [
                run for row in batch.to_pylist() for run in find_segment_runs(row)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(batch_runs, run_type))

    schema = StructType.fromDDL(
        "doc_id long, begin long, end long, windows binary,"
        " probes array<struct<probe long, partner long, size long>>"
    )
    run_type = to_arrow_type(schema)
    rows = segments.drop("block", "source_size")
    rows = rows.join(doc_windows, "doc_id").join(
        _collect_spans_by_document(removed, "cuts"), "doc_id", "left"
    )
    return rows.mapInArrow(find_runs, schema)


def _find_probe_sources(
    segments: DataFrame,
    probes: DataFrame,
    method: PassageConfig,
    num_buckets: int,
    store: Store,
) -> DataFrame:
    """Find each ``source_id`` that has a ``probe`` near its ``partner``, with ``source_size``."""
    locations = store(_locate_probe_tokens(segments, probes, num_buckets))
    single_matches = locations.select(
        "probe", F.col("probe").alias("partner"), "source_id", "source_size"
    )
    pairs = probes.where(F.col("probe") != F.col("partner")).select(_PROBE_KEYS)
    if not pairs.count():
        return single_matches
    partners = locations.drop("source_size").toDF(
        "partner", "source_id", "begin", "end"
    )
    gap = F.greatest(F.col("begin") - F.col("high"), F.col("low") - F.col("end"))
    partial_matches = locations.join(materialize_lookup(pairs.distinct()), "probe")
    pair_matches = partial_matches.join(partners, ["partner", "source_id"])
    return single_matches.union(
        store(pair_matches.where(gap < method.width).select(single_matches.columns))
    )


def _locate_probe_tokens(
    segments: DataFrame, probes: DataFrame, num_buckets: int
) -> DataFrame:
    """Find each probe token's position range, ``low`` to ``high``, in each candidate source."""

    def mark_probe_tokens(batches: Batches) -> Batches:
        for batch in batches:
            tokens = np.concatenate([batch[key] for key in _PROBE_KEYS])
            yield holders.build_mark_lookups(
                tokens, np.tile(batch["size"], 2), None, num_buckets
            )

    def get_shared_tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, bounds = unpack_rows(rows["tokens"], np.int64)
        positions = np.flatnonzero(
            unpack_rows(rows["counts"], holders.COUNT_DTYPE)[0] > 0
        )
        return tokens[positions], positions, bounds

    def build_lookups(rows: pa.Table) -> pa.Table:
        tokens = get_shared_tokens(rows)[0]
        block_id = rows["block"][0].as_py()
        return pa.table(
            holders.build_mark_lookups(
                tokens, np.zeros_like(tokens), block_id, num_buckets
            )
        )

    def locate_tokens(rows: pa.Table, get_max_sizes: Callable) -> pa.Table:
        tokens, positions, bounds = get_shared_tokens(rows)
        row_indices = arrays.bounds_to_row_indices(bounds)[positions]
        sizes = rows["source_size"].to_numpy()
        probe_indices = np.flatnonzero(sizes[row_indices] <= get_max_sizes(tokens))
        row_indices = row_indices[probe_indices]
        columns = {
            "probe": tokens[probe_indices],
            "source_id": rows["doc_id"].take(row_indices),
            "size": sizes[row_indices],
            "place": positions[probe_indices]
            + (rows["first"].to_numpy() - bounds[:-1])[row_indices],
        }
        locations = pa.table(columns).group_by(
            ["probe", "source_id"], use_threads=False
        )
        locations = locations.aggregate(
            [("size", "min"), ("place", "min"), ("place", "max")]
        )
        return locations.rename_columns(
            ["probe", "source_id", "source_size", "low", "high"]
        )

    rows = segments.select(
        "block", "doc_id", "first", "tokens", "counts", "source_size"
    )
    lookups = rows.groupBy("block").applyInArrow(build_lookups, holders.LOOKUP_SCHEMA)
    lookups = lookups.union(
        probes.select(*_PROBE_KEYS, "size").mapInArrow(
            mark_probe_tokens, holders.LOOKUP_SCHEMA
        )
    )
    schema = "probe long, source_id long, source_size int, low long, high long"
    return holders.with_max_marks(rows, lookups, locate_tokens, schema)


def _align_candidates(
    probes: DataFrame,
    sources: DataFrame,
    runs: DataFrame,
    doc_windows: DataFrame,
    method: PassageConfig,
) -> DataFrame:
    """Build candidates by aligning windows with earlier documents that contain one of the probes.

    One vote is enough here, since an inserted or deleted word splits the votes between two shifts.
    """

    def align(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "theirs"):
            run_windows, run_bounds = unpack_rows(batch["windows"], _WINDOW_DTYPE)
            source_windows, source_bounds = unpack_rows(batch["theirs"], _WINDOW_DTYPE)
            run_keys = _build_search_keys(run_windows, run_bounds)
            source_keys = _build_search_keys(source_windows, source_bounds)
            starts = np.searchsorted(source_keys, run_keys)
            counts = np.searchsorted(source_keys, run_keys, "right") - starts
            row_indices = np.repeat(arrays.bounds_to_row_indices(run_bounds), counts)
            run_windows = np.repeat(run_windows, counts)
            source_windows = source_windows.take(arrays.concat_ranges(starts, counts))
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "source_id": batch["source_id"].take(row_indices),
                "shift": source_windows["centre"] - run_windows["centre"],
                "first": run_windows["first"],
                "stop": run_windows["stop"],
            }
            votes = pa.table(columns).filter(
                run_windows["key"] == source_windows["key"]
            )
            yield from _pad_spans(votes, method).to_batches()

    matches = probes.join(sources, [*_PROBE_KEYS, "source_size"]).where(
        F.col("source_id") < F.col("doc_id")
    )
    run_sources = (
        matches.select(*_RUN_KEYS, "source_id")
        .distinct()
        .join(runs.drop("probes"), _RUN_KEYS)
    )
    pairs = run_sources.drop("begin", "end").join(
        doc_windows.toDF("source_id", "theirs"), "source_id"
    )
    return pairs.mapInArrow(align, f"doc_id long, {_CANDIDATE_SCHEMA}")


def _build_search_keys(window_records: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pack each window's row index with its key's low 32 bits. Needed windows are sorted by this."""
    return (
        arrays.bounds_to_row_indices(bounds) << 32 | window_records["key"] & 0xFFFFFFFF
    )


def _pad_spans(spans: pa.Table, method: PassageConfig) -> pa.Table:
    """Pad passage spans on both sides and merge those that then overlap or touch."""
    *keys, first, stop = spans.columns
    first = np.maximum(first.to_numpy() - method.margin, 0)
    stop = stop.to_numpy() + method.margin
    return _sweep_intervals(pa.table([*keys, first, stop], schema=spans.schema), 1)


def find_covered_ranges(
    intervals: DataFrame, keys: Sequence[str], depth: int, num_buckets: int = 200
) -> DataFrame:
    """Find each key's maximal ranges ``first`` to ``stop`` covered by at least ``depth`` intervals.

    This is an interval self-join done in one sweep over the endpoints, without generating pairs.
    Keys are hash-partitioned into ``num_buckets`` buckets, and each bucket is swept as a whole.
    """

    def sweep_bucket(bucket: pa.Table) -> pa.Table:
        return _sweep_intervals(bucket.drop_columns("bucket"), depth)

    spans = intervals.select(
        *keys, F.col("first").cast("int"), F.col("stop").cast("int")
    )
    bucketed = spans.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
    return bucketed.groupBy("bucket").applyInArrow(sweep_bucket, spans.schema)


def _sweep_intervals(intervals: pa.Table, depth: int) -> pa.Table:
    """Compute ``find_covered_ranges`` within a task, returning the ranges in sorted order.

    The keys are the columns before ``first``.
    """
    keys = intervals.column_names[:-2]
    rows = _sort_by_keys(intervals, keys)
    is_new_key = np.any(
        [arrays.run_starts(rows[key].to_numpy()) for key in keys], axis=0
    )
    first, stop = (
        np.cumsum(is_new_key) << 32 | rows[name].to_numpy()
        for name in ("first", "stop")
    )
    endpoints = np.sort(np.concatenate([2 * first, 2 * stop + 1]))
    is_stop = endpoints & 1
    first, stop = (
        (endpoints[np.cumsum(1 - 2 * is_stop) + is_stop == depth] >> 1).reshape(-1, 2).T
    )
    span_keys = rows.select(keys).filter(is_new_key).take((first >> 32) - 1)
    spans = pa.table(
        [*span_keys, first & 0xFFFFFFFF, stop & 0xFFFFFFFF], schema=rows.schema
    )
    return spans.filter(stop > first)


def _sort_by_keys(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    return rows.sort_by([(key, "ascending") for key in keys])


def _to_span_lists(spans: pa.Table, ids: np.ndarray) -> pa.Array:
    """Group spans into one list per document. Both inputs must be sorted by ``doc_id``."""
    bounds = np.append(np.searchsorted(spans["doc_id"].to_numpy(), ids), len(spans))
    fields = {name: spans[name].combine_chunks() for name in spans.column_names[1:]}
    return pa.ListArray.from_arrays(bounds, pa.record_batch(fields).to_struct_array())


def _collect_spans_by_document(spans: DataFrame, name: str) -> DataFrame:
    span = F.struct(*spans.drop("doc_id").columns)
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias(name))


def _tokens(texts: DataFrame, method: PassageConfig) -> DataFrame:
    def tokenize(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens, bounds = method.tokens(batch["text"])
            packed = pack_rows(tokens.astype(TOKEN_DTYPE), bounds)
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": packed})

    return texts.mapInArrow(tokenize, "doc_id long, tokens binary")


def _verified(
    candidates: DataFrame, tokens: DataFrame, method: PassageConfig, nudge: int = 0
) -> DataFrame:
    """Verify candidates and return their cuts. Each join outputs only the tokens being compared.

    An inserted word makes a copy extend past one end of its source. Such candidates are also
    checked with an inward shift of ``nudge`` words.
    """
    token_bytes = TOKEN_DTYPE.itemsize
    shift = F.col("shift")

    def slice_tokens(first: Column) -> Column:
        count = F.col("stop") - F.col("first") + method.width - 1
        return F.col("tokens").substr(first * token_bytes + 1, count * token_bytes)

    num_passages = (F.length("tokens") / token_bytes).cast("int") - method.width + 1
    inward_shifts = [
        F.when(F.col("first") + shift < 0, shift + nudge).otherwise(shift),
        F.when(F.col("stop") + shift > num_passages, shift - nudge).otherwise(shift),
    ]
    clamped_bounds = {
        "first": F.greatest("first", -shift),
        "stop": F.least("stop", num_passages - shift),
    }
    pairs = (
        candidates.join(tokens.withColumnRenamed("doc_id", "source_id"), "source_id")
        .withColumn(
            "shift", F.explode(F.array_distinct(F.array(shift, *inward_shifts)))
        )
        .withColumns(clamped_bounds)
        .where(F.col("first") < F.col("stop"))
        .withColumn("other", slice_tokens(F.col("first") + shift))
        .drop("tokens")
        .join(tokens, "doc_id")
        .where(F.col("first") < num_passages)
        .select(
            "doc_id",
            "first",
            "source_id",
            slice_tokens(F.col("first")).alias("own"),
            "other",
        )
        .withColumn("other", F.col("other").substr(F.lit(1), F.length("own")))
    )

    def verify(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "own"):
            doc_tokens, bounds = unpack_rows(batch["own"], TOKEN_DTYPE)
            source_tokens, _ = unpack_rows(batch["other"], TOKEN_DTYPE)
            row_indices, first, stop = windows.find_matching_spans(
                doc_tokens, source_tokens, bounds, method
            )
            offsets = batch["first"].to_numpy()[row_indices]
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "first": offsets + first,
                "stop": offsets + stop,
                "source_id": batch["source_id"].take(row_indices),
            }
            yield pa.record_batch(columns)

    return pairs.mapInArrow(verify, f"doc_id long, {_CUT_SCHEMA}")


def _find_verbatim_cuts(
    docs: DataFrame, method: PassageConfig, num_buckets: int
) -> DataFrame:
    """Return cuts for ``suspects`` not yet fully removed whose hash matches an earlier suspect."""

    def hash_passages(batches: Batches) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, "tokens"):
            tokens, bounds = unpack_rows(batch["tokens"], TOKEN_DTYPE)
            is_unresolved = np.zeros(len(tokens), bool)
            for offset, doc in zip(
                bounds, batch.select(["suspects", "cuts"]).to_pylist()
            ):
                for span in doc["suspects"]:
                    is_unresolved[offset + span["first"] : offset + span["stop"]] = True
                for cut in doc["cuts"] or []:
                    is_unresolved[
                        offset + cut["first"] : offset + cut["stop"] - method.words + 1
                    ] = False
            starts = np.flatnonzero(is_unresolved)
            row_indices = np.searchsorted(bounds, starts, "right") - 1
            steps = np.minimum(np.diff(starts, append=len(tokens)), method.width)
            keys = arrays.rolling_hashes(
                tokens[arrays.concat_ranges(starts, steps)], method.width
            )
            columns = {
                "key": keys[arrays.counts_to_bounds(steps)[:-1]].view(np.int64),
                "doc_id": batch["doc_id"].take(row_indices),
                "centre": (starts - bounds[row_indices]).astype(np.int32),
            }
            yield pa.table(columns)

    def build_cuts(rows: np.ndarray) -> pa.Table:
        ids = rows["doc_id"]
        source_ids = rows["source_id"]
        first = rows["centre"].astype(np.int64)
        spans = {
            "doc_id": ids,
            "source_id": source_ids,
            "first": first,
            "stop": first + method.words,
        }
        merged = _sweep_intervals(pa.table(spans).filter(ids != source_ids), 1)
        return merged.select(["doc_id", "first", "stop", "source_id"])

    return holders.with_earliest_document(
        docs, hash_passages, [], build_cuts, f"doc_id long, {_CUT_SCHEMA}", num_buckets
    )
