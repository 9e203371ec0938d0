"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are tokenised within their input partitions, then hash-partitioned into pools of a few
megabytes, which also mixes the sources. This is the only shuffle. Within each pool:

1. Split each document into full windows of the maximum context size, and route the remainder to
   the shortest tier that fits it.
2. Pack each tier using best-fit decreasing, starting with the longest tier.
3. Fill the remaining gaps from the shorter tiers, using whole segments where possible.
4. Group each tier's sequences into training steps so that all devices get the same number of
   tokens and a similar attention cost. Short sequences that do not fill a step are concatenated
   into long ones, so at most one step per pool leaves devices idle.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.support.codec import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    Codec,
    cast_packed,
    broadcast_tokenizer,
)
from roomtally.llm.support.frames import select_unique_texts
from roomtally.llm.support.texts import slice_batches

_NUMERIC_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset context step_id device".split()
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ascending context sizes (``tiers``) and the number of ``devices`` per step.

    ``end_id`` is the token appended to each document. In the longest tier, a gap of up to
    ``tolerated_gap`` tokens is padded instead of splitting a document to fill it. Shorter sequences
    are always full. ``pool_bytes`` is the target amount of text per pool.
    """

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    devices: int = 8
    end_id: int = 0
    tolerated_gap: int = 2
    pool_bytes: int = 2 * 1024 * 1024

    def per_step(self, context_size: int) -> int:
        """Return the number of sequences of this context size in a full training step."""
        return self.devices * (self.tiers[-1] // context_size)


class Segment(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with pool index ``doc``."""

    length: int
    doc: int
    start: int


# Packed sequences keyed by context size.
Tiers = dict[int, list[list[Segment]]]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents and return one row per segment. Every token belongs to exactly one segment.

    A segment holds ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``, as
    ``token_ids`` (little-endian uint32). It is placed at ``offset`` in ``sequence_id``, which is
    padded to ``context`` tokens and assigned to ``device`` in ``step_id``. Sequence and step ids are
    unique but not consecutive, and do not depend on the input partitioning.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Rows
    with a null id are dropped, duplicate ids resolve to the maximum text, and other columns are
    ignored.
    """
    texts = select_unique_texts(docs)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in slice_batches(batches, limit=ENCODE_BATCH_BYTES):
            codec = codec or Codec(tokenizer.value)
            ids = codec.narrowed(codec.encode(batch["text"]))
            id_bytes = np.full(len(batch), codec.narrow_type.itemsize, np.int8)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "id_bytes": id_bytes}
            )

    # Add a fixed per-row overhead so that pools of empty texts are also bounded in size.
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 64
    num_pools = (texts.agg(F.sum(row_bytes)).first()[0] or 0) // config.pool_bytes + 1
    utf8_texts = texts.withColumn("text", F.make_valid_utf8("text"))
    tokens = utf8_texts.mapInArrow(tokenize, "doc_id long, ids binary, id_bytes byte")
    pools = tokens.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id"), F.lit(num_pools))
    ).groupBy("pool")
    schema = ", ".join(
        [*(f"{name} long" for name in _NUMERIC_COLUMNS), "token_ids binary"]
    )
    return pools.applyInArrow(lambda pool: _pack_pool(pool, config), schema)


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column so that data loaders can verify each segment's tokens."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(*segments.columns[:3], checksum, *segments.columns[3:])


def pack_tiers(doc_lengths: list[int], config: PackingConfig) -> Tiers:
    """Pack documents of the given lengths into sequences, grouped by tier."""
    max_context = config.tiers[-1]
    pending = sorted(
        Segment(min(max_context, length - start), doc_index, start)
        for doc_index, length in enumerate(doc_lengths)
        for start in range(0, length, max_context)
    )
    packed: Tiers = {context_size: [] for context_size in config.tiers}
    for lower_tier_size, context_size in reversed(
        list(zip((0, *config.tiers), config.tiers))
    ):
        tier_start = bisect_left(pending, (lower_tier_size + 1,))
        open_sequences = sorted(
            _pack_best_fit(pending[tier_start:], context_size), key=_tokens
        )
        del pending[tier_start:]
        max_padding = config.tolerated_gap if context_size == max_context else 0
        while open_sequences:
            sequence = open_sequences.pop()
            gap = context_size - _tokens(sequence)
            while gap > max_padding and (pending or open_sequences):
                # Once the shorter tiers are exhausted, take segments from the least-filled sequence.
                pending = pending or sorted(open_sequences.pop(0))
                sequence.append(_pop_segment_for_gap(pending, gap))
                gap -= sequence[-1].length
            packed[max_context if gap else context_size].append(sequence)
            if not open_sequences and pending and pending[-1].length > lower_tier_size:
                open_sequences.append([pending.pop()])
    return packed


def align_to_full_steps(packed: Tiers, config: PackingConfig) -> Tiers:
    """Merge shorter-tier sequences that do not fill a step into sequences of the longest tier."""
    *shorter_tiers, max_context = config.tiers
    aligned: Tiers = {max_context: [list(sequence) for sequence in packed[max_context]]}
    min_context = config.tiers[0]
    open_sequences = [
        sequence
        for sequence in aligned[max_context]
        if _tokens(sequence) + min_context <= max_context
    ]
    for context_size in reversed(shorter_tiers):
        num_aligned = (
            len(packed[context_size])
            // config.per_step(context_size)
            * config.per_step(context_size)
        )
        aligned[context_size] = packed[context_size][:num_aligned]
        for leftover in packed[context_size][num_aligned:]:
            target = next(
                (
                    seq
                    for seq in open_sequences
                    if _tokens(seq) + context_size <= max_context
                ),
                [],
            )
            if not target:
                open_sequences.append(target)
                aligned[max_context].append(target)
            target += leftover
    return aligned


def assign_steps_and_devices(
    packed: Tiers, config: PackingConfig
) -> Iterator[tuple[list[Segment], int, int, int]]:
    """Yield ``(sequence, context_size, step, device)`` for each sequence.

    Sequences with similar attention cost share a step and are assigned to devices in zigzag order.
    """
    step = 0
    for context_size, sequences in packed.items():
        sorted_by_cost = sorted(
            sequences,
            key=lambda segments: sum(segment.length**2 for segment in segments),
        )
        per_step = config.per_step(context_size)
        for start in range(0, len(sorted_by_cost), per_step):
            for position, sequence in enumerate(
                sorted_by_cost[start : start + per_step]
            ):
                round_index, slot = divmod(position, config.devices)
                yield sequence, context_size, step, (
                    config.devices - 1 - slot if round_index % 2 else slot
                )
            step += 1


def _pack_pool(pool: pa.Table, config: PackingConfig) -> pa.Table:
    pool = pool.sort_by("doc_id")
    base_id = pool["pool"][0].as_py() << 32
    doc_ids = pool["doc_id"].to_pylist()
    end_token = np.array(config.end_id, TOKEN_ID_DTYPE).tobytes()
    token_width = TOKEN_ID_DTYPE.itemsize
    narrow_dtype = np.dtype(f"u{pool['id_bytes'][0].as_py()}")
    widened_ids = cast_packed(
        pool["ids"].combine_chunks(), narrow_dtype, TOKEN_ID_DTYPE
    )
    tokens = [ids + end_token for ids in widened_ids.to_pylist()]
    doc_lengths = [len(ids) // token_width for ids in tokens]
    sequences = assign_steps_and_devices(
        align_to_full_steps(pack_tiers(doc_lengths, config), config), config
    )
    rows, segment_tokens = [], []
    for sequence_id, (segments, context_size, step, device) in enumerate(
        sequences, base_id
    ):
        offset = 0
        for length, doc_index, start in segments:
            placement = (sequence_id, offset, context_size, base_id + step, device)
            rows.append(
                (doc_ids[doc_index], start, length, doc_lengths[doc_index], *placement)
            )
            segment_tokens.append(
                tokens[doc_index][token_width * start : token_width * (start + length)]
            )
            offset += length
    return pa.table(
        [*np.array(rows, np.int64).T, segment_tokens], [*_NUMERIC_COLUMNS, "token_ids"]
    )


def _pack_best_fit(
    sorted_segments: list[Segment], context_size: int
) -> list[list[Segment]]:
    """Pack segments using best-fit decreasing. The input must be sorted by ascending length."""
    sequences: list[list[Segment]] = []
    gaps: list[tuple[int, int]] = []
    for segment in reversed(sorted_segments):
        gap_index = bisect_left(gaps, (segment.length,))
        gap, sequence_index = (
            gaps.pop(gap_index)
            if gap_index < len(gaps)
            else (context_size, len(sequences))
        )
        if sequence_index == len(sequences):
            sequences.append([])
        sequences[sequence_index].append(segment)
        if gap > segment.length:
            insort(gaps, (gap - segment.length, sequence_index))
    return sequences


def _pop_segment_for_gap(pending: list[Segment], gap: int) -> Segment:
    """Pop the longest segment that fits. If none fits, split ``gap`` tokens off the shortest."""
    num_fitting = bisect_left(pending, (gap + 1,))
    if num_fitting:
        return pending.pop(num_fitting - 1)
    length, doc_index, start = pending[0]
    pending[0] = Segment(length - gap, doc_index, start + gap)
    return Segment(gap, doc_index, start)


def _tokens(sequence: list[Segment]) -> int:
    return sum(segment.length for segment in sequence)
