"""Byte-pair encoding that reuses the token ids of chunks shared between documents.

Texts are split by content-defined chunking with a rolling hash, so a duplicated passage yields the
same chunks at any offset. Spark groups all chunks in the corpus by fingerprint, encodes each shared
chunk once, and joins its token ids to the documents that contain it. Each document is then
reassembled from its chunks. A chunk boundary may split a token, so the text around each boundary is
re-encoded until it is consistent with both sides. The result is identical to encoding each text
in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest as fingerprint

from roomtally.llm.support import arrays
from roomtally.llm.support.codec import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    Codec,
    broadcast_tokenizer,
    find_word_boundaries,
)
from roomtally.llm.support.frames import releasing_shuffles, left_join_sparse, workspace
from roomtally.llm.support.texts import Texts, slice_batches
from roomtally.sources.scratch import materialize_lookup, materialize

Batches = Iterator[pa.RecordBatch]

# Polynomial rolling hash over a window of bytes, with each byte mapped to a pseudorandom value.
_ROLLING_WINDOW_BYTES = 16
_ROLLING_HASH_BASE = 0x01000193
_BYTE_HASHES = arrays.mix64(np.arange(1, 257)).astype(np.uint32)


@dataclass(frozen=True)
class ChunkingConfig:
    """Average and minimum chunk size. Only a whole text can be shorter than ``min_bytes``."""

    mean_bytes: int = 1024
    min_bytes: int = 64

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries, never splitting a UTF-8 character."""
        hashes, window = _BYTE_HASHES.take(texts.data), 1
        while window < _ROLLING_WINDOW_BYTES:
            hashes[window:] += hashes[:-window] * np.uint32(
                pow(_ROLLING_HASH_BASE, window, 1 << 32)
            )
            window *= 2
        candidates = np.flatnonzero(hashes < (1 << 32) // self.mean_bytes)
        candidates = np.union1d(
            candidates[texts.data[candidates] & 0xC0 != 0x80], texts.bounds
        )
        meets_min_size = np.diff(candidates) >= self.min_bytes
        return np.union1d(
            candidates[1:-1][meets_min_size[:-1] & meets_min_size[1:]], texts.bounds
        )


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian uint32).

    No special tokens are added. If ``decode`` is set, an extra ``decoded`` column holds the text
    that ``decode_documents`` would return. Null text is treated as empty, and texts are never
    truncated. Duplicate rows and null ids pass through, and other columns are ignored.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    chunk_refs_df, chunk_tokens_df = encode_shared_chunks(texts_df, tokenizer, chunking)
    shared_col = F.collect_list(F.struct("key", "ids")).alias("shared")
    joined_df = left_join_sparse(
        texts_df,
        chunk_refs_df.join(chunk_tokens_df, "key").groupBy("doc_id").agg(shared_col),
        chunk_refs_df,
    )

    def encode_batches(batches: Batches) -> Batches:
        codec = None
        for batch in slice_batches(batches, limit=ENCODE_BATCH_BYTES):
            codec = codec or Codec(tokenizer.value)
            keys, shared_ids = batch["shared"].flatten().flatten()
            ids_by_fingerprint = dict(
                zip(keys.to_pylist(), codec.widened(shared_ids).to_pylist())
            )
            token_ids = encode_by_chunks(
                Texts(batch["text"]), chunking, codec, ids_by_fingerprint
            )
            token_counts = np.diff(Texts(token_ids).bounds) // TOKEN_ID_DTYPE.itemsize
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "token_ids": token_ids,
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(token_ids)} if decode else {})
            )

    schema = "doc_id long, n_tokens long, token_ids binary"
    return joined_df.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode else schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the decoded ``text``, including special tokens; empty for null input."""
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        codec = Codec(tokenizer.value)
        for batch in slice_batches(batches, "token_ids"):
            texts = codec.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")


def encode_shared_chunks(
    texts_df: DataFrame, tokenizer: Broadcast, chunking: ChunkingConfig
) -> tuple[DataFrame, DataFrame]:
    """Encode the chunks that occur in more than one document.

    Return their occurrences (``key``, ``doc_id``) and their narrowed token ids (``key``, ``ids``).
    """

    def encode_batches(batches: Batches) -> Batches:
        codec = None
        for batch in slice_batches(batches, "chunk", ENCODE_BATCH_BYTES):
            codec = codec or Codec(tokenizer.value)
            keys = list(map(fingerprint, batch["chunk"].cast(pa.binary()).to_pylist()))
            yield pa.record_batch(
                {"key": keys, "ids": codec.narrowed(codec.encode(batch["chunk"]))}
            )

    with workspace() as store, releasing_shuffles(texts_df.sparkSession):
        locations_df = store(_places(texts_df.dropna(), chunking))
        chunks_df = locations_df.groupBy("key").agg(
            F.min(F.struct("doc_id", "start", "size")).alias("first"),
            F.max("doc_id").alias("last"),
        )
        shared_df = store(chunks_df.filter(F.col("first.doc_id") != F.col("last")))
        chunk_refs_df = materialize(
            locations_df.join(shared_df, "key", "left_semi").select("key", "doc_id")
        )

        spans_df = shared_df.groupBy("first.doc_id").agg(
            F.collect_list("first").alias("spans")
        )
        source_ids_df = materialize_lookup(spans_df.select("doc_id"))
        source_docs_df = texts_df.join(source_ids_df, "doc_id", "left_semi").join(
            spans_df, "doc_id"
        )
        exploded_df = source_docs_df.select(
            F.col("text").cast("binary"), F.inline("spans")
        )
        chunk_col = (
            F.substr("text", F.col("start") + 1, "size").cast("string").alias("chunk")
        )
        # If several texts share a doc_id, a span may be sliced from the wrong one and go unused.
        valid_df = exploded_df.select(chunk_col).filter(F.is_valid_utf8("chunk"))
        return chunk_refs_df, materialize(
            valid_df.mapInArrow(encode_batches, "key binary, ids binary")
        )


def encode_by_chunks(
    texts: Texts,
    chunking: ChunkingConfig,
    codec: Codec,
    ids_by_fingerprint: dict[bytes, bytes],
) -> pa.Array:
    """Assemble each text's token ids from the token ids of its chunks.

    The span around a chunk boundary extends to the nearest word boundary on either side. Its two
    halves are encoded separately and must exactly match the suffix of the left chunk and the prefix
    of the right chunk. If they do, they are replaced by the ids of the whole span. Otherwise the two
    chunks are merged and re-encoded, repeating until every boundary is valid.
    """
    data = texts.data.tobytes()
    word_bounds = find_word_boundaries(texts)
    chunk_bounds = chunking.cuts(texts)
    cache: dict[bytes, bytes] = {}

    def encode_spans(starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        spans = _slice_spans(data, starts, stops)
        new_entries = {
            span: ids_by_fingerprint.get(fingerprint(span))
            for span in spans
            if span not in cache
        }
        misses = [span for span, ids in new_entries.items() if ids is None]
        new_entries.update(
            zip(misses, codec.encode(pa.array(misses, pa.binary())).to_pylist())
        )
        cache.update(new_entries)
        return [cache[span] for span in spans]

    while True:
        word_starts = word_bounds[
            np.searchsorted(word_bounds, chunk_bounds, "right") - 1
        ]
        word_stops = word_bounds[np.searchsorted(word_bounds, chunk_bounds)]
        is_valid = arrays.run_starts(word_starts) | arrays.run_starts(word_stops)
        if is_valid.all():
            chunks = encode_spans(chunk_bounds[:-1], chunk_bounds[1:])
            prefixes, suffixes = encode_spans(
                chunk_bounds[:-1], word_stops[:-1]
            ), encode_spans(word_starts[1:], chunk_bounds[1:])
            is_valid[:-1] &= np.fromiter(map(bytes.startswith, chunks, prefixes), bool)
            is_valid[1:] &= np.fromiter(map(bytes.endswith, chunks, suffixes), bool)
            if is_valid.all():
                break
        chunk_bounds = chunk_bounds[is_valid]

    patched_chunks = [
        chunk[len(prefix) : len(chunk) - len(suffix)] + boundary_ids
        for chunk, prefix, suffix, boundary_ids in zip(
            chunks, prefixes, suffixes, encode_spans(word_starts[1:], word_stops[1:])
        )
    ]
    first_chunk_indices = np.searchsorted(chunk_bounds, texts.bounds)
    return pa.array(
        [
            b"".join(patched_chunks[start:stop])
            for start, stop in pairwise(first_chunk_indices)
        ],
        pa.binary(),
    )


def _places(texts_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each chunk's fingerprint ``key`` and its byte range within its document."""

    def locate_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = Texts(batch["text"])
            chunk_bounds = chunking.cuts(texts)
            row_indices = np.searchsorted(texts.bounds, chunk_bounds[:-1], "right") - 1
            chunks = _slice_spans(
                texts.data.tobytes(), chunk_bounds[:-1], chunk_bounds[1:]
            )
            columns = {
                "key": pa.array(map(fingerprint, chunks), pa.binary()),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": chunk_bounds[:-1] - texts.bounds[row_indices],
                "size": np.diff(chunk_bounds),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        locate_chunks, "key binary, doc_id long, start long, size long"
    )


def _slice_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
