"""Test that chunked encoding gives the same token IDs and decoded text as the tokenizers library."""

import hashlib
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, normalizers

from roomtally.llm import bpe, queries
from roomtally.llm.support import frames
from roomtally.llm.support.codec import (
    Codec,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from roomtally.llm.support.texts import Texts
from tests.llm import corpus
from tests.support import assert_rows, collect_sorted_rows, fetch_sql_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
parametrize_vocabulary = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])

EDGE_CASE_FRAGMENTS = [
    *"ab'sT1.< \n\t\r\u00a0\u0301\u2003\x85\x1céßİΣя東🙂",
    " the",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=80).map("".join)
TEXTS = st.lists(st.text() | TRICKY_TEXTS, min_size=1)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def codec(name: str) -> Codec:
    return Codec(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def round_trip(name: str, text: str | None) -> tuple[int, bytes, str]:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    decoded = library(name).decode(ids, skip_special_tokens=False)
    return len(ids), np.array(ids, "<u4").tobytes(), decoded


@parametrize_vocabulary
@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(2, 12))
def test_encoding_matches_library_for_any_chunk_boundaries(name, texts, mean_bytes):
    chunking = bpe.ChunkingConfig(mean_bytes, min_bytes=1)
    ids = bpe.encode_by_chunks(Texts(pa.array(texts)), chunking, codec(name), {})
    actual = zip(ids.to_pylist(), codec(name).decode(ids).to_pylist())
    assert list(actual) == [round_trip(name, text)[1:] for text in texts]


@parametrize_vocabulary
def test_whitespace_is_not_split_before_special_token_or_end_of_text(name):
    texts = [
        f"{prefix}<|endoftext|>"
        for prefix in ("\n\n", "a\n\n", "a \n", "a\u00a0 ", "é ", " ")
    ]
    texts += ["\n\n", "0"]
    expected = [round_trip(name, text)[1] for text in texts]
    assert codec(name).encode(pa.array(texts)).to_pylist() == expected


@parametrize_vocabulary
def test_encoding_matches_library_for_common_characters(name):
    chars = map(chr, range(0x3100))
    texts = [f"a{c} {c}a {c}{c} 1{c}1 .{c}.\n{c} '{c} {c}'s" for c in chars]
    expected = [round_trip(name, text)[1] for text in texts]
    assert codec(name).encode(pa.array(texts)).to_pylist() == expected


@parametrize_vocabulary
def test_merges_match_library_for_every_token(name):
    vocab_entries = (
        token.removesuffix("</w>") for token in sorted(library(name).get_vocab())
    )
    tokens = [decoders.ByteLevel().decode([token]) for token in vocab_entries]
    shuffled = random.Random(1).sample(tokens, len(tokens))
    text = "".join(
        f" {token} {token}{next_token.strip()}"
        for token, next_token in zip(tokens, shuffled)
    )
    assert codec(name).encode(pa.array([text])).to_pylist() == [
        round_trip(name, text)[1]
    ]


@parametrize_vocabulary
@pytest.mark.parametrize(
    "broadcast_rows", [1000, 1], ids=["few_sharing", "many_sharing"]
)
def test_document_round_trip_matches_library(spark, monkeypatch, name, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    passage = corpus.prose(rng, 400)
    texts = [
        f"{corpus.prose(rng, count)} {passage} {corpus.prose(rng, 9)}"
        for count in range(30)
    ]
    rows = corpus.with_edge_case_ids(
        [*corpus.EDGE_CASE_TEXTS * 2, corpus.prose(rng, 30_000), *texts]
    )
    rows.append((19, "é" * 2000))
    chunking = bpe.ChunkingConfig(mean_bytes=100, min_bytes=8)
    encoded_df = bpe.encode_documents(
        corpus.documents(spark, rows), path, chunking, decode=True
    )
    expected = [(doc_id, *round_trip(name, text)) for doc_id, text in rows]
    assert_rows(encoded_df, expected)
    assert_rows(
        bpe.decode_documents(encoded_df, path), [(row[0], row[3]) for row in expected]
    )


def test_reuses_cached_encodings_for_shared_passage(spark, monkeypatch):
    rng = random.Random(2)
    chunking = bpe.ChunkingConfig()
    input_sizes = []
    passage = corpus.prose(rng, 8000)
    texts = [f"{corpus.prose(rng, count)} {passage}" for count in (3, 50)]
    tokenizer = broadcast_tokenizer(spark, resolve_tokenizer_path(WORD_BPE))
    docs_df = corpus.documents(spark, enumerate(texts)).select("doc_id", "text")
    occurrences_df, encoded_df = bpe.encode_shared_chunks(docs_df, tokenizer, chunking)
    keys, compact_ids = zip(*collect_sorted_rows(encoded_df))
    chunk_cache = dict(
        zip(keys, codec(WORD_BPE).widened(pa.array(compact_ids)).to_pylist())
    )
    assert occurrences_df.count() == 2 * encoded_df.count() == 2 * len(chunk_cache)

    def encode_spy(values: pa.Array) -> pa.Array:
        input_sizes.append(len(Texts(values).data))
        return Codec.encode(codec(WORD_BPE), values)

    monkeypatch.setattr(codec(WORD_BPE), "encode", encode_spy)
    [ids] = bpe.encode_by_chunks(
        Texts(pa.array(texts[1:])), chunking, codec(WORD_BPE), chunk_cache
    )
    assert ids.as_py() == round_trip(WORD_BPE, texts[1])[1]
    assert sum(input_sizes) < 0.1 * len(passage)


def test_rejects_tokenizer_with_cross_word_context(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(f"{tmp_path}/prefixed.json")
    with pytest.raises(ValueError, match="neighbouring words"):
        broadcast_tokenizer(spark, f"{tmp_path}/prefixed.json")


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        bpe.encode_documents(
            corpus.documents(spark, []), resolve_tokenizer_path(WORD_BPE)
        ),
        [],
    )


def test_query_digests_match_library(spark, data_dir):
    expected = []
    for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir):
        token_count, ids, decoded = round_trip(WORD_BPE, text)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        expected.append((doc_id, token_count, *digests))
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)
