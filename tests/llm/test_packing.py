"""Tests that sequence packing includes each token once, limits padding and balances device load."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtally.llm.packing import (
    PackingConfig,
    align_to_full_steps,
    pack_documents,
    pack_tiers,
    assign_steps_and_devices,
    with_checksums,
)
from roomtally.llm.support.codec import resolve_tokenizer_path
from tests.llm import corpus
from tests.support import assert_rows

SMALL_POOLS = PackingConfig(pool_bytes=400_000)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_packs_all_tokens_with_at_most_one_partial_sequence(lengths):
    packed = pack_tiers(lengths, PackingConfig(tiers=(4, 8, 16), tolerated_gap=0))
    sequences = [
        (context, pieces) for context, tier in packed.items() for pieces in tier
    ]
    token_counts = Counter(
        (piece.doc, piece.start + offset)
        for _, pieces in sequences
        for piece in pieces
        for offset in range(piece.length)
    )
    assert token_counts == Counter(
        (doc, pos) for doc, size in enumerate(lengths) for pos in range(size)
    )
    padding = [
        (size, size - sum(piece.length for piece in pieces))
        for size, pieces in sequences
    ]
    assert [size for size, pad in padding if pad] in ([], [16])
    assert all(pad >= 0 for _, pad in padding)


def test_fills_large_gaps_with_unsplit_short_documents():
    packed = pack_tiers([1024 + 1000, 24, 300, 212, 100, 28], PackingConfig())
    lengths = {
        size: [[p.length for p in pieces] for pieces in tier]
        for size, tier in packed.items()
    }
    assert lengths == {
        128: [[100, 28]],
        256: [],
        512: [[300, 212]],
        1024: [[1024], [1000, 24]],
    }


@settings(deadline=None)
@given(st.lists(st.integers(1, 8) | st.integers(1, 40), max_size=80))
def test_pool_has_at_most_one_incomplete_step(lengths):
    config = PackingConfig(tiers=(4, 8, 16), devices=2, tolerated_gap=0)
    packed = pack_tiers(lengths, config)
    assignments = list(
        assign_steps_and_devices(align_to_full_steps(packed, config), config)
    )
    original_pieces = [
        piece for tier in packed.values() for pieces in tier for piece in pieces
    ]
    assert sorted(piece for pieces, *_ in assignments for piece in pieces) == sorted(
        original_pieces
    )
    padding = [
        (size, size - sum(piece.length for piece in pieces))
        for pieces, size, *_ in assignments
    ]
    assert [size for size, pad in padding if pad] in ([], [16], [16, 16])
    assert all(pad >= 0 for _, pad in padding) and sum(pad for _, pad in padding) < 16
    sequence_counts = Counter((step, size) for _, size, step, _ in assignments)
    assert (
        sum(
            count != config.per_step(size)
            for (_, size), count in sequence_counts.items()
        )
        <= 1
    )


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    sizes = [20_000, *(int(rng.lognormvariate(4, 1.2)) for _ in range(1500))]
    return [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.prose(rng, size) for size in sizes),
        *["a copy"] * 50,
    ]


def collect_packed_pieces(docs_df) -> pd.DataFrame:
    pieces_df = with_checksums(
        pack_documents(
            docs_df, resolve_tokenizer_path("byte_bpe_50k.json"), SMALL_POOLS
        )
    )
    return (
        pieces_df.toArrow()
        .to_pandas()
        .sort_values(["doc_id", "start"], ignore_index=True)
    )


@pytest.fixture(scope="module")
def pieces(spark, texts) -> pd.DataFrame:
    return collect_packed_pieces(
        corpus.documents(spark, corpus.with_edge_case_ids(texts))
    )


def test_pieces_reconstruct_document_tokens_with_eos(texts, pieces):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    for text, (_, doc_pieces) in zip(
        texts, pieces.groupby("doc_id", dropna=False), strict=True
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(doc_pieces.token_ids) == np.array(token_ids, "<u4").tobytes()
        assert set(doc_pieces.doc_tokens) == {len(token_ids)}
        for start, length, checksum in zip(
            doc_pieces.start, doc_pieces.length, doc_pieces.ids_crc32
        ):
            assert checksum == zlib.crc32(
                np.array(token_ids[start : start + length], "<u4")
            )


def test_sequences_in_every_tier_are_contiguous_and_nearly_full(pieces):
    sorted_pieces = pieces.sort_values("offset")
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert end_offsets.equals(sorted_pieces.offset + sorted_pieces.length)
    sequences = pieces.groupby(["sequence_id", "context"], as_index=False).length.sum()
    short_sequences = sequences[sequences.context < 1024]
    assert (
        sequences.sequence_id.is_unique
        and (sequences.length <= sequences.context).all()
    )
    assert (
        short_sequences.length == short_sequences.context
    ).all() and short_sequences.context.nunique() >= 2
    assert sequences.length.sum() >= 0.99 * sequences.context.sum()


def test_device_load_is_balanced_within_steps(pieces):
    device_groups = pieces.assign(cost=pieces.length**2).groupby(["step_id", "device"])
    device_load = device_groups[["length", "cost"]].sum()
    step_costs = device_load.cost.groupby("step_id")
    assert (
        pieces.groupby("step_id").context.nunique() == 1
    ).all() and device_load.length.max() == 1024
    assert step_costs.max().sum() <= 1.06 * step_costs.mean().sum()


def test_packing_is_independent_of_input_order(spark, texts, pieces):
    assert collect_packed_pieces(
        corpus.documents(spark, enumerate(texts)).repartition(5)
    ).equals(pieces)


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [])
    assert_rows(
        pack_documents(empty_df, resolve_tokenizer_path("byte_bpe_50k.json")), []
    )
