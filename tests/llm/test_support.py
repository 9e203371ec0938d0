"""Tests for the array kernels and Spark utilities against plain Python references."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm.support import arrays
from roomtally.llm.support.fitting import minimize_lbfgs
from roomtally.llm.support.frames import (
    ARROW_BATCH_SETTING,
    SampleLimit,
    deduplicate_by_id,
    small_batches,
)
from roomtally.llm.support.texts import Texts, Words, slice_batches
from roomtally.llm.support.tiles import assign_cross_tiles
from tests.llm import corpus
from tests.samples import create_df
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows

TEXTS = st.lists(
    st.none() | st.text("abAÉé\0 \n\t\u00a0", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    values = pa.array(["skipped", *texts], pa.string()).slice(1)
    hashes, offsets = Words(Texts(values, fold_case=True)).shingles(3, keep_short=True)
    shingles = [corpus.shingles_of(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, shingles))
    all_shingles = sum(shingles, [])
    assert (
        len(set(zip(hashes, all_shingles)))
        == len(set(hashes))
        == len(set(all_shingles))
    )


@given(TEXTS)
def test_slice_batches_preserves_all_rows(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert (
        sum(
            (chunk["text"].to_pylist() for chunk in slice_batches([batch], limit=16)),
            [],
        )
        == texts
    )


@pytest.mark.parametrize(
    "step",
    [1, pow(int(arrays.GOLDEN_RATIO_64), -1, 1 << 64)],
    ids=["apart", "clashing_hashes"],
)
def test_groups_equal_keys_in_stable_order(step):
    keys = np.arange(5000, dtype=np.uint64) % 700 * np.uint64(step)
    order, is_group_start = arrays.group_indices(keys)
    groups = sorted(
        group.tolist() for group in np.split(order, np.flatnonzero(is_group_start)[1:])
    )
    assert groups == [list(range(start, 5000, 700)) for start in range(700)]


@pytest.mark.parametrize("chosen", [None, "32m"])
def test_small_batches_restores_session_config(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_SETTING, chosen)
    with small_batches(session):
        assert session.conf.get(ARROW_BATCH_SETTING) == (chosen or "4m")
    assert session.conf.get(ARROW_BATCH_SETTING, None) == chosen


def test_lbfgs_minimizes_ill_conditioned_quadratic():
    scales = np.logspace(0, 4, 20)
    optimum = np.arange(20.0)

    def objective(point):
        return scales @ (point - optimum) ** 2 / 2, scales * (point - optimum)

    assert np.allclose(
        minimize_lbfgs(objective, np.zeros(20), tolerance=1e-12), optimum, atol=1e-3
    )


@pytest.mark.parametrize("broadcast_rows", [1, 2], ids=["many_repeats", "few_repeats"])
def test_deduplication_keeps_one_row_per_id(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("roomtally.llm.support.frames.BROADCAST_ROWS", broadcast_rows)
    rows = [("a", 1), ("b", 1), (None, 2), (None, 2), ("c", None), ("d", 3)]
    docs_df = corpus.table(spark, rows, "text string, doc_id long")
    docs_df = docs_df.selectExpr("*", "map('of', text) AS details")
    deduplicated_df = deduplicate_by_id(docs_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns
    assert ("LeftAnti" in get_physical_plan(deduplicated_df)) == (broadcast_rows == 2)
    expected = [(1, "b", "b"), (2, None, None), (3, "d", "d")]
    assert_rows(deduplicated_df.select("doc_id", "text", "details.of"), expected)


def test_sample_respects_row_and_byte_limits_regardless_of_input_order(spark):
    docs_df = corpus.documents(
        spark, [(n, f"text {n % 50:05}") for n in range(200)] + [(0, None)]
    )
    assert (
        SampleLimit(rows=20).draw(docs_df, "text").select("text").distinct().count()
        == 20
    )
    sample = collect_sorted_rows(SampleLimit(text_bytes=75).draw(docs_df, "text"))
    assert len(sample) == 7
    assert_rows(SampleLimit(text_bytes=75).draw(docs_df.repartition(5), "text"), sample)


def test_bounded_tiles_cover_each_cross_party_pair_once(spark):
    large_group = [(1, member_id, max(member_id, 300), 1) for member_id in range(340)]
    members = [*large_group, (2, 1, 1, 1), (2, 2, 2, 1), (3, 1, 7, 1), (3, 2, 7, 1)]
    tiles = defaultdict(list)
    members_df = create_df(
        spark, members, "group long, id long, party long, weight long"
    )
    for group, member_id, party, _, tile, side in collect_sorted_rows(
        assign_cross_tiles(members_df, limit=20)
    ):
        tiles[group, tile].append((member_id, party, side))
    pair_counts = Counter(
        (group, left[0], right[0])
        for (group, _), tile_members in tiles.items()
        for left, right in combinations(sorted(tile_members), 2)
        if left[1] != right[1] and left[2] == -right[2]
    )
    same_group_pairs = [
        (left, right) for left, right in combinations(members, 2) if left[0] == right[0]
    ]
    expected_pairs = [
        (*left[:2], right[1]) for left, right in same_group_pairs if left[2] != right[2]
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) <= 60
    # The largest `party` spans 16 blocks, which are never paired with each other; the rest span two.
    assert len(tiles) == 16 * 2 + 3 + 1
