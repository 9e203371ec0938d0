"""Tests for substring deduplication using a reference Cartesian tree, known duplicates and brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm.passages import dedup
from roomtally.llm.passages.dedup import find_covered_ranges, find_repeated_passages
from roomtally.llm.passages.windows import (
    PassageConfig,
    build_compact_windows,
    find_candidate_copy_runs,
    find_candidate_source_runs,
    find_cartesian_tree_nodes,
)
from roomtally.llm.support.arrays import find_true_runs
from roomtally.sources import files, scratch
from tests.llm import corpus
from tests.samples import create_df
from tests.support import assert_rows


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 12))
def test_cartesian_tree_nodes_match_recursive_reference(ranks, width):
    expected = {}

    def visit_subtree(left: int, right: int) -> None:
        if right - left >= width:
            root = min(range(left, right), key=ranks.__getitem__)
            starts = range(max(left, root - width + 1), min(root, right - width) + 1)
            expected.update(dict.fromkeys(starts, root))
            visit_subtree(left, root)
            visit_subtree(root + 1, right)

    visit_subtree(0, len(ranks))
    assert (
        dict(
            enumerate(
                find_cartesian_tree_nodes(np.array(ranks, np.uint64), width).tolist()
            )
        )
        == expected
    )


def test_compact_windows_cover_every_passage_once_per_hash():
    texts = [corpus.prose(random.Random(1), 20_000), "too short", "la " * 20_000]
    batch = pa.record_batch({"doc_id": [0, 1, 2], "text": texts})
    windows = build_compact_windows(batch, PassageConfig()).to_pandas()
    widths_by_doc = (windows["stop"] - windows["first"]).groupby(windows["doc_id"])
    assert widths_by_doc.sum().to_dict() == {0: 6 * 19_951, 2: 6 * 19_951}
    assert widths_by_doc.size().to_dict() == {
        0: pytest.approx(6 * 20_000 * 2 / 47, rel=0.05),
        2: 6,
    }


def test_interval_join_finds_ranges_meeting_minimum_coverage(spark):
    rng = random.Random(2)
    coverage = np.zeros((5, 50), int)
    starts = [(rng.randrange(5), rng.randrange(40)) for _ in range(120)]
    intervals = [(key, start, start + rng.randint(1, 9)) for key, start in starts]
    for key, start, stop in intervals:
        coverage[key, start:stop] += 1
    result_df = find_covered_ranges(
        create_df(spark, intervals, "key long, first long, stop long"), ["key"], 3
    )
    assert_rows(
        result_df,
        [(key, *run) for key in range(5) for run in find_true_runs(coverage[key] >= 3)],
    )


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    word_ids = iter(range(10**6))

    def make_unique_text(word_count: int) -> str:
        return " ".join(f"w{next(word_ids)}" for _ in range(word_count))

    exact = make_unique_text(50)
    short = make_unique_text(49)
    long = make_unique_text(200)
    self_repeat = make_unique_text(80)
    words, (before, after, suffix) = long.split(), (
        make_unique_text(30) for _ in range(3)
    )
    replaced = " ".join([*words[:100], "changed", *words[101:]])
    inserted = " ".join([*words[:40], "added", *words[40:80]])
    noisy = " ".join(
        "noise" if pos % 10 == 5 else word for pos, word in enumerate(words)
    )
    unchanged = [
        f"{make_unique_text(20)} {exact} {make_unique_text(20)} {short} {make_unique_text(20)} {long} {make_unique_text(20)}",
        f"{make_unique_text(30)} {short} {make_unique_text(30)}",
        noisy,
        f"{self_repeat} {make_unique_text(10)} {self_repeat}",
        *corpus.EDGE_CASE_TEXTS,
        make_unique_text(150_000),
    ]
    cleaned = {
        f"{before} {exact.upper()} {after}": (f"{before} {after}", 50),
        f" {after}\n{replaced}\n{suffix} ": (f" {after}\n{suffix} ", 200),
        f"{inserted}\t{suffix}": (suffix, 81),
        f"é {exact} ö {long.replace(' ', '  ')}\n": ("é ö", 250),
        long: ("", 200),
    }
    result_df = find_repeated_passages(
        corpus.documents(spark, corpus.with_edge_case_ids([*unchanged, *cleaned]))
    )
    expected = [
        *((text, 0, []) for text in unchanged),
        *((*fields, [0]) for fields in cleaned.values()),
    ]
    assert_rows(
        result_df.selectExpr(
            "doc_id", "text", "removed_words", "array_distinct(passages.source_id)"
        ),
        [(doc_id, *row) for doc_id, row in enumerate(expected)],
    )


def test_finds_all_exact_duplicates_despite_earlier_fragments(spark):
    rng = random.Random(3)
    lines = [corpus.prose(rng, rng.randint(15, 40)) for _ in range(8)]
    passage = corpus.random_words(rng, 50)
    fragments = [" ".join(passage[start : start + 30]) for start in (0, 10, 20)]
    texts = [
        *(
            f"{corpus.prose(rng, 25)} {fragment} {corpus.prose(rng, 25)}"
            for fragment in fragments * 6
        ),
        *(f"{corpus.prose(rng, 25)} {' '.join(passage)} {i}" for i in range(100)),
        *("\n".join(rng.choices(lines, k=5)) for _ in range(200)),
    ]
    rows = (
        find_repeated_passages(corpus.documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    seen_runs, seen_shingles = set(), set()
    for text, row in zip(texts, rows, strict=True):
        removed = {
            pos for span in row.passages for pos in range(span["first"], span["stop"])
        }
        doc_runs, doc_shingles = corpus.shingles_of(text, 50), corpus.shingles_of(text)
        assert {
            pos + n
            for pos, run in enumerate(doc_runs)
            if run in seen_runs
            for n in range(50)
        } <= removed
        for span in row.passages:
            is_seen = [
                shingle in seen_shingles
                for shingle in doc_shingles[span["first"] : span["stop"] - 4]
            ]
            assert is_seen[0] and is_seen[-1] and np.mean(is_seen) >= 0.8
        remaining_words = [
            word for pos, word in enumerate(text.split()) if pos not in removed
        ]
        assert row.text.split() == remaining_words
        seen_runs.update(doc_runs)
        seen_shingles.update(doc_shingles)


def expected_removed_positions(texts: list[str]) -> list[set[int]]:
    """Find word positions to remove by comparing each text with earlier ones at every shingle alignment."""
    shingles_by_doc = [corpus.shingles_of(text) for text in texts]
    postings = {}
    removed = []
    for doc_id, shingles in enumerate(shingles_by_doc):
        removed.append(set())
        alignments = {
            (src_id, src_pos - pos)
            for pos, shingle in enumerate(shingles)
            for src_id, src_pos in postings.get(shingle, [])
        }
        for src_id, shift in alignments:
            src_shingles, is_match = shingles_by_doc[src_id], np.zeros(
                len(shingles), bool
            )
            for pos in range(
                max(0, -shift), min(len(shingles), len(src_shingles) - shift) - 45
            ):
                window = set(shingles[pos : pos + 46])
                src_window = set(src_shingles[pos + shift : pos + shift + 46])
                is_match[pos] = 5 * len(window & src_window) >= 4 * len(
                    window | src_window
                )
            for start, stop in find_true_runs(is_match):
                shared = [
                    pos
                    for pos in range(start, stop + 45)
                    if shingles[pos] in src_shingles
                ]
                if shared[-1] + 5 - shared[0] >= 50:
                    removed[-1].update(range(shared[0], shared[-1] + 5))
        for pos, shingle in enumerate(shingles):
            postings.setdefault(shingle, []).append((doc_id, pos))
    return removed


def actual_removed_positions(spark, texts: list[str]) -> list[set[int]]:
    rows = (
        find_repeated_passages(corpus.documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        {pos for span in row.passages for pos in range(span.first, span.stop)}
        for row in rows
    ]


def test_finds_near_duplicates_despite_earlier_fragments(spark):
    # The passages and their edits are synthetic.
    rng, texts = random.Random(4), []
    for i in range(90):
        words = corpus.random_words(rng, 70)
        edit = [["changed"], ["added", words[35]], []][i % 3]
        fragments = [words[start : start + 30] for start in (0, 20, 40)]
        for passage in (*fragments, words, [*words[:35], *edit, *words[36:]]):
            prefix, suffix = (
                corpus.random_words(rng, rng.choice([0, 3, 40])) for _ in range(2)
            )
            texts.append(" ".join([*prefix, *passage, *suffix]))
    expected = expected_removed_positions(texts)
    actual = actual_removed_positions(spark, texts)
    assert sum(map(bool, actual)) == sum(map(bool, expected)) == 90
    assert actual == expected


def test_finds_single_matching_source_among_many_candidates(spark):
    # Synthetic data: many candidates that differ too much to match the last text.
    words = corpus.random_words(random.Random(5), 60)
    non_match = " ".join([*words[:15], "other", *words[16:]])
    near_duplicate = " ".join([*words[:40], "changed", *words[41:]])
    actual = actual_removed_positions(
        spark, [*[non_match] * 1500, " ".join(words), near_duplicate]
    )
    assert actual == [set(), *[set(range(60))] * 1501]


@pytest.fixture
def compared(monkeypatch) -> set[tuple[int, int]]:
    """Record the (doc_id, source_id) pairs whose tokens are compared during the test."""
    pairs, original_verify = set(), dedup._verified

    def record_pairs(candidates_df, *args, **kwargs):
        pairs.update(map(tuple, candidates_df.select("doc_id", "source_id").collect()))
        return original_verify(candidates_df, *args, **kwargs)

    monkeypatch.setattr(dedup, "_verified", record_pairs)
    return pairs


def test_shared_header_does_not_pair_unrelated_texts(spark, compared):
    # Synthetic data: each body appears once on its own, then once under a shared header.
    header = " ".join(f"h{pos}" for pos in range(20))
    bodies = [
        " ".join(f"b{doc_id}w{pos}" for pos in range(60)) for doc_id in range(200)
    ]
    actual = actual_removed_positions(
        spark, [*bodies, *(f"{header}\n{body}" for body in bodies)]
    )
    assert actual == [*[set()] * 200, *[set(range(20, 80))] * 200]
    assert len(compared) <= 2 * 200


def test_below_threshold_variants_are_not_compared_with_every_duplicate(
    spark, compared
):
    # Synthetic data: replacing two words with one only matches texts with a similar edit.
    words = [f"w{pos}" for pos in range(60)]
    edits = [*((pos, f"x{pos}") for pos in range(15, 45, 3)), (30, "y")]
    edited = [" ".join([*words[:pos], word, *words[pos + 2 :]]) for pos, word in edits]
    actual = actual_removed_positions(spark, [*[" ".join(words)] * 600, *edited])
    assert actual[600:] == expected_removed_positions([" ".join(words), *edited])[1:]
    assert actual[-1] == set(range(59))
    assert len(compared) <= 600 + 100 * len(edited)


def test_token_files_are_deleted_before_searching_for_missed_duplicates(
    spark, monkeypatch
):
    token_paths = []
    exists_flags = []
    original_verify = dedup._verified

    def record_token_paths(candidates_df, tokens_df, config):
        token_paths.extend(tokens_df.inputFiles())
        return original_verify(candidates_df, tokens_df, config)

    def check_token_paths(*args):
        exists_flags.extend(files.exists(spark, path) for path in token_paths)
        return []

    monkeypatch.setattr(dedup, "_verified", record_token_paths)
    monkeypatch.setattr(dedup, "_hidden_copies", check_token_paths)
    assert actual_removed_positions(spark, [" ".join(map(str, range(60)))] * 2) == [
        set(),
        set(range(60)),
    ]
    assert exists_flags and not any(exists_flags)


def test_intermediate_tables_do_not_store_a_row_per_window(spark, monkeypatch):
    row_counts, original_store = [], scratch._store

    def record_row_count(df):
        stored_df, path = original_store(df)
        row_counts.append(stored_df.count())
        return stored_df, path

    monkeypatch.setattr(scratch, "_store", record_row_count)
    text = " ".join(map(str, range(20_000)))
    assert actual_removed_positions(spark, [text] * 3) == [
        set(),
        *[set(range(20_000))] * 2,
    ]
    assert max(row_counts) <= 3


def test_passages_sharing_only_a_line_are_not_candidates():
    tokens = np.arange(200, dtype=np.uint64)
    keep_mask = np.ones(204, bool)
    assert not find_candidate_source_runs(tokens, [*range(80, 116)], PassageConfig())
    assert not find_candidate_copy_runs(
        tokens, [*range(80, 125)], keep_mask, PassageConfig()
    )
    assert find_candidate_copy_runs(
        tokens, [*range(80, 126)], keep_mask, PassageConfig()
    )
    keep_mask[80:130] = False
    assert not find_candidate_copy_runs(
        tokens, [*range(80, 126)], keep_mask, PassageConfig()
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_repeated_passages(corpus.documents(spark, [])), [])
