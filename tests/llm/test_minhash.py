"""Tests for MinHash near-deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roomtally.definitions import load_definition
from roomtally.llm import queries
from roomtally.llm.minhash import (
    MinHashConfig,
    ShingleSets,
    prune_candidates,
    find_near_duplicates,
)
from roomtally.sources.scratch import materialize
from tests.llm import corpus
from tests.samples import create_df
from tests.support import assert_matches_sql, assert_rows


def brute_force_deduplicate(texts: list, threshold_percent: int) -> list[tuple]:
    shingle_sets = [set(corpus.shingles_of(text)) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    roots = corpus.find_component_roots(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    """Build a large near-threshold cluster, a chain, duplicates, and pairs at and just below the threshold."""
    rng = random.Random(1)
    base_text = corpus.prose(rng, 130)
    chain = [corpus.prose(rng, 200)]
    while len(chain) < 12:
        chain.append(corpus.replace_random_words(rng, chain[-1], 2))
    cluster = [
        corpus.replace_random_words(rng, base_text, rng.choice([1, 1, 2, 3]))
        for _ in range(150)
    ]
    words = [f"w{i}" for i in range(104)]
    borderline = [" ".join(words[:89]), " ".join(words), " ".join(words[16:])]
    short_texts = ["Two  WORDS", "two words", "É", "é"]
    all_texts = [
        *cluster,
        *[base_text] * 100,
        *chain,
        *borderline,
        *short_texts,
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    return [*rng.sample(all_texts, len(all_texts)), corpus.prose(rng, 150_000)]


@pytest.mark.parametrize(
    "block_shingles", [300_000, 4000], ids=["whole_groups", "split_groups"]
)
def test_connected_components_match_brute_force(spark, texts, block_shingles):
    docs_df = corpus.documents(spark, corpus.with_edge_case_ids(texts))
    result_df = find_near_duplicates(
        docs_df, MinHashConfig(85, block_shingles=block_shingles)
    )
    singleton_row = (
        len(texts) - 1,
        len(set(corpus.shingles_of(texts[-1]))),
        len(texts) - 1,
        True,
    )
    assert_rows(result_df, [*brute_force_deduplicate(texts[:-1], 85), singleton_row])


def make_templated_texts(unique_word_counts: list[int]) -> list[str]:
    rng = random.Random(3)
    template = corpus.prose(rng, 174)
    return [
        " ".join([template, *(f"own{doc_id}x{pos}" for pos in range(count))])
        for doc_id, count in enumerate(unique_word_counts)
    ]


def test_prunes_candidates_that_only_share_a_template(spark):
    # The template has 170 shingles, so the first two texts are exactly at the Jaccard threshold.
    texts = make_templated_texts([10, 20, 21, *[40] * 50])
    texts.append(f"{texts[-1]} more")
    weights = [
        len(set(corpus.shingles_of(text))) + MinHashConfig.hashes for text in texts
    ]
    large_group = [
        (0, doc_id, weight, min(doc_id, 52)) for doc_id, weight in enumerate(weights)
    ]
    small_group = [(7, *member[1:]) for member in large_group[7:9]]
    members_df = create_df(
        spark, large_group + small_group, "group long, id long, weight long, party long"
    )
    docs_df = create_df(spark, list(enumerate(texts)), "id long, text string")
    remaining_df = prune_candidates(
        members_df, docs_df, MinHashConfig(85, block_shingles=4000), materialize
    )
    assert_rows(remaining_df, large_group[:2] + small_group)


def test_finds_rare_near_duplicates_among_templated_texts(spark):
    texts = make_templated_texts(
        [15 if doc_id % 40 == 39 else 16 for doc_id in range(200)]
    )
    docs_df = corpus.documents(spark, enumerate(texts))
    expected = brute_force_deduplicate(texts, 85)
    assert sum(not is_kept for *_, is_kept in expected) == 4
    assert_rows(
        find_near_duplicates(docs_df, MinHashConfig(85, block_shingles=2000)), expected
    )


def test_signatures_estimate_jaccard_similarity():
    rng = random.Random(2)
    originals = [corpus.prose(rng, 200) for _ in range(200)]
    copies = [corpus.replace_random_words(rng, text, 4) for text in originals]
    original_sets, copy_sets = (
        ShingleSets(pa.array(batch), MinHashConfig()) for batch in (originals, copies)
    )
    pairs = [map(set, map(corpus.shingles_of, pair)) for pair in zip(originals, copies)]
    errors = (original_sets.signatures == copy_sets.signatures).mean(axis=1) - [
        len(left & right) / len(left | right) for left, right in pairs
    ]
    # Independent hash functions would give a standard deviation of 0.025.
    assert abs(errors.mean()) < 0.006 and np.std(errors) < 0.03


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(corpus.documents(spark, [])), [])


def test_query_matches_sql_definition(spark, data_dir):
    result_df = queries.near_duplicate_documents(spark, data_dir)
    assert_matches_sql(result_df, load_definition("near_duplicate_documents"), data_dir)
