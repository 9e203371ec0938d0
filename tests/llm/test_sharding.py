"""Tests that sharding balances shard sizes, assigns each row once and keeps the edge cut small."""

import random
import zlib

import pandas as pd

from roomtally.llm import queries
from roomtally.llm.sharding import (
    ShardingConfig,
    assign_balanced_shards,
    shard_documents,
)
from tests.llm import corpus
from tests.samples import create_df
from tests.support import assert_rows


def collect_and_validate_shards(
    sharded_df, shards: int, tolerance: float
) -> pd.DataFrame:
    """Collect the rows, asserting that slots are contiguous and shard sizes are balanced."""
    rows = sharded_df.toArrow().to_pandas()
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in rows.groupby("shard")
    )
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(shards))
    assert (shard_sizes / shard_sizes.mean() - 1).abs().max() <= tolerance
    return rows.sort_values(rows.columns[0], ignore_index=True)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    rng = random.Random(1)
    unique_texts = [corpus.prose(rng, rng.randint(20, 200)) for _ in range(1500)]
    duplicates = [
        text for text in unique_texts[1:100] for _ in range(rng.choice([1, 1, 2, 8]))
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *[unique_texts[0]] * 1500,
        *duplicates,
        *unique_texts,
    ]
    docs_df = corpus.documents(spark, corpus.with_edge_case_ids(texts))
    rows = collect_and_validate_shards(
        shard_documents(docs_df, ShardingConfig(shards=8)), shards=8, tolerance=0.01
    )

    encoded = [(text or "").encode() for text in texts]
    assert rows["size"].tolist() == [len(text) + 1 for text in encoded]
    assert rows.text_crc32.tolist() == list(map(zlib.crc32, encoded))
    shards_per_text = rows.groupby("text_crc32").shard.nunique()
    assert (
        shards_per_text[zlib.crc32(unique_texts[0].encode())] > 1
        and (shards_per_text > 1).sum() <= 3
    )


def test_full_shards_swap_nodes_to_colocate_communities(spark):
    rng = random.Random(2)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(2000)
        for _ in range(5)
    ]
    nodes_df = create_df(
        spark, [(node, 1) for node in range(2000)], "id long, size long"
    )
    edges_df = create_df(
        spark, [*edges, (5, 5), (7, -1), (None, 3)], "one long, other long"
    )
    shard_by_node = collect_and_validate_shards(
        assign_balanced_shards(nodes_df, edges_df, ShardingConfig(4, passes=12)),
        4,
        tolerance=0.02,
    ).shard
    # Random assignment would cut three quarters of the edges.
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) <= 0.1 * len(edges)


def test_empty_input_returns_no_rows(spark):
    assert_rows(shard_documents(corpus.documents(spark, [])), [])


def test_query_produces_sixteen_balanced_shards(spark, data_dir):
    sharded_df = queries.document_shards(spark, data_dir)
    assert (
        " ".join(dict(sharded_df.dtypes).values())
        == "bigint bigint bigint string int bigint int"
    )
    rows = collect_and_validate_shards(sharded_df, shards=16, tolerance=0.02)
    assert set(rows.law) == {"bytes"} and rows.grown_shard.isna().all()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
