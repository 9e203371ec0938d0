"""Tests that corpus operators return the same rows when shuffle output is lost during execution."""

import pytest

from roomtally.llm import queries
from tests.support import losing_shuffles, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.document_shards,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.packed_sequences,
        queries.quality_rule_verdicts,
        queries.repeated_passages,
        queries.weak_label_quality,
    ],
)
def test_shuffle_output_loss_does_not_change_results(spark, data_dir, query):
    expected = collect_sorted_rows(query(spark, data_dir))
    with losing_shuffles(spark):
        actual = collect_sorted_rows(query(spark, data_dir))
    assert actual == expected
