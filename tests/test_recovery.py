"""Tests that table-writing and iterative jobs return the same rows after losing shuffle output."""

import pytest

from roomtally.jobs.reporting.queries import monthly_report_run
from roomtally.jobs.versions.queries import merge_room_updates
from roomtally.plans.flows.queries import flow_handover_probability
from roomtally.plans.users.queries import linked_user_ids, repeat_contact_rate
from roomtally.streaming.queries import stream_room_upserts
from tests.support import assert_rows, losing_shuffles, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        flow_handover_probability,
        linked_user_ids,
        merge_room_updates,
        monthly_report_run,
        repeat_contact_rate,
        stream_room_upserts,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    expected = collect_sorted_rows(query(spark, data_dir))
    with losing_shuffles(spark):
        assert_rows(query(spark, data_dir), expected)
