"""Tests that the rollup distributes users across more partitions as the room count grows."""

import re

from roomtally.plans.volume.months import rollup
from tests.samples import room, typed
from tests.support import assert_rows, get_physical_plan


def test_partition_count_scales_with_room_count(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 20
    rooms_df = typed(
        spark, [room(userid=f"u{i % 50}") for i in range(10 * num_partitions)]
    )
    result_df = rollup(rooms_df, rooms_per_task=10)
    assert re.search(
        rf"\(userid#\d+, {num_partitions}\), REPARTITION_BY_NUM",
        get_physical_plan(result_df),
    )
    assert_rows(
        result_df.select("chats", "unique_users"), [(10 * num_partitions, 50)] * 8
    )
