"""Tests for shared scratch storage, broadcast size limits, skew joins and path sanitization."""

from pathlib import Path, PurePosixPath
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtally.operators.groups import join_totals
from roomtally.sources import scratch
from roomtally.sources.files import sanitize_relative_path
from tests.support import configured, get_physical_plan

NAMES = st.text("a./%2E:*\\\n", max_size=6)


def test_staged_data_is_written_to_shared_dir_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
            and file.exists()
        )
    assert not file.parent.exists()


def test_loop_state_retains_only_latest_checkpoint(spark):
    loop_state = scratch.LoopState()
    first_df = loop_state.advance(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert loop_state.advance(first_df.filter("id > 0")).count() == 2
    assert not first_file.exists()


def test_cluster_does_not_fall_back_to_local_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(mock_spark)


def test_broadcasts_only_small_lookup_tables(spark):
    def get_join_plan(num_rows: int) -> str:
        return get_physical_plan(
            spark.range(9).join(scratch.materialize_lookup(spark.range(num_rows)), "id")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(scratch.BROADCAST_ROWS + 1)


def test_join_totals_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    with configured(spark, skew_join_conf):
        joined_df = join_totals(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
        assert "skew=true" in get_physical_plan(joined_df)


@given(NAMES, NAMES)
def test_sanitize_relative_path_prevents_traversal_and_collisions(name, other_name):
    path = PurePosixPath(sanitize_relative_path(name))
    assert not path.is_absolute() and ".." not in path.parts
    assert (path == PurePosixPath(sanitize_relative_path(other_name))) == (
        name == other_name
    )
