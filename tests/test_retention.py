"""Tests that expiry and erasure remove only the targeted data, even after an interrupted run."""

from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from roomtally.jobs.retention import store as stores
from roomtally.jobs.retention.erasure import erase_users
from roomtally.jobs.retention.expiry import expire_rooms
from tests.samples import create_table_df, room, create_df
from tests.support import assert_rows, get_parquet_mtimes

EXPIRED_TIMESTAMPS = {
    "exported_at": datetime(2023, 9, 30, 23, 59, 59),
    "chatendtime": "30-09-2023 10:00:00",
}


def crash_during_rewrite(run_job) -> None:
    """Simulate a crash after a job truncates partitions but before it rewrites them."""
    write_table = stores.write_table

    def truncate_and_fail(df, path):
        write_table(df.limit(0), path)
        raise OSError("power cut")

    with patch.object(stores, "write_table", truncate_and_fail), pytest.raises(OSError):
        run_job()


def test_expiry_preserves_aggregates_and_all_rows_of_reexported_rooms(spark, tmp_path):
    old_rooms = [
        room(roomcode=code, **EXPIRED_TIMESTAMPS)
        for code in ("gone", "gone", None, "renewed")
    ]
    store = stores.RoomStore(spark, str(tmp_path))
    store.fill(
        chat_rooms=create_table_df(
            spark, [*old_rooms, room(roomcode="renewed"), room(roomcode=None)]
        )
    )
    recent_partition = tmp_path / "rooms/source=chat_rooms/export_month=2024-03"
    original_mtimes = get_parquet_mtimes(recent_partition)

    crash_during_rewrite(lambda: expire_rooms(store, date(2023, 10, 1)))
    for _ in range(2):
        aggregates_df = expire_rooms(store, date(2023, 10, 1)).drop("clientid")
        september = date(2023, 9, 1)
        march = date(2024, 3, 1)
        assert_rows(
            aggregates_df, [(september, 3, 1, 3, 3, 1, 1), (march, 0, 2, 1, 1, 1, 0)]
        )
        assert_rows(
            store.read().select("roomcode"), [("renewed",), ("renewed",), (None,)]
        )
    assert original_mtimes and get_parquet_mtimes(recent_partition) == original_mtimes


def test_erasure_redacts_all_room_versions_and_leaves_no_pii_on_disk(spark, tmp_path):
    rooms = [
        room(userid="007", closingcomment="private", **EXPIRED_TIMESTAMPS),
        room(userid="007", roomcode=None),
        room(userid="7", roomcode="r2", closingcomment="stays"),
        room(userid="7", roomcode=None),
    ]
    updates = [
        room(userid="7", closingcomment="private", clientid="beta", update_id=1)
    ] * 2
    requests_df = create_df(spark, [("007",)] * 2, "userid string")
    store = stores.RoomStore(spark, str(tmp_path))
    store.fill(
        chat_rooms=create_table_df(spark, rooms),
        room_updates=create_table_df(spark, updates, "room_updates"),
    )

    crash_during_rewrite(lambda: erase_users(store, requests_df))
    for _ in range(2):
        result_df = erase_users(store, requests_df)[
            "roomcode", "userid", "closingcomment", "erased"
        ]
        erased_rows = [(code, None, None, True) for code in ("r1", "r1", "r1", None)]
        assert_rows(
            result_df,
            [*erased_rows, ("r2", "7", "stays", False), (None, "7", None, False)],
        )
        expected_counts = [("chat_rooms", "acme", 2), ("room_updates", "beta", 2)]
        assert_rows(spark.read.parquet(f"{tmp_path}/erasures"), expected_counts)
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in get_parquet_mtimes(tmp_path)
        ]
    )
    assert (
        "stays" in file_contents
        and "private" not in file_contents
        and "007" not in file_contents
    )


def test_month_partitions_use_concurrent_writers_instead_of_sorting(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_limit = spark.conf.get(conf_key)
    partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        if columns:
            writer_limits.append(int(spark.conf.get(conf_key)))
        return partition_by(writer, *columns)

    months = [datetime(2023, 1 + i % 12, 1) for i in range(24)]
    rooms = [
        room(roomcode=f"r{i}", userid=f"u{i}", exported_at=ts)
        for i, ts in enumerate(months)
    ]
    store = stores.RoomStore(spark, str(tmp_path))
    with patch.object(DataFrameWriter, "partitionBy", partition_by_spy):
        store.fill(chat_rooms=create_table_df(spark, rooms).coalesce(1))
        result_df = erase_users(store, create_df(spark, [("u0",)], "userid string"))
    assert_rows(
        result_df.select("userid"), [(None,), *((f"u{i}",) for i in range(1, 24))]
    )
    assert len(writer_limits) == 2 and min(writer_limits) > 12
    assert spark.conf.get(conf_key) == original_limit
