"""Tests for incremental updates to the current rooms and monthly metrics tables."""

import random
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomtally.jobs.versions.backlog import compute_daily_backlog
from roomtally.jobs.versions.current import CurrentRoomsTable
from roomtally.jobs.versions.figures import MonthlyMetricsTable
from roomtally.sources import files
from roomtally.sources.keyed_tables import MAX_PARTS, KeyedTable
from tests.samples import create_table_df, room, create_df
from tests.support import assert_rows, get_parquet_mtimes, collect_sorted_rows

LATER = datetime(2024, 4, 1)
STORED_ROOMS = [
    room(roomcode="january", chatendtime="10-01-2024 10:00:00"),
    room(roomcode="moves", chatendtime="10-02-2024 10:00:00"),
    room(roomcode="stays"),
    room(roomcode="other", clientid="beta"),
]
UPDATES = [
    room(roomcode="moves", update_id=1, exported_at=LATER, userid="u2"),
    room(
        roomcode="stays", update_id=2, exported_at=datetime(2024, 1, 1), closedby="Ann"
    ),
    *[room(roomcode="new", update_id=3, exported_at=LATER, chatendtime=None)] * 2,
]
EXPECTED_MERGED = [
    ("january", "01"),
    ("moves", "03"),
    ("new", None),
    ("stays", "03"),
    ("other", "03"),
]


def select_room_months(rooms: CurrentRoomsTable):
    return rooms.read().selectExpr("roomcode", "substr(chatendtime, 4, 2)")


def added(directory, mtimes_before: dict[str, int], column: str) -> list:
    """Return a column's sorted values from new Parquet files, asserting old files are unchanged."""
    mtimes_after = get_parquet_mtimes(directory)
    assert mtimes_before and mtimes_before.items() <= mtimes_after.items()
    return sorted(
        pq.read_table(list(mtimes_after.keys() - mtimes_before.keys()))[
            column
        ].to_pylist()
    )


@pytest.fixture
def rooms(spark, tmp_path) -> CurrentRoomsTable:
    table = CurrentRoomsTable(spark, f"{tmp_path}/rooms")
    table.rebuild(create_table_df(spark, STORED_ROOMS))
    return table


@pytest.fixture
def updates(spark):
    return create_table_df(spark, UPDATES, "room_updates")


def test_merge_writes_only_changed_rooms_and_is_idempotent(rooms, updates, tmp_path):
    mtimes_before = get_parquet_mtimes(tmp_path)
    expected_actions = dict.fromkeys(["january", "other"], "untouched")
    expected_actions |= {"moves": "updated", "new": "inserted", "stays": "stale"}
    assert_rows(
        rooms.merge(updates).select("roomcode", "action"), expected_actions.items()
    )
    assert added(tmp_path, mtimes_before, "roomcode") == ["moves", "new"]
    assert_rows(select_room_months(rooms), EXPECTED_MERGED)

    merged_rows = collect_sorted_rows(rooms.read())
    rooms.merge(updates)
    assert_rows(rooms.read(), merged_rows)


def test_merge_failure_during_commit_causes_no_data_loss(rooms, updates):
    rows_before = collect_sorted_rows(rooms.read())
    original_write_note = files.write_note

    def simulate_torn_write(spark, path: str, text: str) -> None:
        original_write_note(spark, path, text[: len(text) // 2])
        raise OSError("power cut")

    with patch.object(files, "write_note", simulate_torn_write), pytest.raises(OSError):
        rooms.merge(updates)
    assert_rows(rooms.read(), rows_before)
    rooms.merge(updates)
    assert_rows(select_room_months(rooms), EXPECTED_MERGED)


def test_refresh_restates_affected_client_months_once(rooms, updates, tmp_path):
    metrics_table = MonthlyMetricsTable(rooms, f"{tmp_path}/figures")
    metrics_table.rebuild()
    mtimes_before = get_parquet_mtimes(tmp_path / "figures")
    columns = [
        "clientid",
        "month(month)",
        "chats_before",
        "chats_after",
        "users_after",
        "restated",
    ]
    unchanged = [("acme", 1, 1, 1, 1, False), ("beta", 3, 1, 1, 1, False)]

    first_df = metrics_table.refresh(updates).selectExpr(columns)
    assert_rows(
        first_df, [*unchanged, ("acme", 2, 1, 0, 0, True), ("acme", 3, 1, 2, 2, True)]
    )
    assert added(tmp_path / "figures", mtimes_before, "clientid") == ["acme", "acme"]
    second_df = metrics_table.refresh(updates).selectExpr(columns)
    assert_rows(second_df, [*unchanged, ("acme", 3, 2, 2, 2, False)])


def test_keyed_table_matches_dict_model_and_compacts_only_small_parts(spark, tmp_path):
    schema = "key int, value int"
    rng = random.Random(1)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = dict.fromkeys(range(500), 0)
    table.replace(create_df(spark, list(expected.items()), schema))
    initial_part_mtimes = get_parquet_mtimes(tmp_path)
    for batch_id in range(2 * MAX_PARTS):
        upsert_key, delete_key = rng.choices([None, *range(6)], k=2)
        upserts_df, deletes_df = (
            create_df(spark, [(key, batch_id)], schema)
            for key in (upsert_key, delete_key)
        )
        table.upsert(upserts_df, deletes_df, batch_id)
        table.upsert(deletes_df, batch=batch_id)
        expected.pop(delete_key, None)
        expected[upsert_key] = batch_id
    assert_rows(table.read(), expected.items())
    with table.lookup(
        create_df(spark, [(None,), (3,), (77,)], "key int")
    ) as matched_df:
        assert_rows(
            matched_df, [row for row in expected.items() if row[0] in (None, 3, 77)]
        )
    assert initial_part_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert len(table.manifest().parts) <= MAX_PARTS
    # Allow three extra parts on disk: the one that triggered compaction, its output and the next.
    assert len(list(tmp_path.glob("part-*"))) <= MAX_PARTS + 3


def test_backlog_tracks_room_status_and_client_changes(spark):
    def make_version(day: int, status: str, **overrides) -> dict:
        return room(
            exported_at=datetime(2024, 3, day),
            roomstatus=status,
            update_id=day,
            **overrides,
        )

    raw_df = create_table_df(
        spark, [make_version(1, "QUEUED"), make_version(12, "RESOLVED", roomcode="r2")]
    )
    update_rows = [
        make_version(2, "ACTIVE"),
        make_version(9, "ACTIVE", clientid="beta"),
        make_version(10, "RESOLVED"),
    ]
    backlog_df = compute_daily_backlog(
        raw_df, create_table_df(spark, update_rows, "room_updates")
    )
    counts_by_day = {
        1: (1, 1, 0, 1, 0),
        **dict.fromkeys(range(2, 8), (1, 0, 0, 0, 0)),
        8: (1, 0, 1, 0, 0),
    }
    transfer_rows = [
        ("acme", 9, 0, 0, 0, 0, 1),
        ("beta", 9, 1, 0, 0, 1, 0),
        ("beta", 10, 0, 0, 0, 0, 1),
    ]
    expected = [
        *(("acme", day, *counts) for day, counts in counts_by_day.items()),
        *transfer_rows,
    ]
    assert_rows(backlog_df.withColumn("day", F.dayofmonth("day")), expected)
