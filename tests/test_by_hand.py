"""Tests that run queries on small inputs and compare them with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from roomtally.registry import all_queries
from roomtally.schema import ROOM_COLUMNS
from tests.samples import to_csv_text, format_export_time, room, write_data_folder
from tests.support import assert_rows

MONDAY = datetime(2024, 3, 4, 10)


def ended(time: datetime, **values) -> dict:
    return room(chatendtime=format_export_time(time), **values)


def make_rated_room(time: datetime, score: int, **values) -> dict:
    csat_timestamps = dict.fromkeys(
        ["csattriggeredat", "csatsubmittedat"], format_export_time(time)
    )
    return ended(time, csatscore=str(score), **csat_timestamps, **values)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rooms and any additional tables."""

    def run_query(name: str, rooms: list[dict], **tables):
        folder = write_data_folder(tmp_path, {"chat_rooms": rooms, **tables})
        return all_queries()[name](spark, folder)

    return run_query


def test_monthly_digest(run):
    tuesday = datetime(2024, 3, 5, 16)
    rooms = [
        make_rated_room(
            MONDAY, 5, chatchannel="WHATSAPP", main_menu="Orders", recipeflow="Hi->Pay"
        ),
        make_rated_room(
            tuesday, 2, chatchannel="SMS", closedby="Ann", recipeflow="Hi->Agent"
        ),
        ended(tuesday, closedby="Ann", recipeflow="Hi->Agent"),
        ended(tuesday, roomstatus="ACTIVE"),
        make_rated_room(datetime(2024, 2, 29), 1),
        ended(datetime(2023, 3, 4)),
        ended(datetime(2024, 2, 1), clientid="gone"),
    ]
    expected = [("acme", 3, 1, 1 / 3, 3.5, 1, 16, "SMS", "Orders", "Pay")]
    assert_rows(run("monthly_digest", rooms), expected)


def test_report_restatements(run):
    update = room(update_id=1, closedby="Ann", exported_at=datetime(2024, 4, 1))
    result_df = run("report_restatements", [room(), room()], room_updates=[update])
    changes = [
        ("incoming_chats", 2.0, 1.0),
        ("recurring_users", 1.0, None),
        ("closed_by_bot", 2.0, 0.0),
        ("closed_by_agent", 0.0, 1.0),
    ]
    expected = [("chat_metrics", 3, None, *change) for change in changes]
    assert_rows(result_df.filter("report = 'chat_metrics'"), expected)


def test_room_reopen_rates(run):
    later_export = {"exported_at": datetime(2024, 3, 5, 3)}
    updates = [
        room(
            update_id=1,
            roomcode="a",
            roomstatus="ACTIVE",
            closedby=None,
            **later_export
        ),
        room(update_id=2, roomcode="b", roomstatus="SPAM", **later_export),
    ]
    rooms = [room(roomcode="a"), room(roomcode="b"), room(roomcode="c", closedby="Ann")]
    march = date(2024, 3, 1)
    expected = [(march, "bot", 2, 1, 0.5, 3600.0), (march, "agent", 1, 0, 0.0, None)]
    assert_rows(run("room_reopen_rates", rooms, room_updates=updates), expected)


def test_export_gaps(run):
    rooms = [
        room(exported_at=datetime(2024, 3, day)) for day in [1] * 4 + [2] * 10 + [6]
    ]
    assert_rows(
        run("export_gaps", rooms),
        [("acme", date(2024, 3, 3), date(2024, 3, 5), 3, 1.5)],
    )


def test_export_layouts(run):
    uppercase_header = [name.upper().replace("_", "-") for name in ROOM_COLUMNS]
    contents = [to_csv_text([]), to_csv_text([], uppercase_header), "A,b\n", ""]
    days = [MONDAY + timedelta(day) for day in range(4)]
    files = [
        {"clientid": "acme", "modified_at": d, "content": c}
        for d, c in zip(days, contents)
    ]
    expected = [
        ("acme", ",".join(ROOM_COLUMNS), "accepted", 2, days[0], days[1]),
        ("acme", "a,b", "rejected", 1, days[2], days[2]),
    ]
    assert_rows(run("export_layouts", [], export_files=files), expected)


def test_spelling_variants(run):
    rooms = [room(main_menu="Café")] * 2 + [
        room(main_menu="cafe\u0301", closedby="System ")
    ]
    expected = [
        ("main_menu", "cafe\u0301", 1, "Café", 2),
        ("closedby", "System ", 1, "System", 2),
    ]
    assert_rows(run("spelling_variants", rooms), expected)


def test_recipe_name_history(run):
    names = [(0, "Old"), (2, "Old"), (3, "New"), (4, None)]
    rooms = [
        ended(MONDAY + timedelta(day), recipeid="01", recipename=name)
        for day, name in names
    ]
    expected = [
        ("01", "Old", 2, date(2024, 3, 4), date(2024, 3, 6), False),
        ("01", "New", 1, date(2024, 3, 7), date(2024, 3, 7), True),
    ]
    assert_rows(run("recipe_name_history", rooms), expected)


def test_peak_load_window(run):
    end_times = [
        datetime(2024, 2, 29, 23, 30) + timedelta(seconds=s)
        for s in (0, 2400, 3599, 3600)
    ]
    rooms = [ended(end_times[0], closedby="Ann"), *map(ended, end_times[1:])]
    expected = [
        ("acme", date(2024, 2, 1), end_times[0], 1, 1),
        ("acme", date(2024, 3, 1), end_times[2], 3, 1),
    ]
    assert_rows(run("peak_load_window", rooms), expected)


def test_volume_spikes(run):
    weekly_counts = [6, 0, 0, 0, 1, 2, 2, 9, 9, 50]
    rooms = [
        ended(MONDAY - timedelta(7 * weeks_ago))
        for weeks_ago, n in enumerate(weekly_counts)
        for _ in range(n)
    ]
    result_df = run("volume_spikes", rooms).filter("chats IN (6, 50)").drop("clientid")
    first_day_row = (date(2024, 1, 1), 50, 0.0, None, False)
    assert_rows(result_df, [first_day_row, (MONDAY.date(), 6, 1.5, 4.0, True)])


def test_rolling_active_users(run):
    visits = [(0, "a"), (0, "a"), (6, "b"), (7, "b"), (7, None), (29, ""), (30, "")]
    rooms = [ended(MONDAY + timedelta(day), userid=user) for day, user in visits]
    user_counts = {
        0: (1, 1, 1),
        6: (1, 2, 2),
        7: (1, 1, 2),
        29: (1, 1, 3),
        30: (1, 1, 2),
    }
    expected = [
        ("acme", MONDAY.date() + timedelta(day), *counts)
        for day, counts in user_counts.items()
    ]
    assert_rows(run("rolling_active_users", rooms), expected)


def test_csat_change_drivers(run):
    february_end_time = datetime(2024, 2, 9)
    february = [
        make_rated_room(february_end_time, 4, main_menu="A"),
        make_rated_room(february_end_time, 2),
    ]
    march = [
        *[make_rated_room(MONDAY, 5, main_menu="A")] * 3,
        make_rated_room(MONDAY, 1, main_menu="B"),
    ]
    # Mean CSAT rises from 3 in February to 4 in March.
    expected = [("A", 3, 1, 1.0, 0.75), ("B", 1, 0, 0.25, 0.0), (None, 0, 1, -1.0, 0.0)]
    assert_rows(
        run("csat_change_drivers", february + march).drop("clientid", "month"), expected
    )
