"""Tests for the ten reports: business rules on hand-written rooms, and physical plans."""

import re

import pytest

from roomtally.concurrency import run_concurrently
from roomtally.jobs.ingest import load
from roomtally.jobs.ingest.queries import normalize_rooms
from roomtally.plans.reports import metrics, queries
from roomtally.plans.reports.catalog import REPORTS, report_cells
from roomtally.rooms import MissingColumnsError, typed_rooms
from roomtally.sources.tables import load_rooms, load_table
from tests.samples import create_table_df, room, typed, write_data_folder
from tests.support import assert_rows, configured, get_physical_plan, fetch_sql_rows


def ended(month: int, year: int = 2024, **overrides) -> dict:
    return room(chatendtime=f"05-{month:02}-{year} 10:00:00", **overrides)


def make_answered_room(score: str | None, **overrides) -> dict:
    csat_times = {
        "csattriggeredat": "04-03-2024 10:00:00",
        "csatsubmittedat": "04-03-2024 10:01:00",
    }
    return room(**{**csat_times, "csatscore": score, **overrides})


def test_recurring_user_count_is_null_zero_or_positive(spark):
    rooms = [
        ended(1),
        *[ended(2, userid=None, closedby="Dina")] * 2,
        ended(3, 2023),
        ended(3, 2024, closedby=None),
        ended(3, userid="u2", roomcode=None),
        ended(3, userid="u3", roomstatus="resolved"),
        *[room(chatendtime="N/A")] * 2,
    ]
    expected = [
        (1, 1, 1, None, 1, 0),
        (2, 2, 0, 0, 0, 2),
        (3, 2, 2, 1, 1, 0),
        (None, 2, 1, None, 2, 0),
    ]
    assert_rows(metrics.chat_metrics().of(typed(spark, rooms)), expected)


def test_null_channels_and_devices_are_excluded_from_buckets(spark):
    rooms = [
        room(),
        room(chatchannel="LIVECHAT", useros="Android 14"),
        room(chatchannel="livechat", useros="iPadOS"),
        ended(4, chatchannel="WHATSAPP"),
    ]
    result_df = metrics.channel_metrics(3).of(typed(spark, rooms))
    assert_rows(result_df, [(10, 3, 1, 0, 1, 1, 0, 0, 0, 1)])


def test_week_starts_on_monday(spark):
    rooms = [room(), room(chatendtime="10-03-2024 23:59:59", roomcode=None)]
    assert_rows(metrics.weekday_metrics(3).of(typed(spark, rooms)), [(0, 1), (6, 0)])


def test_csat_scores_require_submission_and_round_half_up(spark):
    rooms = [
        make_answered_room("1", roomstatus="ACTIVE"),
        make_answered_room("1.01", closedby="Dina"),
        make_answered_room("NaN", userid="u2", closedby=None),
        make_answered_room("5", csatsubmittedat=None),
        make_answered_room("5", csattriggeredat=None),
    ]
    assert_rows(
        metrics.csat_metrics().of(typed(spark, rooms)), [(3, 4, 3, 2, 1, 1, 1.01, 3, 1)]
    )


def test_response_time_averages_ignore_nulls_per_column(spark):
    rooms = [
        room(
            closedby="Ann",
            firstagentfirstresponsetime="0:0:1",
            totalagentresponsetime="25:0:0",
        ),
        room(
            closedby="Bo",
            firstagentfirstresponsetime="0:0:2",
            totalagentresponsetime="soon",
        ),
        room(closedby="Dina", firstagentfirstresponsetime="9:0:0"),
    ]
    assert_rows(
        metrics.agent_metrics().of(typed(spark, rooms)), [(3, 1.5, 90_000.0, None)]
    )


def test_first_menu_column_alias_takes_precedence(spark):
    raw_df = create_table_df(spark, [room(main_menu="second")]).selectExpr(
        "'first' AS `MAIN-Menu`", "*"
    )
    assert_rows(metrics.menu_metrics().of(typed_rooms(raw_df)), [(3, "first", 1)])


def test_menu_report_is_skipped_without_menu_column(spark, tmp_path):
    create_table_df(spark, [room()]).drop("main_menu").write.parquet(
        f"{tmp_path}/chat_rooms.parquet"
    )
    assert queries.menu_metrics(
        spark, str(tmp_path), export_path=f"{tmp_path}/out"
    ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="userid, csatscore"):
        typed_rooms(create_table_df(spark, []).drop("csatscore", "userid"))


def test_all_reports_run_on_saved_typed_table(spark, awkward_dir, tmp_path):
    typed_df = load.write_typed_rooms(
        load_table(spark, awkward_dir, "chat_rooms"), str(tmp_path)
    )
    report_dfs = {name: report.build(typed_df, 3) for name, report in REPORTS.items()}
    assert_rows(
        report_cells(report_dfs), fetch_sql_rows("FROM {{report_cells}}", awkward_dir)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_uses_single_pruned_scan_with_pushdown_and_no_joins(
    spark, data_dir, name
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(REPORTS[name].build(load_rooms(spark, data_dir), 3))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) <= 6
    assert "PushedFilters: []" not in plan
    assert plan.count("Exchange") <= (
        2 if name in ("chat_metrics", "csat_metrics") else 1
    )
    assert not re.search("Join|Python|SortAggregate", plan)


def test_each_report_query_writes_and_overwrites_its_output(spark, tmp_path):
    def write_all_reports(input_dir: str) -> list[int]:
        def write_report(name: str) -> int:
            getattr(queries, name)(spark, input_dir, export_path=f"{tmp_path}/out")
            return spark.read.parquet(f"{tmp_path}/out/default/3/output/{name}").count()

        return run_concurrently(spark, write_report, REPORTS)

    rooms = [
        make_answered_room("4", closedby=closed_by, main_menu="Orders")
        for closed_by in ("System", "Ann")
    ]
    assert (
        write_all_reports(write_data_folder(tmp_path / "two", {"chat_rooms": rooms}))
        == [1] * 10
    )
    assert write_all_reports(write_data_folder(tmp_path / "none", {})) == [0] * 10


def test_single_month_report_prunes_typed_table_partitions(
    spark, awkward_dir, tmp_path
):
    typed_dir = f"{tmp_path}/typed"
    rooms = [ended(2), ended(3, 2023), ended(3), room(chatendtime="")]
    for input_dir in (awkward_dir, write_data_folder(tmp_path, {"chat_rooms": rooms})):
        typed_df = normalize_rooms(
            spark, input_dir, output=f"{typed_dir}/chat_rooms.parquet"
        )
    assert typed_df.count() == len(rooms)
    monthly_df = queries.chat_metrics(spark, typed_dir).select(
        "month", "incoming_chats"
    )
    assert_rows(monthly_df, [(2, 1), (3, 2), (None, 1)])
    assert_rows(queries.hourly_metrics(spark, typed_dir), [(10, 2)])
    plan = get_physical_plan(
        REPORTS["hourly_metrics"].build(load_rooms(spark, typed_dir), 3)
    )
    assert re.search(r"PartitionFilters: \[[^]]*month\(end_month", plan)
