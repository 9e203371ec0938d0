"""Tests for report publishing: output directories, reruns, failures, bulk runs and the CLI."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roomtally import cli
from roomtally.jobs.reporting import monthly, queries
from roomtally.jobs.reporting.progress import summarize_run
from roomtally.operators import tallies
from roomtally.plans.reports.catalog import REPORTS, report_cells, report_tallies
from roomtally.schema import MANDATORY_COLUMNS
from roomtally.sources.tables import load_rooms
from tests import samples
from tests.samples import to_csv_text, room
from tests.support import (
    assert_rows,
    get_parquet_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)


def stored(run_dir: Path, report_name: str) -> list[dict]:
    return pq.read_table(run_dir / "output" / report_name).to_pylist()


def list_completed_reports(run_dir: Path) -> set[str]:
    return {marker.parent.name for marker in run_dir.glob("output/*/_SUCCESS")}


def run_command(spark, command: str) -> None:
    args = cli.parse_args(command.split())
    args.action(spark, args)


@pytest.fixture
def exports(tmp_path) -> Path:
    contents = {
        "full/rooms.csv": to_csv_text(
            [room(main_menu="Orders", closingcomment="long " * 20)] * 2
        ),
        "full/notes.csv": "just,words\n1,2\n",
        "no_menu/rooms.csv": to_csv_text([room()], MANDATORY_COLUMNS),
    }
    files = [
        {"file_path": path, "content": content} for path, content in contents.items()
    ]
    samples.write_export_files(tmp_path / "in", files)
    return tmp_path / "in"


def test_run_writes_reports_and_rerun_overwrites_them(spark, exports, tmp_path, caplog):
    caplog.set_level("INFO", "roomtally")
    command = (
        f"report --clientid group/shop --export-path {tmp_path}/out/ --last-month 3"
    )
    run_dir = tmp_path / "out/group/shop/3"

    run_command(spark, f"{command} --base-path {exports}/full")
    assert list_completed_reports(run_dir) == set(REPORTS)
    assert all(name.endswith(".snappy.parquet") for name in get_parquet_mtimes(run_dir))
    assert stored(run_dir, "hourly_metrics") == [{"hour": 10, "total_chats": 2}]
    assert "2 input rows" in caplog.text
    assert "notes.csv: missing columns" in caplog.text

    run_command(spark, f"{command} --base-path {exports}/no_menu")
    assert stored(run_dir, "hourly_metrics") == [{"hour": 10, "total_chats": 1}]
    assert stored(run_dir, "menu_metrics") == []

    with pytest.raises(monthly.NoInputError):
        run_command(spark, f"{command} --base-path {exports}/full/notes.csv")
    assert stored(run_dir, "hourly_metrics") == [{"hour": 10, "total_chats": 1}]


def test_reports_can_be_published_to_input_directory(spark, exports):
    for _ in range(2):
        monthly.run_from_exports(spark, "acme", str(exports), str(exports), 3)
    assert stored(exports / "acme/3", "hourly_metrics") == [
        {"hour": 10, "total_chats": 3}
    ]
    rejected = pq.read_table(exports / "acme/3/rejected_files")["file_path"].to_pylist()
    assert rejected == [f"file:{exports}/full/notes.csv"]


def test_prints_untruncated_reports_without_export_path(
    spark, exports, tmp_path, capsys
):
    run_command(
        spark, f"report --clientid acme --last-month 3 --base-path {exports}/full"
    )
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in REPORTS) and "long " * 20 in stdout
    assert not get_parquet_mtimes(tmp_path)


def test_run_logs_and_reraises_errors(spark, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        monthly.run_from_exports(spark, "acme", f"{tmp_path}/absent", str(tmp_path), 3)
    assert "the report run of client 'acme' failed" in caplog.text


def test_report_month_defaults_to_previous_month_and_validates_range():
    assert monthly.report_month(None, today=date(2024, 1, 15)) == 12
    for month in (0, 13):
        with pytest.raises(ValueError, match="1 to 12"):
            monthly.report_month(month)
        with pytest.raises(SystemExit):
            cli.parse_args(
                f"report --clientid acme --base-path in --last-month {month}".split()
            )


def test_queries_can_be_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert (
        "monthly_digest(month): Each client's month at a glance"
        in capsys.readouterr().out
    )
    run_command(
        spark,
        f"query monthly_digest {awkward_dir} month=2024-01-01 --save {tmp_path}/it",
    )
    expected_sql = "SELECT clientid, count(*) FROM {{chats}} WHERE month = '2024-01-01' GROUP BY ALL"
    saved_df = spark.read.parquet(f"{tmp_path}/it")
    assert_rows(
        saved_df.select("clientid", "chats"), fetch_sql_rows(expected_sql, awkward_dir)
    )
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "monthly_digest", awkward_dir, "year=2024"])


def test_resumed_run_writes_only_incomplete_reports(spark, awkward_dir, tmp_path):
    rooms_df = load_rooms(spark, awkward_dir)
    run_dir = tmp_path / "acme/3"
    report_dfs = monthly.build_reports(rooms_df, report_tallies([3]))
    report_dfs["csat_metrics"] = report_dfs["csat_metrics"].filter(
        F.raise_error("power cut").isNull()
    )
    with pytest.raises(Exception, match="power cut"):
        monthly.publish(spark, report_dfs, str(run_dir))
    original_mtimes = get_parquet_mtimes(run_dir)
    # Simulate a truncated file left behind by a killed writer.
    (run_dir / "output/csat_metrics").mkdir(exist_ok=True)
    (run_dir / "output/csat_metrics/part-0.parquet").write_text("PAR1")

    resumed_dfs = monthly.run_from_rooms(
        rooms_df, "acme", str(tmp_path), 3, resume=True
    )
    assert_rows(
        report_cells(resumed_dfs), fetch_sql_rows("FROM {{report_cells}}", awkward_dir)
    )
    assert original_mtimes.items() < get_parquet_mtimes(run_dir).items()
    attempts_df = summarize_run(spark, str(run_dir)).select("report", "attempt")
    assert_rows(
        attempts_df, [(name, 2 if name == "csat_metrics" else 1) for name in REPORTS]
    )


def test_period_run_does_not_affect_other_years(spark, tmp_path):
    rooms_df = samples.typed(spark, [room(), room(chatendtime="06-03-2023 08:00:00")])
    for year in (2023, 2024):
        monthly.run_for_period(rooms_df, "acme", str(tmp_path), date(year, 3, 1))
    assert stored(tmp_path / "acme/2023-03", "hourly_metrics") == [
        {"hour": 8, "total_chats": 1}
    ]
    assert stored(tmp_path / "acme/2024-03", "hourly_metrics") == [
        {"hour": 10, "total_chats": 1}
    ]


def test_fanout_scopes_reports_to_each_client(spark, awkward_dir, tmp_path):
    stale_file, other_month_file = (
        tmp_path / f"acme/{m}/output/chat_metrics/old.parquet" for m in (3, 4)
    )
    for file in (stale_file, other_month_file):
        samples.write_rows(file, [room()])

    result_df = queries.client_report_fanout(
        spark, awkward_dir, export_path=str(tmp_path)
    )
    expected = []
    for (client,) in fetch_sql_rows(
        "SELECT DISTINCT clientid FROM chat_rooms", awkward_dir
    ):
        client_cte = (
            f"WITH chat_rooms AS (FROM main.chat_rooms WHERE clientid = '{client}')"
        )
        cells = fetch_sql_rows(client_cte + " FROM {{report_cells}}", awkward_dir)
        expected += [(client, *cell) for cell in cells]
    assert_rows(result_df, expected)
    assert other_month_file.exists() and not stale_file.exists()
    for client in ("group.east/shop", "quiet"):
        assert list_completed_reports(tmp_path / client / "3") == set(REPORTS)
        table = pq.read_table(tmp_path / client / "3/output/recipe_metrics")
        assert table.column_names == ["month", "RecipeName", "total_chats"]


def test_backfill_matches_individual_monthly_runs(spark, awkward_dir, tmp_path):
    result_df = queries.report_month_backfill(
        spark, awkward_dir, export_path=str(tmp_path)
    )
    single_month_reports = tuple(
        name for name, report in REPORTS.items() if report.one_month
    )
    expected = []
    for month in monthly.MONTHS:
        # The reference SQL covers March, so shift end times there, preserving weekday and time.
        shifted_sql = f"""
            WITH dated AS MATERIALIZED (FROM {{{{typed_rooms}}}} WHERE month(ended_at) = {month}),
            chat_rooms AS (
                SELECT COLUMNS({list(samples.SCHEMAS["chat_rooms"].names)}) FROM (
                    SELECT * REPLACE (strftime(
                        DATE '2024-03-03' + isodow(ended_at)::INTEGER + ended_at::TIME,
                        '%d-%m-%Y %H:%M:%S'
                    ) AS chatendtime) FROM dated
                )
            )
            SELECT {month}, * FROM {{{{report_cells}}}} WHERE report IN {single_month_reports}"""
        expected += fetch_sql_rows(shifted_sql, awkward_dir)
        run_dir = tmp_path / f"default/{month}"
        assert list_completed_reports(run_dir) == set(REPORTS)
        assert len(stored(run_dir, "chat_metrics")) == 13
    assert_rows(result_df, expected)


def test_requested_runs_prevent_path_traversal_and_isolate_failures(
    spark, awkward_dir, tmp_path
):
    root = tmp_path / "root"
    (root / "out").mkdir(parents=True)
    (root / "out/acme").write_text("a file where a folder should go")

    result_df = queries.requested_report_runs(spark, awkward_dir, str(root))
    statuses = dict(collect_sorted_rows(result_df.select("request_id", "status")))
    assert [statuses[request_id] for request_id in (2, 4, 5)] == [
        "failed",
        "written",
        "written",
    ]
    assert list_completed_reports(root / "out/plain/shop/12") == set(REPORTS) - {
        "menu_metrics"
    }
    assert not (root / "all").exists()
    expected_sql = "WITH chat_rooms AS {{read_export_files}} FROM {{chat_metrics}}"
    saved_df = spark.read.parquet(f"{root}/out/%2E%2E/all/1/output/chat_metrics")
    assert_rows(saved_df, fetch_sql_rows(expected_sql, awkward_dir))


def test_period_run_pushes_month_filter_down_to_scan(spark, awkward_dir, tmp_path):
    with patch.object(
        tallies, "materialize", wraps=tallies.materialize
    ) as materialize_spy:
        queries.period_report_run(spark, awkward_dir, export_path=str(tmp_path))
    plan_below_expand = get_physical_plan(materialize_spy.call_args.args[0]).partition(
        "Expand"
    )[2]
    assert re.search(
        r"Filter .*substring\(chatendtime.*\n.*FileScan", plan_below_expand
    )
