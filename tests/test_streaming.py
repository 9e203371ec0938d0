"""Streaming jobs match their SQL definitions regardless of batching, arrival order and crashes."""

import gzip
import random
from codecs import BOM_UTF8
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roomtally import cli
from roomtally.definitions import load_definition
from roomtally.rooms import typed_rooms
from roomtally.sources.keyed_tables import KeyedTable
from roomtally.sources.landing import stream_folder
from roomtally.streaming import queries
from roomtally.streaming.chat_figures import ChatMetrics
from roomtally.streaming.csat_alerts import CsatAlerts
from roomtally.streaming.export_ingest import ExportIngest
from roomtally.streaming.hourly_channels import HourlyChannels
from roomtally.streaming.late_answers import LateAnswers
from roomtally.streaming.room_upserts import RoomUpserts
from roomtally.streaming.user_episodes import UserEpisodes
from tests import samples
from tests.samples import room
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    fetch_sql_rows,
)

JOBS = {
    "stream_chat_metrics": ChatMetrics,
    "stream_hourly_channels": HourlyChannels,
    "stream_room_upserts": RoomUpserts,
    "stream_csat_alerts": CsatAlerts,
    "stream_user_episodes": UserEpisodes,
    "stream_late_survey_answers": LateAnswers,
}

# Job name -> (side output table, SQL aggregate over the job's result giving its row count).
SIDE_TABLES = {
    "stream_hourly_channels": ("late_chats", "sum(late_chats)"),
    "stream_csat_alerts": ("alerts", "count_if(alert)"),
}


def crash_after_writing(job_cls, run_job) -> None:
    """Fail a job after a micro-batch writes its tables but before the checkpoint is committed."""
    original_apply = job_cls.apply

    def apply_then_fail(self, batch, batch_id):
        original_apply(self, batch, batch_id)
        raise RuntimeError("power cut")

    with patch.object(job_cls, "apply", apply_then_fail), pytest.raises(
        StreamingQueryException
    ):
        run_job()


def crash_between_tables(job_cls, run_job) -> None:
    """Fail a job after a micro-batch upserts into its first keyed table."""

    class FailingKeyedTable(KeyedTable):
        def upsert(self, *args, **kwargs):
            super().upsert(*args, **kwargs)
            raise RuntimeError("power cut")

    def make_failing_table(self, table, columns, keys):
        return FailingKeyedTable(self.spark, self.path(table), columns, keys)

    with patch.object(job_cls, "keyed", make_failing_table), pytest.raises(
        StreamingQueryException
    ):
        run_job()


def check_restart(spark, awkward_dir: str, tmp_path: Path, name: str) -> None:
    """Crash on the second half of shuffled input, then verify recovery and incremental writes."""
    tables = samples.make_edge_case_tables()

    def write_input(half: int) -> None:
        for table in ("chat_rooms", "room_updates"):
            rows = random.Random(1).sample(tables[table], len(tables[table]))[half::2]
            samples.write_rows(
                tmp_path / f"data/{table}.parquet/{half}.parquet", rows, table
            )

    def run_job():
        return getattr(queries, name)(spark, f"{tmp_path}/data", f"{tmp_path}/job")

    write_input(0)
    run_job()
    write_input(1)
    if name != "stream_csat_alerts":
        crash_between_tables(JOBS[name], run_job)
    crash_after_writing(JOBS[name], run_job)
    assert_matches_sql(run_job(), load_definition(name), awkward_dir)
    if name in SIDE_TABLES:
        table, count_sql = SIDE_TABLES[name]
        expected = fetch_sql_rows(
            f"SELECT {count_sql} FROM ({load_definition(name)})", awkward_dir
        )
        assert [(spark.read.parquet(f"{tmp_path}/job/{table}").count(),)] == expected
    if name != "stream_csat_alerts":
        mtimes = get_parquet_mtimes(tmp_path / "job")
        new_row = room(roomcode="last", update_id=-1)
        new_row["csattriggeredat"] = new_row["chatendtime"]
        for table in ("chat_rooms", "room_updates"):
            samples.write_rows(
                tmp_path / f"data/{table}.parquet/last.parquet", [new_row], table
            )
        run_job()
        new_files = get_parquet_mtimes(tmp_path / "job").keys() - mtimes.keys()
        assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 3


@pytest.fixture(scope="module")
def restarts(spark, awkward_dir, tmp_path_factory):
    """Return a future for each job's restart check. The jobs are small, so they run in parallel."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        submit_check = partial(pool.submit, check_restart, spark, awkward_dir)
        return {
            name: submit_check(tmp_path_factory.mktemp(name), name) for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_restart_causes_no_data_loss_or_duplicates(restarts, name):
    restarts[name].result()


def test_late_chat_merges_episodes_across_month_boundary(spark, tmp_path):
    def process_chats(*end_times: str):
        rooms = [room(chatendtime=end_time) for end_time in end_times]
        samples.write_rows(
            tmp_path / f"data/chat_rooms.parquet/{len(end_times)}.parquet", rooms
        )
        episodes_df = queries.stream_user_episodes(
            spark, f"{tmp_path}/data", f"{tmp_path}/job"
        )
        return episodes_df.select("first_chat_at", "last_chat_at", "chats")

    first_chat_at = datetime(2024, 2, 29, 23, 25)
    last_chat_at = datetime(2024, 3, 1, 0, 25)
    initial_df = process_chats("29-02-2024 23:25:00", "01-03-2024 00:25:00")
    assert_rows(
        initial_df, [(first_chat_at, first_chat_at, 1), (last_chat_at, last_chat_at, 1)]
    )
    assert_rows(
        process_chats("29-02-2024 23:55:00"), [(first_chat_at, last_chat_at, 3)]
    )


def test_ingest_loads_each_file_exactly_once(spark, awkward_dir, tmp_path):
    files = samples.make_edge_case_tables()["export_files"]
    landing_dir = f"{tmp_path}/landing"

    def run_job():
        job = ExportIngest(spark, f"{tmp_path}/job", landing_dir)
        return job.catch_up(stream_folder(spark, landing_dir, files_per_batch=5))

    samples.write_export_files(tmp_path, files[::2])
    run_job()
    samples.write_export_files(tmp_path, files[1::2])
    crash_after_writing(ExportIngest, run_job)
    assert_matches_sql(run_job(), load_definition("stream_export_ingest"), awkward_dir)


def test_ingest_command_output_is_readable_as_typed_rooms(spark, tmp_path):
    file = {
        "file_path": "landing/acme/rooms.csv",
        "content": samples.to_csv_text([room()]),
    }
    samples.write_export_files(tmp_path, [file])
    args = cli.parse_args(["ingest", f"{tmp_path}/landing", f"{tmp_path}/job"])
    args.action(spark, args)
    rooms_df = typed_rooms(ExportIngest(spark, args.folder, args.landing).rooms())
    actual_df = rooms_df.selectExpr("clientid", "ended_at", "exported_at > ended_at")
    assert_rows(actual_df, [("acme", datetime(2024, 3, 4, 10), True)])


def test_running_ingest_rejects_empty_files_and_ignores_date_subdirectories(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    content = samples.to_csv_text([room()])
    samples.write_export_files(
        landing, [{"file_path": "acme/2024/03/x.csv", "content": content}]
    )
    job = ExportIngest(spark, f"{tmp_path}/job", str(landing))
    query = job.start(stream_folder(spark, str(landing)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        empty_files = {
            "zero bytes.csv": b"",
            "mark.csv": BOM_UTF8,
            "none.gz": gzip.compress(b""),
        }
        for rejected_count, (name, payload) in enumerate(empty_files.items(), 1):
            (tmp_path / name).write_bytes(payload)
            (tmp_path / name).rename(landing / "acme" / name)
            query.processAllAvailable()
            assert_rows(job.result(), [("acme", 1, rejected_count, 1, 1, 1)])
    finally:
        query.stop()
