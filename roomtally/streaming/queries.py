"""Entry points that run the streaming jobs on the tables in a data folder.

Each job processes all available input files and returns its stored result. Rerunning it with
the same output folder processes only new files. Without an output folder, the job starts
with no prior state in shared scratch storage.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources.archive import restore_files
from roomtally.sources.landing import stream_folder
from roomtally.sources.scratch import new_output_path, create_scratch_folder
from roomtally.sources.tables import (
    load_table,
    stream_table,
    cast_to_session_timestamps,
)
from roomtally.streaming.chat_figures import ChatMetrics
from roomtally.streaming.csat_alerts import CsatAlerts
from roomtally.streaming.export_ingest import ExportIngest
from roomtally.streaming.hourly_channels import HourlyChannels
from roomtally.streaming.job import StreamJob
from roomtally.streaming.late_answers import LateAnswers, build_csat_events
from roomtally.streaming.room_upserts import RoomUpserts
from roomtally.streaming.user_episodes import UserEpisodes


def stream_export_ingest(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Restore the archived exports to a landing folder and ingest them in micro-batches."""
    archive_df = load_table(spark, data_dir, "export_files")
    landing_dir = create_scratch_folder(spark)
    restore_files(archive_df, landing_dir)
    files_per_batch = max(1, math.ceil(archive_df.count() / batches))
    job = ExportIngest(spark, new_output_path(spark, "stream"), landing_dir)
    return job.catch_up(stream_folder(spark, landing_dir, files_per_batch))


def stream_chat_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each client's monthly chat, unique-user and recurring-user metrics."""
    return _run_until_caught_up(
        ChatMetrics, stream_table(spark, data_dir, "chat_rooms"), output
    )


def stream_hourly_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update hourly counts by channel, deduplicating re-exports and counting late chats separately."""
    return _run_until_caught_up(
        HourlyChannels, stream_table(spark, data_dir, "chat_rooms"), output
    )


def stream_room_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each updated room, handling out-of-order and duplicate updates."""
    return _run_until_caught_up(
        RoomUpserts, stream_table(spark, data_dir, "room_updates"), output
    )


def stream_csat_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor each client's ratings over a one-week sliding window and alert when too many are low."""
    return _run_until_caught_up(
        CsatAlerts, stream_table(spark, data_dir, "chat_rooms"), output
    )


def stream_user_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's chats into support episodes based on an inactivity gap."""
    return _run_until_caught_up(
        UserEpisodes, stream_table(spark, data_dir, "chat_rooms"), output
    )


def stream_late_survey_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match questionnaires that were exported unanswered with the answers in later updates."""
    events_df = build_csat_events(
        stream_table(spark, data_dir, "chat_rooms"),
        stream_table(spark, data_dir, "room_updates"),
    )
    return _run_until_caught_up(LateAnswers, events_df, output)


def _run_until_caught_up(
    job_cls: type[StreamJob], stream_df: DataFrame, output: str | None
) -> DataFrame:
    spark = stream_df.sparkSession
    result_df = job_cls(spark, output or new_output_path(spark, "stream")).catch_up(
        stream_df
    )
    return cast_to_session_timestamps(result_df)
