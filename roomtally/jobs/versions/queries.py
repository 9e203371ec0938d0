"""Entry points for running the versioning jobs on the tables in a data directory.

The output path defaults to a new folder in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from roomtally.jobs.versions.backlog import compute_daily_backlog
from roomtally.jobs.versions.current import CurrentRoomsTable, get_latest_versions
from roomtally.jobs.versions.figures import METRIC_INPUT_COLUMNS, MonthlyMetricsTable
from roomtally.jobs.versions.restatements import compute_restatements
from roomtally.jobs.versions.status import compute_reopen_rates, build_status_history
from roomtally.plans.defaults import REPORT_MONTH
from roomtally.sources.scratch import materialize, new_output_path
from roomtally.sources.tables import load_table, cast_to_session_timestamps, write_table


def latest_room_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate overlapping exports and write the latest row for each room."""
    latest = get_latest_versions(load_table(spark, data_dir, "chat_rooms"))
    return cast_to_session_timestamps(
        write_table(latest, output or new_output_path(spark, "latest"))
    )


def merge_room_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the current rooms table, merge the updates, and return each room with its action."""
    rooms = CurrentRoomsTable(spark, output or new_output_path(spark, "current"))
    rooms.rebuild(load_table(spark, data_dir, "chat_rooms"))
    return cast_to_session_timestamps(
        rooms.merge(load_table(spark, data_dir, "room_updates"))
    )


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build monthly metrics, refresh those affected by updates, and flag the restated rows."""
    output = output or new_output_path(spark, "figures")
    rooms = CurrentRoomsTable(spark, f"{output}/rooms", METRIC_INPUT_COLUMNS)
    rooms.rebuild(load_table(spark, data_dir, "chat_rooms"))
    metrics = MonthlyMetricsTable(rooms, f"{output}/figures")
    metrics.rebuild()
    return metrics.refresh(load_table(spark, data_dir, "room_updates"))


def room_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each room's ``roomstatus`` and ``closedby`` history, with validity intervals."""
    history = build_status_history(*_load_rooms_and_updates(spark, data_dir))
    return cast_to_session_timestamps(
        write_table(history, output or new_output_path(spark, "history"))
    )


def room_reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reopen rate of resolved rooms by month and closer type."""
    return compute_reopen_rates(
        materialize(build_status_history(*_load_rooms_and_updates(spark, data_dir)))
    )


def open_room_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, inflow, outflow and age of each client's daily backlog of open rooms."""
    return compute_daily_backlog(*_load_rooms_and_updates(spark, data_dir))


def report_restatements(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return report values that change after deduplicating re-exports and applying late updates."""
    return compute_restatements(*_load_rooms_and_updates(spark, data_dir), month)


def _load_rooms_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "chat_rooms"), load_table(
        spark, data_dir, "room_updates"
    )
