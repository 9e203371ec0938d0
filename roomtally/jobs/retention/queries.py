"""Entry points for running the retention jobs on the tables in a data directory.

The output path defaults to a new folder in shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtally.jobs.retention.expiry import expire_rooms
from roomtally.jobs.retention.store import RoomStore
from roomtally.plans.defaults import KEEP_FROM
from roomtally.sources.scratch import new_output_path
from roomtally.sources.tables import load_table


def expire_old_rooms(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = KEEP_FROM,
    output: str | None = None,
) -> DataFrame:
    """Store the rooms, save monthly metrics, and delete rooms last exported before ``cutoff``."""
    store = RoomStore(spark, output or new_output_path(spark, "store"))
    store.fill(chat_rooms=load_table(spark, data_dir, "chat_rooms"))
    return expire_rooms(store, cutoff)
