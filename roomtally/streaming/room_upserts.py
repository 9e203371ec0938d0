"""Maintain the latest state of each updated room from a stream of possibly out-of-order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.labels import has_roomcode
from roomtally.jobs.versions.current import get_latest_updates
from roomtally.sources.keyed_tables import KeyedTable
from roomtally.sources.scratch import staged
from roomtally.streaming.job import StreamJob

_STATE_COLUMN_TYPES = {
    "roomcode": "string",
    "update_id": "bigint",
    "clientid": "string",
    "userid": "string",
    "roomstatus": "string",
    "closedby": "string",
    "chatendtime": "string",
    "csatsubmittedat": "string",
    "csatscore": "string",
    "exported_at": "timestamp_ntz",
}
_ROOMS_SCHEMA = ", ".join(
    [
        *(f"{name} {dtype}" for name, dtype in _STATE_COLUMN_TYPES.items()),
        "update_count bigint",
    ]
)
_DELIVERY_KEYS = ["roomcode", "update_id"]


class RoomUpserts(StreamJob):
    """Maintains the ``rooms`` table with each room's latest update and distinct update count.

    ``deliveries`` tracks processed updates to deduplicate redeliveries. Each batch upserts only
    the rooms that have a new update.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_roomcode()).select(*_STATE_COLUMN_TYPES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_table = self.keyed(
            "deliveries", "roomcode string, update_id bigint", _DELIVERY_KEYS
        )
        with (
            staged(batch_df.distinct()) as incoming_df,
            deliveries_table.lookup(incoming_df.select(_DELIVERY_KEYS)) as seen_df,
            staged(incoming_df.join(seen_df, _DELIVERY_KEYS, "left_anti")) as new_df,
            self._rooms().lookup(new_df.select("roomcode")) as existing_df,
        ):
            prior_state_df = existing_df.withColumnRenamed("update_count", "updates")
            versions_df = prior_state_df.unionByName(
                new_df.withColumn("updates", F.lit(1))
            )
            latest_df = get_latest_updates(
                versions_df, F.sum("updates").alias("update_count")
            )
            self._rooms().upsert(latest_df, batch=batch_id)
            deliveries_table.upsert(new_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self._rooms().read()

    def _rooms(self) -> KeyedTable:
        return self.keyed("rooms", _ROOMS_SCHEMA, ["roomcode"])
