"""Maintain a table with one current row per room and merge updates into it.

A merge looks up the updated rooms and upserts only those that change. Each merge is applied
atomically.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.measures import row_count
from roomtally.operators.ranking import max_row_per_key
from roomtally.schema import STORED_COLUMNS, STORED_DDL
from roomtally.sources.keyed_tables import KeyedTable
from roomtally.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
STALE = "stale"
UNTOUCHED = "untouched"


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return each room's latest exported row, with the room's row count as ``export_count``.

    Ties on export time go to the greatest row, so the result does not depend on input order.
    """
    rows = raw.filter(F.col("roomcode").isNotNull()).select(*STORED_COLUMNS)
    return max_row_per_key(
        rows, ["roomcode"], ["exported_at"], row_count().alias("export_count")
    )


def get_latest_updates(updates: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each room's latest update by export time, breaking ties by highest update ID."""
    rows = updates.filter(F.col("roomcode").isNotNull())
    return max_row_per_key(
        rows, ["roomcode"], ["exported_at", "update_id"], *aggregates
    )


def get_current_versions(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each room's latest row across both inputs, like a merge without a stored table."""
    rows = raw.select(*STORED_COLUMNS).unionByName(updates, allowMissingColumns=True)
    return get_latest_updates(rows).select(*STORED_COLUMNS)


@dataclass(frozen=True)
class MergePlan:
    """A merge that has been computed but not yet applied.

    ``outcomes`` holds each room's latest update, its ``action``, and a ``stored`` struct with
    the room's client, chat end time and export time before the merge.
    """

    outcomes: DataFrame

    @property
    def changes(self) -> DataFrame:
        return self.outcomes.filter(F.col("action") != STALE)

    def touched(self) -> DataFrame:
        """Return the old and new ``clientid`` and ``chatendtime`` of the changed rooms."""
        old_values = self.changes.select("stored.clientid", "stored.chatendtime")
        return self.changes.select(old_values.columns).union(old_values)


@dataclass(frozen=True)
class CurrentRoomsTable:
    """The table of current rooms at ``path``.

    ``columns`` may be a subset, but must include room code, client, chat end time and export time.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str] = STORED_COLUMNS

    @property
    def table(self) -> KeyedTable:
        ddl_by_column = dict(zip(STORED_COLUMNS, STORED_DDL.split(", ")))
        schema = ", ".join(ddl_by_column[name] for name in self.columns)
        return KeyedTable(self.spark, self.path, schema, ["roomcode"])

    def rebuild(self, raw: DataFrame) -> None:
        """Replace the table with the latest version of each raw room."""
        self.table.replace(get_latest_versions(raw))

    def read(self) -> DataFrame:
        return self.table.read()

    def prepare(self, updates: DataFrame) -> MergePlan:
        """Build a merge plan, marking updates older than the stored row as stale."""
        stored_struct = F.struct("clientid", "chatendtime", "exported_at").alias(
            "stored"
        )
        action = (
            F.when(F.col("stored").isNull(), INSERTED)
            .when(F.col("exported_at") >= F.col("stored.exported_at"), UPDATED)
            .otherwise(STALE)
        )
        latest_updates = get_latest_updates(updates.select("update_id", *self.columns))
        with self.table.lookup(updates.select("roomcode")) as stored_rows:
            joined = latest_updates.join(
                stored_rows.select("roomcode", stored_struct), "roomcode", "left"
            )
            return MergePlan(materialize(joined.withColumn("action", action)))

    def apply(self, merge_plan: MergePlan) -> None:
        """Upsert the changed rooms. This operation is idempotent."""
        self.table.upsert(merge_plan.changes)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge updates into the table and return all rooms, each with the ``action`` taken."""
        merge_plan = self.prepare(updates)
        self.apply(merge_plan)
        actions = merge_plan.outcomes.select("roomcode", "action")
        return self.read().join(actions, "roomcode", "left").fillna(UNTOUCHED, "action")
