"""Compare the monthly reports with reports recomputed from the current room versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.jobs.versions.current import get_current_versions
from roomtally.operators.tallies import compute_tallies
from roomtally.plans.reports.catalog import report_cells, report_tallies
from roomtally.rooms import typed_rooms
from roomtally.schema import STORED_COLUMNS

_STATES = ("published", "corrected")


def compute_restatements(raw: DataFrame, updates: DataFrame, month: int) -> DataFrame:
    """Return the report cells that change when rooms are deduplicated to their latest version.

    ``published`` is the value computed from the raw rooms. Either it or ``corrected`` is null
    when the corresponding cell is null or its row does not exist.
    """
    published, corrected = (
        rooms.select(*STORED_COLUMNS, F.lit(state).alias("state"))
        for state, rooms in zip(_STATES, (raw, get_current_versions(raw, updates)))
    )
    combined = typed_rooms(published.unionByName(corrected))
    tables = compute_tallies(combined, report_tallies([month]), by=["state"])
    return (
        report_cells(tables, by=["state"])
        .groupBy("report", "period", "label", "measure")
        .pivot("state", list(_STATES))
        .max("value")
        .filter(~F.col("published").eqNullSafe(F.col("corrected")))
    )
