"""Apply user erasure requests while preserving chat counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.measures import row_count
from roomtally.jobs.retention.store import RoomStore
from roomtally.sources.scratch import staged_lookup
from roomtally.sources.tables import write_table

PII_COLUMNS = ("userid", "closingcomment")


def erase_users(store: RoomStore, requests: DataFrame) -> DataFrame:
    """Null out the PII columns in all rows for each requested ``userid`` and their rooms.

    Every version of an affected room is marked ``erased``, even if it references another user;
    that user's other rooms are unaffected. Cumulative erased row counts by source table and
    client are written to ``erasures`` in the store's folder. Returns all stored rows.
    """
    rows, match_flag = store.read(), F.lit(True)
    with (
        staged_lookup(
            requests.select("userid", match_flag.alias("by_user")).distinct()
        ) as users,
        staged_lookup(
            rows.join(users, "userid")
            .select("roomcode", match_flag.alias("by_room"))
            .distinct()
        ) as rooms,
    ):
        flagged_rows = rows.join(users, "userid", "left").join(
            rooms, "roomcode", "left"
        )
        should_erase = F.coalesce("by_user", "by_room", F.lit(False))
        redacted_columns = {
            name: F.when(~should_erase, F.col(name)) for name in PII_COLUMNS
        }
        redacted_rows = flagged_rows.withColumns(
            {**redacted_columns, "erased": F.col("erased") | should_erase}
        )
        store.rewrite(
            redacted_rows.select(rows.columns), flagged_rows.filter(should_erase)
        )

    stored = store.read().drop("export_month")
    counts = (
        stored.filter("erased")
        .groupBy("source", "clientid")
        .agg(row_count().alias("rows"))
    )
    write_table(counts, f"{store.folder}/erasures")
    return stored
