"""Convert observed states into numbered versions with validity intervals (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.operators import chunks
from roomtally.operators.chunks import CHUNK, DELEGATE


def build_version_history(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    chunked: bool,
) -> DataFrame:
    """Return one row per run of equal states, with ``version``, ``valid_from`` and ``valid_to``.

    There must be one observation per key and time. Comparison of ``state_cols`` is null-safe.
    Hot keys require ``chunked``; see ``HotKeys.apply``.
    """
    states = observations.select(
        *keys,
        F.col(time_col).alias("valid_from"),
        F.struct(*state_cols).alias("_state")
    )
    chunk_window = chunks.chunk_window(keys).orderBy("valid_from")
    runs = (
        chunks.assign_chunks(states, keys, ["valid_from"], chunked)
        .withColumn(
            "_repeats", F.lag("_state").over(chunk_window).eqNullSafe(F.col("_state"))
        )
        .filter(~F.col("_repeats"))
        .withColumn("version", F.row_number().over(chunk_window))
        .withColumn("valid_to", F.lead("valid_from").over(chunk_window))
    )
    if chunked:
        runs = _merge_chunk_runs(runs, keys)
    return runs.select(*keys, "version", "_state.*", "valid_from", "valid_to")


def _merge_chunk_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs that span chunk boundaries and renumber versions across each key's chunks."""
    full_chunk_window = (
        chunks.chunk_window(keys)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    delegate_window = chunks.delegate_window(keys).orderBy(CHUNK)
    preceding_chunks = delegate_window.rowsBetween(Window.unboundedPreceding, -1)
    following_chunks = (
        chunks.delegate_window(keys)
        .orderBy(F.desc(CHUNK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    is_continuation = F.col("_continues")
    first_change = F.when(is_continuation, F.col("valid_to")).otherwise(
        F.col("valid_from")
    )
    prior_version_count = F.sum(F.col("_runs") - is_continuation.cast("int")).over(
        preceding_chunks
    )
    return (
        runs.withColumns(
            {
                "_runs": F.count("*").over(full_chunk_window),
                "_last_state": F.last("_state").over(full_chunk_window),
                DELEGATE: F.col("version") == 1,
            }
        )
        .withColumn(
            "_continues",
            F.lag("_last_state").over(delegate_window).eqNullSafe(F.col("_state")),
        )
        .withColumns(
            {
                "_offset": F.zeroifnull(prior_version_count)
                - is_continuation.cast("int"),
                "_next_change": F.min(first_change).over(following_chunks),
            }
        )
        .withColumns(chunks.get_delegate_values(keys, "_offset", "_next_change"))
        .filter(~(F.col(DELEGATE) & is_continuation))
        .withColumn("version", (F.col("version") + F.col("_offset")).cast("int"))
        .withColumn("valid_to", F.coalesce("valid_to", "_next_change"))
    )
