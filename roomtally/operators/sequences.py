"""Per-key lookahead operators: next-row lookup and forward as-of join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtally.operators import chunks
from roomtally.operators.chunks import CHUNK, DELEGATE, HotKeys


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunked: bool
) -> DataFrame:
    """Add a ``next`` struct with the ``order_by`` columns of the next row for the same key.

    ``next`` is null for the last row of each key. ``order_by`` must be unique within a key.
    Set ``chunked`` for hot keys; see ``HotKeys.apply``.
    """
    next_row = F.lead(F.struct(*order_by))
    chunk_window = chunks.chunk_window(keys).orderBy(*order_by)
    delegate_window = chunks.delegate_window(keys).orderBy(*order_by)
    df = chunks.assign_chunks(df, keys, order_by, chunked).withColumn(
        "next", next_row.over(chunk_window)
    )
    if chunked:
        is_chunk_boundary = (F.row_number().over(chunk_window) == 1) | F.col(
            "next"
        ).isNull()
        next_across_chunks = F.coalesce("next", next_row.over(delegate_window))
        df = df.withColumn(DELEGATE, is_chunk_boundary).withColumn(
            "next", next_across_chunks
        )
    return df.drop(CHUNK, DELEGATE)


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hot_keys: HotKeys,
    *,
    inclusive: bool = False,
    unlike: str | None = None,
) -> DataFrame:
    """As-of join each distinct probe row to the earliest later event with the same key.

    The match is added as a ``next`` struct, which is null if there is none. Both inputs must
    contain ``keys`` and ``time_col``. Ties between events are broken by their remaining
    columns. With ``inclusive``, an event at the probe's timestamp also matches. ``unlike``
    names a non-null column in both inputs on which the event must differ from the probe.

    Probes and events are unioned into one timeline and scanned in reverse order, which avoids
    generating probe-event pairs.
    """
    probe_value_cols, event_value_cols = (
        [name for name in df.columns if name not in (*keys, time_col)]
        for df in (probes, events)
    )
    event_struct = F.struct(time_col, *event_value_cols).alias("_first")
    timeline = probes.withColumn("_turn", F.lit(not inclusive)).unionByName(
        events.select(*keys, time_col, F.lit(inclusive).alias("_turn"), event_struct),
        allowMissingColumns=True,
    )
    is_probe = F.col("_turn") != inclusive
    order_by = [time_col, "_turn", "_first", *probe_value_cols]
    reverse_window = chunks.chunk_window(keys).orderBy(*map(F.desc, order_by))

    def match_probes(df: DataFrame, chunked: bool) -> DataFrame:
        df = chunks.assign_chunks(
            df.distinct() if chunked else df, keys, order_by, chunked
        )
        df = _backfill_next_events(df, reverse_window, unlike).withColumn(
            "next", _pick_next_event(unlike)
        )
        if chunked:
            df = _match_across_chunks(df, keys, reverse_window, is_probe, unlike)
        result = df.filter(is_probe).select(*probes.columns, "next")
        return result if chunked else result.distinct()

    return hot_keys.apply(timeline, match_probes)


def _backfill_next_events(
    segments: DataFrame, reverse_window: WindowSpec, unlike: str | None
) -> DataFrame:
    """Backfill the next events across timeline segments (single rows or whole chunks).

    ``_first`` holds a segment's first event, and the optional ``_other`` holds its first event
    with a different ``unlike`` value. Adds ``_later_first`` and ``_later_other``, the
    equivalents computed over all later segments.
    """
    later_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    other_event = F.col("_other") if "_other" in segments.columns else F.lit(None)
    if unlike:
        next_differs = F.col("_later_first")[unlike] != F.col("_first")[unlike]
        other_event = F.coalesce(
            other_event, F.when(next_differs, F.col("_later_first"))
        )
    return (
        segments.withColumn("_later_first", F.last("_first", True).over(later_window))
        .withColumn("_other", other_event)
        .withColumn("_later_other", F.last("_other", True).over(later_window))
    )


def _match_across_chunks(
    df: DataFrame,
    keys: Sequence[str],
    reverse_window: WindowSpec,
    is_probe: Column,
    unlike: str | None,
) -> DataFrame:
    """Look up events in later chunks for probes with no match in their own chunk."""
    # After the backfill, a chunk's earliest row summarises the chunk, so use it as the delegate.
    probes_and_delegates = df.withColumns(
        {
            "_first": F.coalesce("_first", "_later_first"),
            "_other": F.coalesce("_other", "_later_other"),
            DELEGATE: F.lead(CHUNK).over(reverse_window).isNull(),
        }
    ).filter(is_probe | F.col(DELEGATE))
    return (
        _backfill_next_events(
            probes_and_delegates,
            chunks.delegate_window(keys).orderBy(F.desc(CHUNK)),
            unlike,
        )
        .withColumns(chunks.get_delegate_values(keys, "_later_first", "_later_other"))
        .withColumn("next", F.coalesce("next", _pick_next_event(unlike)))
    )


def _pick_next_event(unlike: str | None) -> Column:
    next_event = F.col("_later_first")
    if not unlike:
        return next_event
    return F.when(next_event[unlike] != F.col(unlike), next_event).otherwise(
        F.col("_later_other")
    )
