"""Crash-safe, merge-on-read Parquet tables whose upsert cost scales with the changed rows.

A table consists of a few ``part-N`` folders and a manifest that lists them. A commit writes only
the changed rows to an unreferenced part, then writes the manifest. The table is unchanged until
the manifest is fully written. For each key, reads return the row from the latest commit.

Parts of similar size are compacted when there are too many, so each row is rewritten a logarithmic
number of times. Commits alternate between two manifest files, and a part's folder is reused once
neither references it.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally.functions.measures import sum_columns
from roomtally.sources import files
from roomtally.sources.scratch import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    staged,
    staged_lookup,
)
from roomtally.sources.tables import create_empty_table, write_table

# A key column with this name holds the calendar month, letting lookups skip other months' files.
PERIOD = "period"

MAX_PARTS = 8

_VERSION = "_version"
_REMOVED = "_removed"
_KEY = "_key"


def period_of(time: Column) -> Column:
    """Return the month of a timestamp or date, formatted like ``2024-03``."""
    return time.cast("date").cast("string").substr(1, 7)


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its ``version``, the streaming ``batch`` that committed it, and its parts.

    Parts are listed oldest first, each with its ``number``, ``rows`` and ``bytes``.
    """

    version: int = 0
    batch: int | None = None
    parts: list[dict[str, int]] = field(default_factory=list)


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` whose rows are unique on ``keys``, using null-safe equality."""

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]

    @property
    def names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    def manifest(self) -> Manifest:
        return self._manifests()[-1]

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if nothing has been written yet."""
        return self._rows(lambda df: df)

    @contextmanager
    def lookup(self, keys_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the current rows matching ``keys_df``, which has a subset of the key columns.

        The result is valid only inside the ``with`` block. A small key set is broadcast to avoid
        shuffling the table.
        """
        with staged_lookup(keys_df.distinct()) as distinct_df:
            in_months, join_key = F.lit(True), F.struct(*keys_df.columns)
            if PERIOD in keys_df.columns:
                in_months = F.col(PERIOD).isin(
                    distinct_df.agg(F.collect_set(PERIOD)).first()[0]
                )
            lookup_df = distinct_df.select(join_key.alias(_KEY))
            key_matches = join_key == F.col(_KEY)
            yield self._rows(
                lambda df: df.filter(in_months).join(
                    lookup_df, key_matches, "left_semi"
                )
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(self._stamped(rows), [], None)

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert ``rows`` by key, and delete the keys in ``removed`` that are not in ``rows``.

        Both inputs may read from this table. Replaying the last committed ``batch`` is a no-op.
        """
        manifest = self.manifest()
        if batch is not None and batch == manifest.batch:
            return
        entries_df = self._stamped(rows)
        if removed is not None:
            deleted_keys_df = removed.select(*self.keys).subtract(
                rows.select(*self.keys)
            )
            empty_df = create_empty_table(self.spark, self.columns)
            tombstones_df = empty_df.unionByName(
                deleted_keys_df, allowMissingColumns=True
            )
            entries_df = entries_df.union(self._stamped(tombstones_df, removed=True))
        parts = self._commit(entries_df, manifest.parts, batch)
        if len(parts) > MAX_PARTS:
            self._compact(parts, batch)

    def add(self, deltas_df: DataFrame, batch: int) -> None:
        """Increment the non-key columns by a micro-batch's ``deltas_df``."""
        with staged(deltas_df) as new_df, self.lookup(
            new_df.select(*self.keys)
        ) as existing_df:
            totals = sum_columns(
                *(name for name in self.names if name not in self.keys)
            )
            self.upsert(
                existing_df.unionByName(new_df).groupBy(*self.keys).agg(*totals),
                batch=batch,
            )

    def _rows(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        latest_df = self._latest(self.manifest().parts, filter_fn)
        return latest_df.filter(~F.col(_REMOVED)).select(self.names)

    def _latest(
        self, parts: list[dict], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest entry for each key. Only the parts after the first are aggregated."""
        entries_df = filter_fn(self._entries(parts))
        newer_parts = parts[1:]
        if not newer_parts:
            return entries_df
        changes = filter_fn(self._entries(newer_parts)).groupBy(
            F.struct(*self.keys).alias(_KEY)
        )
        changes = changes.agg(F.max(_VERSION).alias("_last"))
        num_rows, num_bytes = (
            sum(part[stat] for part in newer_parts) for stat in ("rows", "bytes")
        )
        if num_rows <= BROADCAST_ROWS and num_bytes <= BROADCAST_BYTES:
            changes = F.broadcast(changes)
        is_superseded = (F.struct(*self.keys) == F.col(_KEY)) & (
            F.col(_VERSION) < F.col("_last")
        )
        return entries_df.join(changes, is_superseded, "left_anti")

    def _entries(self, parts: list[dict]) -> DataFrame:
        schema = f"{self.columns}, {_VERSION} bigint, {_REMOVED} boolean"
        if not parts:
            return create_empty_table(self.spark, schema)
        folders = [files.literal(self._folder(part["number"])) for part in parts]
        return self.spark.read.schema(schema).parquet(*folders)

    def _stamped(self, rows: DataFrame, removed: bool = False) -> DataFrame:
        version = F.lit(self.manifest().version + 1).cast("bigint")
        return rows.select(
            *self.names, version.alias(_VERSION), F.lit(removed).alias(_REMOVED)
        )

    def _compact(self, parts: list[dict], batch: int | None) -> None:
        """Merge the two newest parts, plus preceding parts up to twice the size merged so far."""
        start = len(parts) - 2
        while start and parts[start - 1]["rows"] <= 2 * sum(
            part["rows"] for part in parts[start:]
        ):
            start -= 1
        merged_df = self._latest(parts[start:], lambda df: df)
        self._commit(
            merged_df if start else merged_df.filter(~F.col(_REMOVED)),
            parts[:start],
            batch,
        )

    def _commit(
        self, entries_df: DataFrame, base_parts: list[dict], batch: int | None
    ) -> list[dict]:
        manifests = self._manifests()
        used_numbers = {
            part["number"] for manifest in manifests for part in manifest.parts
        }
        part_number = next(number for number in count() if number not in used_numbers)
        if PERIOD in self.keys:
            entries_df = entries_df.hint("rebalance", PERIOD).sortWithinPartitions(
                PERIOD
            )
        num_rows = write_table(entries_df, self._folder(part_number)).count()
        num_bytes = files.size_in_bytes(self.spark, self._folder(part_number))
        parts = (
            [*base_parts, {"number": part_number, "rows": num_rows, "bytes": num_bytes}]
            if num_rows
            else base_parts
        )
        manifest = Manifest(manifests[-1].version + 1, batch, parts)
        files.write_note(
            self.spark, self._note(manifest.version), json.dumps(asdict(manifest))
        )
        return parts

    def _manifests(self) -> list[Manifest]:
        """Return the empty manifest and the stored ones, oldest first, skipping partial writes."""
        manifests = [Manifest()]
        for version in (0, 1):
            with suppress(json.JSONDecodeError):
                payload = json.loads(
                    files.read_metadata_file(self.spark, self._note(version))
                )
                manifests.append(Manifest(**payload))
        return sorted(manifests, key=lambda manifest: manifest.version)

    def _note(self, version: int) -> str:
        return f"{self.path}/manifest-{version % 2}.json"

    def _folder(self, part_number: int) -> str:
        return f"{self.path}/part-{part_number}"
