"""Parse the lines of CSV exports into room records, one bounded chunk of a file at a time.

Fields are comma-delimited, and records end with LF or CRLF. A field that starts with a quote may
contain commas, line breaks and doubled quotes; a backslash and a lone CR are literal characters.
Spark's built-in CSV reader is unsuitable: it applies one header to all files in a scan, and it
either alters line breaks inside values or cannot distinguish them from record separators.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtally import schema

ACCEPTED = "accepted"
REJECTED = "rejected"
EMPTY = "empty"

# Output schema of ``parse_files``. Validation fields are set only on each file's validation row.
VALIDATION_FIELDS = ("status", "missing_columns", "menu_column")
_VALIDATION_DDL = ", ".join(f"{name} string" for name in VALIDATION_FIELDS)
PARSED_DDL = f"file_path string, modified_at long, {_VALIDATION_DDL}, {schema.ROOM_DDL}"

# A quote that is not closed within this many bytes, or by end of file, is treated as a literal.
MAX_RECORD_BYTES = 64 * 1024 * 1024

# Output from small files is buffered until it reaches this size, then emitted as one batch.
_BATCH_BYTES = 1024 * 1024

_QUOTED_FIELD_PATTERN = re.compile(rb'"(?<![^,\n]")[^"]*(?:""[^"]*)*(?:"|\Z)')
_COMMA, _LF, _CR = b",\n\r"


class Records:
    """The complete CSV records in a chunk, with any unparsed trailing bytes in ``rest``."""

    def __init__(self, chunk: bytes, more_follows: bool) -> None:
        data = np.frombuffer(chunk, np.uint8)
        quotes = _find_quoted_spans(chunk, more_follows)
        separators = _find_separators(data, quotes)
        last_fields = np.flatnonzero(data.take(separators) == _LF)
        first_fields = np.concatenate([[0], last_fields + 1])

        # Spans between these offsets alternate between field values and separators or quotes.
        offsets = np.zeros(2 * len(separators) + 1, np.int32)
        starts, stops = offsets[::2], offsets[1::2]
        starts[1:], stops[:] = separators + 1, separators
        stops[last_fields] -= data[separators[last_fields] - 1] == _CR
        non_empty = stops[last_fields] > starts[first_fields[:-1]]
        self._firsts = first_fields[:-1][non_empty]
        self._lasts = last_fields[non_empty]
        self.rest = chunk[starts[first_fields[-1]] :]

        quoted_fields = np.searchsorted(separators, quotes[::2])
        quoted_fields = quoted_fields[quoted_fields < len(separators)]
        quoted_fields = quoted_fields[
            stops[quoted_fields] == quotes[1::2][: len(quoted_fields)]
        ]
        starts[quoted_fields] += 1
        stops[quoted_fields] -= 1
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        spans = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        unescaped = pc.replace_substring(spans.take(2 * quoted_fields), '""', '"')
        self._values = pa.concat_arrays([spans, unescaped])
        # Index of each field in ``_values``, or -1 if the field is empty.
        self._places = np.arange(0, len(spans), 2, np.int32)
        self._places[quoted_fields] = np.arange(len(spans), len(self._values))
        self._places[starts[:-1] == stops] = -1

    def __len__(self) -> int:
        return len(self._firsts)

    def pop_header(self) -> list[str]:
        """Remove the first record and return its fields."""
        indices = self._places[self._firsts[0] : self._lasts[0] + 1]
        self._firsts, self._lasts = self._firsts[1:], self._lasts[1:]
        names = self._values.take(pa.array(indices, mask=indices < 0)).to_pylist()
        return [(name or b"").decode(errors="replace") for name in names]

    def columns(self, positions: np.ndarray) -> list[pa.Array]:
        """Return one array per position; null for empty or missing fields or negative positions."""
        fields = self._firsts + positions[:, None]
        indices = self._places.take(fields, mode="clip")
        is_null = (indices < 0) | (fields > self._lasts) | (positions[:, None] < 0)
        values = self._values.take(
            pa.array(indices.ravel(), mask=is_null.ravel())
        ).view(pa.string())
        return [
            values.slice(index * len(self), len(self))
            for index in range(len(positions))
        ]


def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's validation row and, if it has the mandatory columns, its room records.

    The input must hold each file's ``line`` values in order, with its ``uri`` and ``modified_at``.
    """
    buffer, buffer_bytes = [], 0
    for file_metadata, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        for batch in _parse_file(file_metadata, map(itemgetter(1), chunks)):
            buffer.append(batch)
            buffer_bytes += batch.get_total_buffer_size()
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _find_quoted_spans(chunk: bytes, more_follows: bool) -> np.ndarray:
    """Return alternating start and end offsets of quoted values. The last may span chunks."""
    offsets = np.fromiter(
        chain.from_iterable(map(re.Match.span, _QUOTED_FIELD_PATTERN.finditer(chunk))),
        np.int32,
    )
    unterminated = len(offsets) and offsets[-1] == len(chunk) and not more_follows
    return offsets[:-2] if unterminated else offsets


def _find_separators(data: np.ndarray, quotes: np.ndarray) -> np.ndarray:
    """Return the offsets of commas and line feeds outside quoted values."""
    candidates = np.flatnonzero((data == _COMMA) | (data == _LF)).astype(np.int32)
    run_lengths = np.diff(
        np.searchsorted(candidates, quotes), prepend=0, append=len(candidates)
    )
    return candidates[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield file metadata with each chunk of consecutive, LF-terminated lines from that file."""
    for batch in batches:
        uris = batch["uri"]
        lines = batch["line"].cast(pa.binary())
        offsets = [0, *pc.run_end_encode(uris).run_ends.to_pylist()]
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        for start, chunk in zip(offsets, chunks):
            path = unquote(re.sub("^([^:/]+):///", r"\1:/", uris[start].as_py()))
            yield (path, batch["modified_at"][start]), chunk.as_py() + b"\n"


def _iter_complete_records(chunks: Iterable[bytes]) -> Iterator[Records]:
    remainder = b""
    for chunk in chunks:
        records = Records(
            remainder + chunk, more_follows=len(remainder) <= MAX_RECORD_BYTES
        )
        remainder = records.rest
        yield records
    if remainder:
        yield Records(remainder, more_follows=False)


def _parse_file(
    file_metadata: tuple, chunks: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    parsed_chunks = filter(None, _iter_complete_records(chunks))
    first_chunk = next(parsed_chunks, None)
    header = first_chunk.pop_header() if first_chunk else []
    names = list(map(schema.standard_name, header))
    positions = {
        name: names.index(name) if name in names else -1 for name in schema.ROOM_COLUMNS
    }
    missing = ",".join(sorted(set(schema.MANDATORY_COLUMNS).difference(names)))
    menu_column = (
        header[positions[schema.MENU_COLUMN]] if schema.MENU_COLUMN in names else None
    )
    validation = (
        (ACCEPTED, None)
        if not missing
        else (REJECTED, missing) if header else (EMPTY, None)
    )
    yield _rows(
        file_metadata,
        (*validation, menu_column),
        [pa.nulls(1, pa.string())] * len(positions),
    )
    if not missing:
        for records in chain([first_chunk], parsed_chunks):
            room_columns = records.columns(np.array(list(positions.values())))
            yield _rows(file_metadata, (None,) * len(VALIDATION_FIELDS), room_columns)


def _rows(
    file_metadata: tuple, validation: tuple, room_columns: list[pa.Array]
) -> pa.RecordBatch:
    constants = [*file_metadata, *pa.array(validation, pa.string())]
    columns = [
        *(pa.repeat(value, len(room_columns[0])) for value in constants),
        *room_columns,
    ]
    return pa.record_batch(
        columns, ["file_path", "modified_at", *VALIDATION_FIELDS, *schema.ROOM_COLUMNS]
    )
