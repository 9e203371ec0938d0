"""Convert Arrow batches of text to numpy arrays of bytes, words and shingles."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtally.llm.support import arrays

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 512 * 1024


class Texts:
    """A batch of texts stored as a ragged array of UTF-8 bytes. Nulls are treated as empty."""

    def __init__(self, values: pa.Array, fold_case: bool = False) -> None:
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        self.data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        if fold_case:
            self.data = self.data | (self.data - ord("A") < 26).view(np.uint8) * 32

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return arrays.row_sums(mask, self.bounds)


class Words:
    """The words in a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: Texts) -> None:
        in_word = (texts.data != 0x20) & (texts.data - 0x09 > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self._data = texts.data

    @cached_property
    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self._data, self.starts, self.stops)

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and their bounds.

        With ``keep_short``, a text with 1 to ``width - 1`` words yields a single shingle.
        """
        pad_offsets = np.arange(len(self.counts)) * width
        padded = np.zeros(len(self.hashes) + len(pad_offsets) * width, np.uint64)
        padded[arrays.concat_ranges(self.bounds[:-1] + pad_offsets, self.counts)] = (
            self.hashes
        )
        counts = np.maximum(self.counts - width + 1, keep_short & (self.counts > 0))
        starts = arrays.concat_ranges(self.bounds[:-1] + pad_offsets, counts)
        return arrays.rolling_hashes(padded, width)[starts], arrays.counts_to_bounds(
            counts
        )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the bytes between consecutive bounds as an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array into one binary value that is opaque to Spark."""
    return to_binary_array(values.view(np.uint8), bounds * values.itemsize)


def unpack_rows(
    rows: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a ragged array packed by ``pack_rows``."""
    texts = Texts(rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows)
    values = texts.data.view(dtype)
    return values, texts.bounds // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            arrays.run_starts(arrays.counts_to_bounds(sizes)[:-1] // limit)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def make_text_udf(
    kernel: Callable[..., dict], schema_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column and any extra columns to a ``schema_ddl`` struct.

    ``kernel`` receives a slice of each argument as an Arrow array and returns the columns by name.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def apply(*arguments: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arguments), [str(index) for index in range(len(arguments))]
        )
        results = (
            kernel(*batch_slice.columns) for batch_slice in slice_batches([batch], "0")
        )
        output_batches = [
            pa.record_batch(result, schema=arrow_schema) for result in results
        ]
        return pa.concat_batches(output_batches).to_struct_array()

    return F.arrow_udf(apply, return_type)
