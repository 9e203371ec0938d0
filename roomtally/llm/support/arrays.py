"""Ragged arrays and 64-bit hashing in numpy.

A ragged array is a flat array with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_SMALL_KEY_COUNT = 1024


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to ragged array bounds."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    bounds[1:] = counts
    return bounds.cumsum(out=bounds)


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of values that differ from the previous value or start a row."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    if bounds is not None:
        is_start[bounds] = True
    return is_start[:-1]


def find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive stop index of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable permutation that groups equal integer keys, and a mask of group starts.

    On large arrays, sort is much faster than argsort, so each key's index is packed into the low
    bits of its hash. Falls back to argsort if distinct keys collide in the remaining bits.
    """
    if len(keys) > _SMALL_KEY_COUNT:
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        packed = keys.astype(np.uint64) * GOLDEN_RATIO_64 & ~index_mask | np.arange(
            len(keys), dtype=np.uint64
        )
        packed.sort()
        order = (packed & index_mask).view(np.int64)
        is_start = run_starts(keys[order])
        if np.count_nonzero(is_start) == np.count_nonzero(
            run_starts(packed | index_mask)
        ):
            return order, is_start
    order = np.argsort(keys, kind="stable")
    return order, run_starts(keys[order])


def records(
    record_dtype: np.dtype, rows: np.ndarray | None = None, **fields: np.ndarray
) -> np.ndarray:
    """Build a structured array from ``fields``, taking any remaining fields from ``rows``."""
    values = [
        fields[name] if name in fields else rows[name] for name in record_dtype.names
    ]
    return np.asarray(np.rec.fromarrays(values, record_dtype))


def flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    is_repeat = ~run_starts(keys[order])
    is_duplicate, is_redundant = np.empty((2, len(keys)), bool)
    is_duplicate[order], is_redundant[order] = (
        is_repeat | np.roll(is_repeat, -1),
        is_repeat,
    )
    return is_duplicate, is_redundant


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    lengths = stops - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sums = mix64(
        (u64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    offsets = concat_ranges(np.ones_like(extra_blocks), extra_blocks) * 8
    values = u64_view[np.repeat(starts[long_spans], extra_blocks) + offsets]
    values &= _LOW_BYTE_MASKS.take(
        np.repeat(lengths[long_spans], extra_blocks) - offsets, mode="clip"
    )
    values += (offsets + 1).astype(np.uint64) * GOLDEN_RATIO_64
    sums[long_spans] += np.add.reduceat(
        mix64(values), counts_to_bounds(extra_blocks)[:-1]
    )
    return mix64(sums + lengths.astype(np.uint64))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(values) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += values[offset : offset + num_windows]
    return mix64(combined)
