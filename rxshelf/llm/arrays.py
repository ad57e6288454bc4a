"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. Unsigned sums wrap on overflow."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    mask = run_start_mask(sorted_values)
    mask[offsets[offsets < len(mask)]] = True
    return sorted_values[mask], lengths_to_offsets(row_sums(mask, offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of rows with total size at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
