"""NumPy helpers for hashing and for ragged arrays (variable-length lists stored in one flat array)."""

import numpy as np
import pyarrow as pa

# Mask n sets all but the first n bytes of a little-endian integer to 0xFF, a byte that never occurs in UTF-8.
_PADDING = np.array([(1 << 64) - (1 << 8 * n) for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixing function that uses the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def read_uint64_prefixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each slice as a uint64. `data` must extend eight bytes from each start."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return windows[starts] | _PADDING.take(lengths, mode="clip")


def offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one flat array."""
    boundaries = offsets(lengths)
    return np.repeat(starts - boundaries[:-1], lengths) + np.arange(boundaries[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def to_list_array(values: np.ndarray, lengths) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)
