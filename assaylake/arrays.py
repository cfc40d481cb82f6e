"""NumPy helpers for flattened ragged arrays. Sequence ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from assaylake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of integer ``sizes``, with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts[i]`` and have length ``sizes[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def depth(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Count the half-open intervals that cover each of ``length`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )[:length]


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_first(sorted_values)]


def bounded_slices(sizes: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices that batch consecutive sequences up to ``max_elements``. A longer sequence gets its own batch."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class SpanHasher:
    """A 64-bit polynomial rolling hash that hashes any span of an unsigned integer array in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.broadcast_to(np.uint64(GOLDEN_RATIO), len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._falling = powers[::-1]
        self._unit = np.uint64(pow(GOLDEN_RATIO, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (
            (self._sums[ends] - self._sums[starts]) * self._falling[starts] * self._unit
        )
        return mix64(polynomial + (ends - starts).astype(np.uint64))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def list_array(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` Arrow lists by ``row_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32),
        pa.array(values),
    )
