"""NumPy and Arrow idioms that the operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """The number of each item, repeated as often as its size says."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given sizes, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive groups of values. An empty group sums to 0."""
    sums = np.zeros(len(sizes), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = sizes > 0
    sums[filled] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][filled], dtype=sums.dtype
    )
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most `limit`. A larger item stands alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        for part in _to_numeric_columns(column):
            differs[1:] |= part[1:] != part[:-1]
    return differs


def _to_numeric_columns(column: np.ndarray) -> list[np.ndarray]:
    """Byte strings of whole 64-bit words as a column per word; any other column as it is."""
    if column.dtype.kind != "S" or column.itemsize % 8:
        return [column]
    return list(column[:, None].view(np.uint64).T)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


class KeyGroups:
    """Equal keys brought together, given the `order` that sorts them. 64-bit hashes need none.

    `keys` are the distinct keys, ascending. `sizes` are their counts, and `firsts` is the place
    of one occurrence of each.
    """

    def __init__(self, keys: np.ndarray, order: np.ndarray | None = None) -> None:
        self._order = argsort_hashes(keys) if order is None else order
        ordered = keys.take(self._order)
        self._starts, self.sizes = find_runs(ordered)
        self.firsts, self.keys = self._order.take(self._starts), ordered.take(
            self._starts
        )

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """From a value per occurrence to a value per key."""
        return operation.reduceat(values.take(self._order), self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """From a value per key to a value per occurrence."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable `argsort` of 64-bit hashes.

    Sorting values is several times faster than sorting places, so the places ride in the low bits.
    That leaves the hashes all but sorted, and a merge sort finishes in one pass.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low_bits).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of true values. No run goes on past one of `breaks`."""
    edges = run_start_mask(mask)
    edges[breaks[breaks < len(mask)]] = True
    starts = np.flatnonzero(edges)
    return starts[mask[starts]], np.diff(starts, append=len(mask))[mask[starts]]


def window_coverage_mask(starts: np.ndarray, width: int) -> np.ndarray:
    """Given a mask of the places where windows of `width` start, the mask of what they cover."""
    mask, reach = starts.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        mask[step:] |= mask[:-step]
        reach += step
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which each bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each ordered pair of 64-bit hashes."""
    return mix64(first * _GOLDEN_RATIO_64 + second)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The 64-bit hash of each string, the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings)), np.uint64, len(strings)
    )


def as_list(strings: pa.Array) -> list:
    """Strings or binaries as Python objects, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def unpack_binaries(
    binaries: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of non-null strings or binaries as one array of `dtype`, and their sizes."""
    binaries = binaries.cast(pa.binary())
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    if not len(binaries):
        return np.empty(0, dtype), np.empty(0, np.int32)
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(binaries) + 1, 4 * binaries.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize


def pack_binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The inverse of `unpack_binaries`: one binary for each consecutive group of values."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data])


def pack_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """One list for each consecutive group of values."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def release_memory(idle: bool = False) -> None:
    """Hand back what Arrow's allocator keeps after a large step, since NumPy cannot reuse it.

    A worker that will be `idle` also hands back NumPy's, as it may outlive many later stages.
    """
    pa.default_memory_pool().release_unused()
    if idle:
        pa.system_memory_pool().release_unused()
