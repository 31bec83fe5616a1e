"""NumPy helpers for ragged data, stored as a flat array with ascending segment offsets (`bounds`)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero. This converts segment lengths to bounds."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every start and length."""
    bounds = prefix_sums(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment's raw bytes into a binary column that Spark can move without decoding."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int64))
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a binary or string column without nulls; see `pack`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield each group from batches sorted by `key`. Much cheaper than one UDF call per group."""
    group_slices: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_bounds(keys).tolist()):
            if group_slices and keys[start] != current_key:
                yield pa.Table.from_batches(group_slices)
                group_slices = []
            current_key = keys[start]
            group_slices.append(batch.slice(start, end - start))
    if group_slices:
        yield pa.Table.from_batches(group_slices)


def release_memory() -> None:
    """Release unused memory to the OS so a reused worker doesn't retain each pool's peak usage."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()
