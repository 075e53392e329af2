"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process this much text at a time, which bounds memory usage regardless of batch size.
SLICE_BYTES = 512 << 10
_ROW_OVERHEAD_BYTES = 64
_ROWS_PER_CONVERSION = 256


def iter_byte_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each covering at most `max_bytes`.

    A value that exceeds the limit gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        length_fn(values).fill_null(0).to_numpy() + np.int64(_ROW_OVERHEAD_BYTES)
    )
    start = 0
    while start < len(values):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CONVERSION):
            yield from batch.slice(start, _ROWS_PER_CONVERSION).to_pylist()
    pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying `data`. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group structs of `fields` into `count` lists by `parent_indices`, which must be ascending."""
    values = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    offsets = np.searchsorted(parent_indices, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position, given the items' offsets."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first position and wherever any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(keys[order])), len(keys)]
    ):
        yield int(keys[order[start]]), order[start:stop]


def take_records(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `records[indices]`, copying whole records to avoid NumPy's field-by-field copy."""
    return (
        np.asarray(records)
        .view((np.void, records.itemsize))
        .take(indices)
        .view(records.dtype)
    )


def eight_byte_grams(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position, zero-padded, into integers that sort bytewise."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
