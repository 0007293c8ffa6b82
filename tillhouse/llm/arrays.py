"""Helpers for converting between Arrow columns and flat NumPy arrays inside a task.

Variable-length values are stored as consecutive segments of one flat array, with an element count per segment.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total cost of at most `budget`. A row over budget gets its own slice."""
    prefix_sums, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each segment's start offset in the flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def local_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(
    elements: np.ndarray, counts: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the elements of each segment. Empty segments sum to 0."""
    sums = np.zeros((len(counts), *elements.shape[1:]), dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        elements, counts_to_offsets(counts)[:-1][non_empty], axis=0, dtype=dtype
    )
    return sums


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` of text, then release unused memory that Arrow's pool would retain."""
    yield from slice_by_budget(byte_lengths(texts), max_bytes)
    pa.default_memory_pool().release_unused()


def flat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all string or binary values."""
    values = values.drop_null().cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8)
    start, stop = np.frombuffer(offsets, np.int64, values.offset + len(values) + 1)[
        [values.offset, -1]
    ]
    return np.frombuffer(data, np.uint8)[start:stop]


def binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the elements between consecutive offsets."""
    byte_offsets = pa.array(offsets * elements.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(elements)]
    )


def list_array(elements: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat elements and per-list counts."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), elements
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Assign zero-based IDs to the distinct rows of non-negative 32-bit columns, in order of first appearance.

    Columns are packed into one integer key, which is dictionary-encoded before it can overflow, so IDs never collide.
    """
    packed = np.zeros(len(columns[0]), np.int64)
    upper_bound = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if upper_bound * radix >= 2**63:
            packed = _dictionary_encode(packed).astype(np.int64)
            upper_bound = int(packed.max()) + 1
        packed = packed * radix + column
        upper_bound = upper_bound * radix
    return _dictionary_encode(packed)


def is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each ID produced by `factorize_rows`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative 32-bit keys.

    Sorting keys packed with their indices is several times faster than a regular stable argsort.
    """
    packed = keys.astype(np.uint64)
    packed <<= 32
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= 2**32 - 1
    return packed.view(np.int64)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()
