"""Utilities for ragged arrays, stored as a flat array plus each list's start offset and a final end offset."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's parent list index, given the lengths of consecutive lists."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each list along the last axis. Empty lists sum to zero."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(
        values, offsets[nonempty_indices], axis=-1, dtype=dtype
    )
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1), nonempty_sums.dtype)
    totals[..., nonempty_indices] = nonempty_sums
    return totals


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including the first index."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays in ascending order. Values must be below 2**31."""
    pairs = np.sort(left.astype(np.int64) << 32 | right, axis=None)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into one or more consecutive slices, each totalling at most ``limit`` excluding its last item."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist() or [0]
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open intervals, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def to_struct_lists(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build ``count`` Arrow lists of structs. ``parent_indices`` maps structs to lists and must be ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)), structs
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return each list's bytes in an Arrow binary array that shares memory with ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return the concatenated bytes and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if suffix:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(b"", texts.type), pa.scalar(suffix, texts.type)
        )
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
