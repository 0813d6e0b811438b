"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa


def to_arrays(lists: pa.Array) -> list[np.ndarray]:
    """Return the rows of a list column as NumPy views. Null elements become NaN and null lists become empty arrays."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(list_lengths(lists)).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def forward_fill_array(values: np.ndarray) -> np.ndarray:
    """Forward-fill non-finite values, dropping any leading ones, and cast to float64."""
    is_finite = np.isfinite(values)
    if not is_finite.all():
        fill_indices = np.maximum.accumulate(
            np.where(is_finite, np.arange(len(values)), -1)
        )
        values = values[fill_indices[fill_indices >= 0]]
    return values.astype(np.float64, copy=False)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()


def iter_row_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose ``sizes``, excluding each slice's first row, sum to less than ``limit``."""
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1, append=-1)
    )
    return starmap(slice, pairwise(boundaries.tolist()))


def group_into_lists(
    elements: pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Split ``elements`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_nested_lists(tensor: np.ndarray) -> pa.Array:
    """Convert a tensor to nested Arrow lists, with one row per entry of the first axis. NaN becomes null."""
    nested = pa.array(tensor.ravel(), from_pandas=True)
    for axis in range(tensor.ndim - 1, 0, -1):
        nested = group_into_lists(
            nested, np.full(np.prod(tensor.shape[:axis]), tensor.shape[axis])
        )
    return nested
