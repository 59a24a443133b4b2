"""Reshape Arrow batches and convert between Arrow list columns and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_LARGE_BATCH = 1 << 20


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    return flatten_lists(lists).reshape(-1, width).astype(np.float64)


def to_lists(
    matrix: np.ndarray, rows_per_list: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to a list column, with one list per row or per group of ``rows_per_list`` consecutive rows."""
    n_rows, width = matrix.shape
    row_offsets = (
        np.arange(n_rows + 1)
        if rows_per_list is None
        else np.concatenate([[0], np.cumsum(rows_per_list)])
    )
    return pa.ListArray.from_arrays(
        pa.array(row_offsets * width, pa.int32()), matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


def chunk_slices(length: int, size: int) -> list[slice]:
    """Return consecutive slices of ``size`` elements (at least 1) that cover ``length`` elements."""
    size = max(size, 1)
    return [slice(start, start + size) for start in range(0, length, size)]


def encode(values: np.ndarray, sort: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values as ``(codes, uniques)``. The hash table starts small so it fits in the CPU cache."""
    return pd.factorize(values, sort=sort, size_hint=min(len(values), 1 << 15))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int = ROWS_PER_LARGE_BATCH
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def drop_local_duplicates(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by ``key`` within each coalesced batch. The key must not be null."""
    for batch in coalesce_batches(batches):
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])
