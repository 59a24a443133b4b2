"""Ragged arrays: variable-length lists stored as a flat array of values plus the start offset of each list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.llm.kernels.memory import release_memory

# Small enough that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 20
# For operations with high per-slice overhead.
LONG_SLICE_BYTES = 10 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty_idx])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty_idx] = non_empty_sums
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values. Runs never cross list boundaries."""
    is_boundary = np.ones(len(mask) + 1, bool)
    np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive rows into chunks whose total size exceeds ``limit`` by at most one row."""
    chunk_offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return map(slice, chunk_offsets[:-1].tolist(), chunk_offsets[1:].tolist())


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of a string or binary column.

    Freed memory is returned to the operating system after the last slice has been consumed.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in chunk_by_size(sizes, limit))
    release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer keys so that no group spans two batches. The caller must bound group sizes."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(
            run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        )
        pending = batch[last_group_start:]
        if last_group_start:
            yield batch[:last_group_start]
    if pending is not None:
        yield pending
    release_memory()


def unpack(
    column: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a string or binary column into flat ``dtype`` values and offsets. Nulls become empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode flat values and offsets as a binary column. The inverse of ``unpack``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
