"""Compute one tile of the item-by-item matrix as a sparse matrix product."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from corate.kernels.arrays import encode
from corate.kernels.bundles import from_bundle

PRODUCTS_PER_STEP = 1 << 14
# Popular items can push a pair of parts over this limit; it is then unpacked one hash bucket of users at a time.
MAX_UNPACKED_CELLS = 12_000_000

PAIR_KEY_COLUMNS = ["item_1_id", "item_2_id"]

SumSpecs = Mapping[str, tuple[str, str]]


class CellBlock(NamedTuple):
    """Matrix cells sorted by user. ``item`` is an index into ``item_ids``."""

    user: np.ndarray
    item: np.ndarray
    item_ids: np.ndarray
    values: dict[str, np.ndarray]


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive bundles with the same ``tile``."""
    if batches := [batch for batch in batches if len(batch)]:
        bundles = pa.Table.from_batches(batches)
        bounds = [
            0,
            *np.flatnonzero(np.diff(bundles["tile"].to_numpy())) + 1,
            len(bundles),
        ]
        yield from (bundles[start:end] for start, end in pairwise(bounds))


def tile_sums(tile: pa.Table, sums: SumSpecs) -> Iterator[pa.RecordBatch]:
    """Sum products over shared users for every co-rated item pair in a tile.

    Each row of ``tile`` is a bundle of cells. ``side`` is -1 for the row block, 1 for the column block, and 0 on the
    diagonal, where the two are the same. If a ``part`` column splits the blocks by item, only a few parts are unpacked
    at once. A cell with a null user holds the divisors for its item's values.
    """
    yield pa.RecordBatch.from_pylist([], pair_schema(sums))
    for loaders in iter_block_pair_loaders(tile, sums):
        batches = (
            pairs for loader in loaders for pairs in _multiply_blocks(*loader(), sums)
        )
        yield from (
            batches
            if len(loaders) == 1
            else merge_partial_sums(batches, sums).to_batches(PRODUCTS_PER_STEP)
        )


def iter_block_pair_loaders(
    tile: pa.Table, sums: SumSpecs, *extra_columns: str
) -> Iterator[list[Callable[[], tuple[CellBlock, CellBlock]]]]:
    """Yield a list of loaders for each pair of parts in a tile. Each loader unpacks both parts for one bucket of users."""
    side = tile["side"].to_numpy()
    part_ids = tile["part"].to_numpy() if "part" in tile.column_names else side
    bundles = list(tile["bundle"])
    sizes = tile["n_bundled"].to_numpy()
    names = set(extra_columns).union(*sums.values())

    def load_part(part: int, bucket: int = 0, n_buckets: int = 1) -> CellBlock:
        return _unpack_block(
            [bundles[row] for row in np.flatnonzero(part_ids == part)],
            names,
            bucket,
            n_buckets,
        )

    def load_pair(
        cache: dict[int, CellBlock],
        first: int,
        second: int,
        bucket: int = 0,
        n_buckets: int = 1,
    ) -> tuple[CellBlock, CellBlock]:
        parts = {
            part: cache.get(part) or load_part(part, bucket, n_buckets)
            for part in {first, second}
        }
        return (
            (_sort_by_user_and_item(parts[first]),) * 2
            if first == second
            else (parts[first], parts[second])
        )

    n_cells = {part: sizes[part_ids == part].sum() for part in np.unique(part_ids)}
    row_parts = np.unique(part_ids[side <= 0])
    column_parts = np.unique(part_ids[side >= 0])
    # Cache several row parts while iterating over the column parts, so that the column parts are unpacked less often.
    n_cached = max(
        MAX_UNPACKED_CELLS // max(map(n_cells.get, row_parts), default=1) - 1, 1
    )
    for row_batch in batched(row_parts, n_cached):
        cache = {}
        for second in column_parts:
            for first in (
                first for first in row_batch if side.any() or first <= second
            ):
                n_buckets = math.ceil(
                    sum(map(n_cells.get, {first, second})) / MAX_UNPACKED_CELLS
                )
                if n_buckets > 1:
                    cache.clear()
                    yield [
                        partial(load_pair, {}, first, second, bucket, n_buckets)
                        for bucket in range(n_buckets)
                    ]
                else:
                    cache |= {
                        part: load_part(part) for part in {first, second} - cache.keys()
                    }
                    yield [partial(load_pair, cache, first, second)]
            if second not in row_batch:
                cache.pop(second, None)


def pair_schema(sums: SumSpecs) -> pa.Schema:
    return pa.schema(
        dict.fromkeys(PAIR_KEY_COLUMNS, pa.int64()) | dict.fromkeys(sums, pa.float64())
    )


def _unpack_block(
    bundles: Iterable[pa.Scalar], names: set[str], bucket: int, n_buckets: int
) -> CellBlock:
    """Deserialize the cells of the users that hash to ``bucket`` and apply the per-item divisors."""
    cells, divisors = [], []
    for rows in map(from_bundle, bundles):
        if rows["user_id"].null_count or not divisors:
            divisors.append(rows.filter(rows["user_id"].is_null()))
            rows = rows.filter(rows["user_id"].is_valid())
        if n_buckets > 1:
            rows = rows.filter(
                pd.util.hash_array(rows["user_id"].to_numpy()) % n_buckets == bucket
            )
        cells.append(rows)
    cells, divisors = pa.concat_tables(cells), pa.concat_tables(divisors)
    cells = dict(zip(cells.column_names, cells.columns))

    user = cells.pop("user_id").to_numpy()
    order = np.argsort(user, kind="stable")
    user = user[order]
    item, item_ids = encode(cells.pop("item_id").to_numpy(), sort=True)
    item = item.astype(np.int32)[order]
    values = {name: cells.pop(name).to_numpy()[order] for name in names}
    for name in names:
        if divisors[name].null_count < len(divisors):
            divisor = (
                divisors[name]
                .take(pc.index_in(item_ids, divisors["item_id"]))
                .to_numpy()
            )
            values[name] /= np.where(divisor == 0, np.nan, divisor)[item]
    pa.default_memory_pool().release_unused()
    return CellBlock(user, item, item_ids, values)


def _sort_by_user_and_item(part: CellBlock) -> CellBlock:
    order = np.argsort(
        np.searchsorted(part.user, part.user) * len(part.item_ids) + part.item,
        kind="stable",
    )
    return part._replace(
        item=part.item[order],
        values={name: value[order] for name, value in part.values.items()},
    )


def _multiply_blocks(
    rows: CellBlock, columns: CellBlock, sums: SumSpecs
) -> Iterator[pa.RecordBatch]:
    for left, right in iter_index_chunks(rows, *find_partner_ranges(rows, columns)):
        yield sum_products(rows, columns, left, right, sums)[1]


def sum_products(
    rows: CellBlock,
    columns: CellBlock,
    left: np.ndarray,
    right: np.ndarray,
    sums: SumSpecs,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Multiply the ``left`` and ``right`` cells elementwise. Return each product's item pair index and the sums per pair."""
    item_bits = len(columns.item_ids).bit_length()
    pair_index, pair_keys = encode(
        rows.item[left].astype(np.int64) << item_bits | columns.item[right]
    )
    left_id = rows.item_ids[pair_keys >> item_bits]
    right_id = columns.item_ids[pair_keys & (1 << item_bits) - 1]
    result = {
        "item_1_id": np.minimum(left_id, right_id),
        "item_2_id": np.maximum(left_id, right_id),
    }
    for name, (item_1_column, item_2_column) in sums.items():
        total = np.bincount(
            pair_index,
            rows.values[item_1_column][left] * columns.values[item_2_column][right],
        )
        if item_1_column != item_2_column:
            swapped_total = np.bincount(
                pair_index,
                rows.values[item_2_column][left] * columns.values[item_1_column][right],
            )
            total = np.where(left_id < right_id, total, swapped_total)
        result[name] = pa.array(total, pa.float64(), from_pandas=True)
    return pair_index, pa.record_batch(result)


def merge_partial_sums(batches: Iterable[pa.RecordBatch], sums: SumSpecs) -> pa.Table:
    pairs = pa.Table.from_batches(batches, pair_schema(sums)).group_by(
        PAIR_KEY_COLUMNS, use_threads=False
    )
    totals = pairs.aggregate(
        [(name, "sum", pc.ScalarAggregateOptions(skip_nulls=False)) for name in sums]
    )
    return totals.rename_columns({f"{name}_sum": name for name in sums})


def find_partner_ranges(rows: CellBlock, columns: CellBlock) -> tuple[np.ndarray, ...]:
    """Return the row cells that match column cells on user, and the start and end index of each one's matches.

    The matches are a contiguous range: all of the user's column cells or, on the diagonal, where a user's cells are
    sorted by item, only those after the cell itself.
    """
    first = (
        np.arange(len(rows.user)) + 1
        if rows is columns
        else np.searchsorted(columns.user, rows.user)
    )
    end = np.searchsorted(columns.user, rows.user, side="right")
    cells = np.flatnonzero(end > first)
    return cells, first[cells], end[cells]


def iter_index_chunks(
    rows: CellBlock, cells: np.ndarray, first: np.ndarray, end: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each row cell with every index in its ``[first, end)`` range, in chunks of whole tile rows."""
    item = rows.item[cells]
    by_item = np.sort(item.astype(np.int64) * len(item) + np.arange(len(item))) % len(
        item
    )
    chunk_ids = np.cumsum(np.bincount(item, end - first)) // PRODUCTS_PER_STEP
    for chunk in np.split(
        by_item, np.flatnonzero(np.diff(chunk_ids[item[by_item]])) + 1
    ):
        starts = first[chunk]
        counts = end[chunk] - starts
        range_offsets = np.repeat(starts - (np.cumsum(counts) - counts), counts)
        yield np.repeat(cells[chunk], counts), np.arange(
            len(range_offsets)
        ) + range_offsets
