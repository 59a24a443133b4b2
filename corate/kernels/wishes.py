"""Find the item pairs in a tile that link an item queried for a user to an item that the same user has rated.

A (user, item) *query* is encoded as a cell whose ``centered`` is null and whose other values are 0. It is multiplied
with its user's ratings like any other cell, which identifies the relevant pairs without changing their sums. Queries
are never paired with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from corate.kernels import tiles
from corate.kernels.arrays import coalesce_batches
from corate.kernels.tiles import PAIR_KEY_COLUMNS, CellBlock, SumSpecs

CENTERED_COLUMN = "centered"
# In addition to the pair columns, a link holds the query's ids and the user's centred rating of the pair's other item.
LINK_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "item_id": pa.int64(), CENTERED_COLUMN: pa.float64()}
)


def tile_links(tile: pa.Table, sums: SumSpecs) -> Iterator[pa.RecordBatch]:
    """Yield each co-rated pair with its sums, once for every query that it links to a rating."""
    schema = pa.unify_schemas([tiles.pair_schema(sums), LINK_SCHEMA])
    yield pa.RecordBatch.from_pylist([], schema)
    for loaders in tiles.iter_block_pair_loaders(tile, sums, CENTERED_COLUMN):
        if len(loaders) == 1:
            yield from _iter_links_with_sums(*loaders[0](), sums)
            continue
        totals = tiles.merge_partial_sums(
            (
                pairs
                for loader in loaders
                for pairs in _iter_corated_pair_sums(*loader(), sums)
            ),
            sums,
        )
        for links in coalesce_batches(
            links for loader in loaders for links in _iter_links_without_sums(*loader())
        ):
            joined = pa.table(links).join(
                totals, PAIR_KEY_COLUMNS, join_type="inner", use_threads=False
            )
            yield from joined.select(schema.names).to_batches()


def piece_sums(tile: pa.Table, sums: SumSpecs) -> Iterator[pa.RecordBatch]:
    """Compute ``tile_sums`` over the ratings only, ignoring query cells."""
    yield pa.RecordBatch.from_pylist([], tiles.pair_schema(sums))
    for loaders in tiles.iter_block_pair_loaders(tile, sums, CENTERED_COLUMN):
        yield from (
            pairs
            for loader in loaders
            for pairs in _iter_corated_pair_sums(*loader(), sums)
        )


def piece_links(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield all links, without sums, for a tile that holds a subset of the users. The pairs need not be co-rated."""
    yield pa.RecordBatch.from_pylist(
        [], pa.unify_schemas([tiles.pair_schema({}), LINK_SCHEMA])
    )
    for loaders in tiles.iter_block_pair_loaders(tile, {}, CENTERED_COLUMN):
        yield from (
            links for loader in loaders for links in _iter_links_without_sums(*loader())
        )


def _iter_links_with_sums(
    rows: CellBlock, columns: CellBlock, sums: SumSpecs
) -> Iterator[pa.RecordBatch]:
    for left, right, is_link in _iter_cell_pairs(rows, columns):
        pair_index, pairs = tiles.sum_products(rows, columns, left, right, sums)
        is_corated = np.zeros(len(pairs), bool)
        is_corated[pair_index[~is_link]] = True
        selected = np.flatnonzero(is_link & is_corated[pair_index])
        links = _links(rows, columns, left[selected], right[selected])
        links |= {name: pairs[name].take(pair_index[selected]) for name in sums}
        yield pa.record_batch(
            {
                name: links[name]
                for name in [*PAIR_KEY_COLUMNS, *sums, *LINK_SCHEMA.names]
            }
        )


def _iter_links_without_sums(
    rows: CellBlock, columns: CellBlock
) -> Iterator[pa.RecordBatch]:
    for left, right, is_link in _iter_cell_pairs(rows, columns):
        yield pa.record_batch(_links(rows, columns, left[is_link], right[is_link]))


def _iter_corated_pair_sums(
    rows: CellBlock, columns: CellBlock, sums: SumSpecs
) -> Iterator[pa.RecordBatch]:
    for left, right, is_link in _iter_cell_pairs(rows, columns):
        yield tiles.sum_products(rows, columns, left[~is_link], right[~is_link], sums)[
            1
        ]


def _iter_cell_pairs(
    rows: CellBlock, columns: CellBlock
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indexes of the row and column cells to multiply, and a mask of the pairs that include a query.

    Column cells are reordered with ratings before queries, so each row cell matches a contiguous range of ratings, and
    a rating also matches a contiguous range of queries.
    """
    is_row_query, is_column_query = (
        np.isnan(block.values[CENTERED_COLUMN]) for block in (rows, columns)
    )
    column_order = np.argsort(is_column_query, kind="stable")
    rating_offsets = np.append(0, np.cumsum(~is_column_query))
    cells, first, end = tiles.find_partner_ranges(rows, columns)
    first_rating = rating_offsets[first]
    n_ratings = rating_offsets[end] - rating_offsets[first]
    counts = np.concatenate(
        [n_ratings, np.where(is_row_query[cells], 0, end - first - n_ratings)]
    )
    starts = np.concatenate([first_rating, rating_offsets[-1] + first - first_rating])[
        counts > 0
    ]
    cells = np.tile(cells, 2)[counts > 0]
    counts = counts[counts > 0]
    for left, position in tiles.iter_index_chunks(rows, cells, starts, starts + counts):
        yield left, column_order[position], is_row_query[left] | (
            position >= rating_offsets[-1]
        )


def _links(
    rows: CellBlock, columns: CellBlock, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    left_id = rows.item_ids[rows.item[left]]
    right_id = columns.item_ids[columns.item[right]]
    left_rating = rows.values[CENTERED_COLUMN][left]
    right_rating = columns.values[CENTERED_COLUMN][right]
    return {
        "item_1_id": np.minimum(left_id, right_id),
        "item_2_id": np.maximum(left_id, right_id),
        "user_id": rows.user[left],
        "item_id": np.where(np.isnan(left_rating), left_id, right_id),
        CENTERED_COLUMN: np.fmax(left_rating, right_rating),
    }
