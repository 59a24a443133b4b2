"""Compute item scores for one partition of users as a sparse matrix product; see ``corate.plans.lanes``.

Scores are returned unrounded. Where a score may round either way, its lower bound sets the cutoff and its upper bound
is used for pruning, so Spark can round and rank the remaining scores with the same result as if none were pruned.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.kernels.arrays import encode
from corate.kernels.bundles import deserialize_bundles

PRODUCTS_PER_CHUNK = 1 << 16

_ID, _NUMBER = pa.int64(), pa.float64()
# Input tables of a partition. A link with a null similarity excludes its item. The first ``reach`` items in ``blanks``
# are a user's default candidates, which are scored even if they share no neighbour with the user.
TABLE_SCHEMAS = {
    "users": pa.schema(
        {
            "user_id": _ID,
            "average_rating": _NUMBER,
            "depth": _ID,
            "threshold": _NUMBER,
            "reach": _ID,
        }
    ),
    "opinions": pa.schema({"user_id": _ID, "neighbor_id": _ID, "centered": _NUMBER}),
    "links": pa.schema(
        {
            "neighbor_id": _ID,
            "item_id": _ID,
            "similarity": _NUMBER,
            "similarity_sum": _NUMBER,
        }
    ),
    "blanks": pa.schema({"position": _ID, "item_id": _ID, "similarity_sum": _NUMBER}),
}
SCORES_SCHEMA = pa.schema({"user_id": _ID, "item_id": _ID, "score": _NUMBER})
AUDIENCES_SCHEMA = SCORES_SCHEMA.append(pa.field("n_users", _ID))


class _IndexedEntries(NamedTuple):
    """Ratings or similarity links in COO format. ``own`` is the user or item index, ``neighbor`` the neighbour index."""

    own: np.ndarray
    neighbor: np.ndarray
    value: np.ndarray


class ScoringPartition:
    """The deserialized inputs of one partition. Scores are ranked after rounding to ``digits``; ties go to the smaller id."""

    def __init__(self, bundle_table: pa.Table, digits: int):
        users = _columns(bundle_table, "users", in_order=True)
        self._scale = 10.0**digits
        self._user_ids, self._means, self._depths, thresholds, self._reach = users
        self._thresholds = np.where(np.isnan(thresholds), -np.inf, thresholds)
        rating_users, rated_items, centered = _columns(bundle_table, "opinions")
        neighbors, items, similarities, divisors = _columns(bundle_table, "links")
        _, default_items, default_divisors = _columns(
            bundle_table, "blanks", in_order=True
        )

        item, self._item_ids = encode(np.concatenate([items, default_items]), sort=True)
        item, self._blanks = np.split(item.astype(np.int32), [len(items)])
        self._divisors = np.empty(len(self._item_ids))
        self._divisors[item], self._divisors[self._blanks] = divisors, default_divisors
        rated_items, neighbors = np.split(
            encode(np.concatenate([rated_items, neighbors]))[0].astype(np.int32),
            [len(rated_items)],
        )
        self._opinions = _IndexedEntries(
            np.searchsorted(self._user_ids, rating_users).astype(np.int32),
            rated_items,
            centered,
        )
        self._links = _IndexedEntries(item, neighbors, similarities)

    def leading(self) -> Iterator[pa.RecordBatch]:
        """Yield a superset of each user's top ``depth`` scores that reach the user's ``threshold``. Nulls rank first."""
        for user, item, weighted_sum in _iter_sparse_products(
            self._opinions, self._links, self._reach, self._blanks
        ):
            user, item, score = self._scores(user, item, weighted_sum)
            mask = self._may_lead(user, item, score, self._depths[user])
            scores = pa.array(score[mask], mask=self._divisors[item[mask]] == 0)
            yield pa.record_batch(
                [self._user_ids[user[mask]], self._item_ids[item[mask]], scores],
                schema=SCORES_SCHEMA,
            )

    def keenest(self) -> Iterator[pa.RecordBatch]:
        """Yield a superset of each item's top ``depth`` scores, plus all scores within rounding of the threshold.

        ``n_users`` is the number of users a row represents. It is 1, except that one of each item's top rows also
        counts the pruned users, whose scores are clearly above the threshold.
        """
        zero_limits = np.zeros(len(self._item_ids), np.int64)
        for item, user, weighted_sum in _iter_sparse_products(
            self._links, self._opinions, zero_limits, self._blanks
        ):
            user, item, score = self._scores(user, item, weighted_sum)
            is_above = score >= self._thresholds[user] + 1 / self._scale
            mask = ~is_above
            mask[is_above] = self._may_lead(
                *(array[is_above] for array in (item, user, score, self._depths[user]))
            )
            top_rows = np.flatnonzero(mask & is_above)
            n_users = 1 + np.bincount(
                top_rows[np.searchsorted(item[top_rows], item[~mask])],
                minlength=len(item),
            )
            columns = [
                self._user_ids[user[mask]],
                self._item_ids[item[mask]],
                score[mask],
                n_users[mask],
            ]
            yield pa.record_batch(columns, schema=AUDIENCES_SCHEMA)

    def _scores(
        self, user: np.ndarray, item: np.ndarray, weighted_sum: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs that may reach their user's threshold, with their scores. Undefined scores are infinite."""
        divisors = self._divisors[item]
        score = self._means[user] + np.divide(
            weighted_sum, divisors, out=np.full(len(item), np.inf), where=divisors != 0
        )
        mask = score >= self._thresholds[user] - 1 / self._scale
        return user[mask], item[mask], score[mask]

    def _may_lead(
        self,
        group: np.ndarray,
        member: np.ndarray,
        score: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the scores that may be in their group's top ``depth``. Inputs must be sorted by group and member."""
        scaled = score * self._scale
        low, high = (
            np.floor(scaled * (1 + direction * np.sign(scaled) * 1e-14) + 0.5)
            for direction in (-1, 1)
        )
        order = np.lexsort((-low, group))
        sizes = np.diff(np.flatnonzero(np.diff(group, prepend=-1, append=-1)))
        kth = order[
            np.repeat(np.cumsum(sizes) - sizes, sizes)
            + np.minimum(depth, np.repeat(sizes, sizes))
            - 1
        ]
        return (high > low[kth]) | ((high == low[kth]) & (member <= member[kth]))


def _columns(
    bundle_table: pa.Table, table_name: str, in_order: bool = False
) -> list[np.ndarray]:
    """Deserialize the columns of one table in ``TABLE_SCHEMAS``, sorted by the first column if ``in_order`` is set."""
    bundles = bundle_table["bundle"].filter(pc.equal(bundle_table["table"], table_name))
    rows = (
        deserialize_bundles(bundles)
        if len(bundles)
        else TABLE_SCHEMAS[table_name].empty_table()
    )
    return [
        column.to_numpy()
        for column in (rows.sort_by(rows.column_names[0]) if in_order else rows).columns
    ]


def _iter_sparse_products(
    rows: _IndexedEntries,
    columns: _IndexedEntries,
    default_limits: np.ndarray,
    default_columns: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the sorted (row, column) pairs that share a neighbour, with their dot products, in chunks of whole rows.

    Each row is also paired with the first ``default_limits[row]`` of ``default_columns``. Pairs that involve a null
    value are dropped.
    """
    by_row = np.argsort(rows.own)
    by_neighbor = np.argsort(columns.neighbor)
    column = columns.own[by_neighbor]
    column_value = columns.value[by_neighbor]
    neighbor_counts = np.bincount(
        columns.neighbor, minlength=rows.neighbor.max(initial=0) + 1
    )
    neighbor_offsets = np.cumsum(neighbor_counts) - neighbor_counts
    row_offsets = np.append(
        0, np.cumsum(np.bincount(rows.own, minlength=len(default_limits)))
    )
    chunk_ids = (
        np.cumsum(
            np.bincount(rows.own, neighbor_counts[rows.neighbor], len(default_limits))
            + default_limits
        )
        // PRODUCTS_PER_CHUNK
    )
    for start, stop in pairwise(
        np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    ):
        row, neighbor, value = (
            array[by_row[row_offsets[start] : row_offsets[stop]]] for array in rows
        )
        counts = neighbor_counts[neighbor]
        n_defaults = default_limits[start:stop]
        positions = _concat_ranges(neighbor_offsets[neighbor], counts)
        matched_keys = np.repeat(row.astype(np.int64) << 32, counts) | column[positions]
        default_keys = (
            np.repeat(np.arange(start, stop) << 32, n_defaults)
            | default_columns[_concat_ranges(0, n_defaults)]
        )
        pair_keys, pair_index = np.unique(
            np.concatenate([matched_keys, default_keys]), return_inverse=True
        )
        sums = np.bincount(
            pair_index[: len(matched_keys)],
            np.repeat(value, counts) * column_value[positions],
            len(pair_keys),
        )
        is_valid = ~np.isnan(sums)
        yield pair_keys[is_valid] >> 32, pair_keys[is_valid] & 0xFFFFFFFF, sums[
            is_valid
        ]


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
