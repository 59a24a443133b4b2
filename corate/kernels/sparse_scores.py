"""Top-k search between two tables of sparse vectors, using branch and bound.

Each row has an ``id``, a ``base`` and ``entries`` of ``key`` and ``value``. A pair's score is the sum of both bases and
the dot product over their shared keys. A query also has a ``depth`` (its k) and a ``level``; a target is eligible for
that query if ``above < level <= up_to``.

Similar targets are grouped into small leaves, whose minimum and maximum values bound their scores. A query visits
leaves in descending order of upper bound and stops once no remaining leaf can reach its top k.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corate.kernels.arrays import list_lengths, chunk_slices

LEAF_SIZE = 32
_SCORES_PER_CHUNK = 1 << 22
# Bound on the floating-point error from reordering a sum, relative to the magnitudes of its terms.
_SUM_TOLERANCE = 1e-14
# A score within this margin of the count threshold is returned as a match instead of being counted.
COUNT_MARGIN = 1e-9

RESULT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "level": pa.float64(),
        "match_id": pa.int64(),
        "n_counted": pa.int64(),
    }
)


class SearchConfig(NamedTuple):
    """Scores are ranked after rounding half up to ``digits``. If ``count_from`` is set, scores reaching it are also counted."""

    digits: int
    needs_shared_key: bool = True
    count_from: float | None = None


def find_top_candidates(
    queries: pa.Table, targets: pa.Table, config: SearchConfig
) -> pa.Table:
    """Return a superset of each query's top ``depth`` matches, regardless of how borderline scores round.

    Ties go to the smaller id. Counts are returned as rows with a null ``match_id``.
    """
    if not len(queries) or not len(targets):
        return RESULT_SCHEMA.empty_table()
    leaves, tables = _LeafIndex(targets), []
    for chunk in chunk_slices(len(queries), _SCORES_PER_CHUNK // leaves.ids.size):
        batch_search = _BatchSearch(queries[chunk], leaves, config)
        results = [(*batch_search.best(), None)]
        if config.count_from is not None:
            counts, borderline = batch_search.count(config.count_from)
            results += [
                (*borderline, None),
                (np.flatnonzero(counts), None, counts[counts > 0]),
            ]
        for query, *values in results:
            columns = [
                pa.nulls(len(query), pa.int64()) if column is None else column
                for column in values
            ]
            tables.append(
                pa.table(
                    [*queries[chunk].select(["id", "level"]).take(query), *columns],
                    schema=RESULT_SCHEMA,
                )
            )
    return pa.concat_tables(tables)


def _to_coo(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, key and value of every entry (COO format)."""
    keys, values = rows["entries"].combine_chunks().flatten().flatten()
    return (
        np.repeat(np.arange(len(rows)), list_lengths(rows["entries"])),
        keys.to_numpy(),
        values.to_numpy(),
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range numbers and indexes."""
    range_ids = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (stops - np.cumsum(stops - starts))[range_ids],
    )


class _LeafIndex:
    """Targets grouped into leaves of ``LEAF_SIZE``, with one value column per key in each leaf (NaN where absent)."""

    def __init__(self, targets: pa.Table):
        row, keys, values = _to_coo(targets)
        self.keys, key = np.unique(keys, return_inverse=True)
        ids = targets["id"].to_numpy()
        bases = targets["base"].to_numpy()
        position = np.argsort(self._similar_together(ids, bases, row, key, values))
        self.count = -(-len(ids) // LEAF_SIZE)

        def reshape_to_leaves(column: np.ndarray, fill_value: float) -> np.ndarray:
            padded = np.full(self.count * LEAF_SIZE, fill_value, column.dtype)
            padded[position] = column
            return padded.reshape(self.count, LEAF_SIZE)

        self.ids = reshape_to_leaves(ids, np.iinfo(np.int64).max)
        self.bases = reshape_to_leaves(bases, np.nan)
        self.above, self.up_to = (
            reshape_to_leaves(targets[name].to_numpy(), np.nan)
            for name in ("above", "up_to")
        )
        self.codes, column = np.unique(
            key * self.count + position[row] // LEAF_SIZE, return_inverse=True
        )
        self.columns = np.full((len(self.codes), LEAF_SIZE), np.nan)
        self.columns[column, position[row] % LEAF_SIZE] = values
        filled = np.nan_to_num(self.columns)
        self.low, self.high, self.is_full = (
            filled.min(axis=1),
            filled.max(axis=1),
            ~np.isnan(self.columns).any(axis=1),
        )
        self.first_ids = self.ids.min(axis=1)
        self.low_bases, self.high_bases = np.nanmin(self.bases, axis=1), np.nanmax(
            self.bases, axis=1
        )

    @staticmethod
    def _similar_together(ids, bases, row, key, values) -> np.ndarray:
        """Return indexes that sort rows by their three most frequent keys, then by those keys' quantized values."""
        order = np.lexsort((key, -np.bincount(key)[key], row))
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top_entries = order[rank < 3]
        slots = (rank[rank < 3], row[rank < 3])
        top_keys = np.full((3, len(ids)), -1)
        top_values = np.zeros((3, len(ids)))
        top_keys[slots], top_values[slots] = key[top_entries], values[top_entries]
        return np.lexsort(
            (
                ids,
                top_values[0],
                bases,
                *np.round(32 * (top_values + bases))[::-1],
                *top_keys[::-1],
            )
        )


class _BatchSearch:
    """Branch-and-bound search for a batch of queries, with precomputed score bounds for every leaf."""

    def __init__(self, queries: pa.Table, leaves: _LeafIndex, config: SearchConfig):
        self.leaves = leaves
        self.search = config
        self.shape = (len(queries), leaves.count)
        self.bases, self.levels, self.depths = (
            queries[name].to_numpy() for name in ("base", "level", "depth")
        )
        row, keys, values = _to_coo(queries)
        is_indexed = np.isin(keys, leaves.keys)
        row = row[is_indexed]
        self.key = np.searchsorted(leaves.keys, keys[is_indexed])
        self.values = values[is_indexed]
        self.starts = np.searchsorted(row, np.arange(len(queries) + 1))

        entry, column = _expand_ranges(
            *np.searchsorted(
                leaves.codes, [self.key * leaves.count, (self.key + 1) * leaves.count]
            )
        )
        cell = row[entry] * leaves.count + leaves.codes[column] % leaves.count

        def sum_per_leaf(terms: np.ndarray | None) -> np.ndarray:
            return np.bincount(cell, terms, len(queries) * leaves.count).reshape(
                self.shape
            )

        term_bounds = self.values[entry] * np.stack(
            [leaves.low[column], leaves.high[column]]
        )
        bases = self.bases[:, None]
        magnitudes = (
            np.abs(bases)
            + np.maximum(leaves.high_bases, -leaves.low_bases)
            + sum_per_leaf(np.abs(term_bounds).max(axis=0))
        )
        self.errors = _SUM_TOLERANCE * magnitudes
        self.ceilings = (
            bases
            + leaves.high_bases
            + sum_per_leaf(term_bounds.max(axis=0))
            + 2 * self.errors
        )
        self.floors = (
            bases
            + leaves.low_bases
            + sum_per_leaf(term_bounds.min(axis=0))
            - 2 * self.errors
        )
        if config.needs_shared_key:
            self.ceilings[sum_per_leaf(None) == 0] = np.nan
            self.floors[sum_per_leaf(leaves.is_full[column]) == 0] = np.nan

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indexes and target ids of the top-k candidates. Each round doubles the leaves visited."""
        upper_bounds = self._rounded(self.ceilings)
        by_id = np.argsort(self.leaves.first_ids)
        order = by_id[np.argsort(-upper_bounds[:, by_id], axis=1, kind="stable")]
        cutoffs = np.full(self.shape[0], -np.inf)
        cutoff_ids = np.zeros(self.shape[0], np.int64)

        def meets_cutoff(
            query: np.ndarray, rounded: np.ndarray, ids: np.ndarray
        ) -> np.ndarray:
            return (rounded > cutoffs[query]) | (
                (rounded == cutoffs[query]) & (ids <= cutoff_ids[query])
            )

        candidates, n_visited = (
            np.zeros(0, int),
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0),
        ), 0
        all_queries = np.arange(self.shape[0])[:, None]
        while n_visited < self.leaves.count:
            next_leaves = order[:, n_visited : 2 * n_visited + 1]
            n_visited = 2 * n_visited + 1
            active, offset = np.nonzero(
                meets_cutoff(
                    all_queries,
                    upper_bounds[all_queries, next_leaves],
                    self.leaves.first_ids[next_leaves],
                )
            )
            if not len(active):
                break
            chunks = [candidates]
            for query, ids, scores, errors in self._scores(
                active, next_leaves[active, offset]
            ):
                is_candidate = meets_cutoff(query, self._rounded(scores + errors), ids)
                chunks.append(
                    (
                        query[is_candidate],
                        ids[is_candidate],
                        scores[is_candidate],
                        errors[is_candidate],
                    )
                )
            query, ids, scores, errors = candidates = tuple(
                map(np.concatenate, zip(*chunks))
            )
            # A score may round either way, so set the cutoff from its lower bound and prune by its upper bound.
            lower_bounds = self._rounded(scores - errors)
            is_kth = (
                _rank_within_groups([query], [-lower_bounds, ids])
                == self.depths[query] - 1
            )
            cutoffs[query[is_kth]], cutoff_ids[query[is_kth]] = (
                lower_bounds[is_kth],
                ids[is_kth],
            )
            selected = np.flatnonzero(
                meets_cutoff(query, self._rounded(scores + errors), ids)
            )
            selected = selected[
                _rank_within_groups(
                    [query[selected], scores[selected]], [ids[selected]]
                )
                < self.depths[query[selected]]
            ]
            candidates = tuple(column[selected] for column in candidates)
        return candidates[:2]

    def count(
        self, threshold: float
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return each query's count of targets clearly above ``threshold``, and the borderline (query, target id) pairs."""
        levels = self.levels[:, None]
        is_eligible = (self.leaves.above.max(axis=1) < levels) & (
            levels <= self.leaves.up_to.min(axis=1)
        )
        all_above = is_eligible & (self.floors >= threshold + COUNT_MARGIN)
        counts = all_above.sum(axis=1) * LEAF_SIZE
        borderline = [(np.zeros(0, int), np.zeros(0, np.int64))]
        for query, ids, scores, _ in self._scores(
            *np.nonzero(~all_above & (self.ceilings >= threshold - COUNT_MARGIN))
        ):
            is_above = scores >= threshold + COUNT_MARGIN
            is_borderline = ~is_above & (scores >= threshold - COUNT_MARGIN)
            counts += np.bincount(query[is_above], minlength=len(counts))
            borderline.append((query[is_borderline], ids[is_borderline]))
        return counts, tuple(map(np.concatenate, zip(*borderline)))

    def _scores(
        self, queries: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query index, target id, score and error bound of each eligible target in the (query, leaf) pairs."""
        targets = self.leaves
        n_terms = np.cumsum(np.diff(self.starts)[queries] + 1) * LEAF_SIZE
        split_points = np.flatnonzero(np.diff(n_terms // (_SCORES_PER_CHUNK >> 4))) + 1
        for query, leaf in zip(
            np.split(queries, split_points), np.split(leaves, split_points)
        ):
            pair, entry = _expand_ranges(self.starts[query], self.starts[query + 1])
            codes = self.key[entry] * targets.count + leaf[pair]
            column = np.searchsorted(targets.codes, codes).clip(
                max=len(targets.codes) - 1
            )
            is_shared = targets.codes[column] == codes
            terms = (
                self.values[entry[is_shared], None] * targets.columns[column[is_shared]]
            )
            is_present = ~np.isnan(terms)
            cells = (pair[is_shared, None] * LEAF_SIZE + np.arange(LEAF_SIZE))[
                is_present
            ]
            size = len(query) * LEAF_SIZE
            sums = np.bincount(cells, terms[is_present], size).reshape(-1, LEAF_SIZE)
            levels = self.levels[query, None]
            is_eligible = (targets.above[leaf] < levels) & (
                levels <= targets.up_to[leaf]
            )
            if self.search.needs_shared_key:
                is_eligible &= (
                    np.bincount(cells, minlength=size).reshape(-1, LEAF_SIZE) > 0
                )
            pair = np.nonzero(is_eligible)[0]
            scores = (self.bases[query, None] + targets.bases[leaf] + sums)[is_eligible]
            yield query[pair], targets.ids[leaf][is_eligible], scores, self.errors[
                query, leaf
            ][pair]

    def _rounded(self, scores: np.ndarray) -> np.ndarray:
        return np.floor(scores * 10.0**self.search.digits + 0.5)


def _rank_within_groups(
    groups: list[np.ndarray], order: list[np.ndarray]
) -> np.ndarray:
    """Return each row's zero-based row number, partitioned by ``groups`` and sorted by ``order``."""
    sorted_rows = np.lexsort([*groups, *order][::-1])
    is_group_start = np.zeros(len(sorted_rows), bool)
    for column in groups:
        is_group_start[1:] |= np.diff(column[sorted_rows]) != 0
    positions = np.arange(len(sorted_rows))
    ranks = np.empty(len(sorted_rows), int)
    ranks[sorted_rows] = positions - np.maximum.accumulate(positions * is_group_start)
    return ranks
