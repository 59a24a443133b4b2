"""Cheap pre-filters that prune item pairs inside the task that computed them.

A filter may produce false positives but never false negatives. Spark applies the exact selection afterwards.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from corate.kernels.arrays import (
    ROWS_PER_LARGE_BATCH,
    encode,
    coalesce_batches,
    chunk_slices,
)

PairFilter = Callable[[pa.RecordBatch], np.ndarray]

# Larger than the final rounding step, so that all pairs that tie after rounding are kept.
_TIE_TOLERANCE = 2e-9
# Per-task state limits. Exceeding either flushes or resets the state, which only lets more pairs through.
MAX_BUFFERED_PAIRS = 1 << 22
MAX_PILES = 1 << 25


def screened(
    batches: Iterable[pa.RecordBatch], screen: PairFilter, mark_as: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Filter pairs with ``screen``, or keep all pairs and flag those that pass in the boolean column ``mark_as``.

    A stateful filter may get stricter as it sees more data, so retained pairs are buffered and filtered again.
    """
    if mark_as:
        return (
            pairs.append_column(mark_as, pa.array(screen(pairs)))
            for pairs in coalesce_batches(batches)
        )
    filtered = (pairs.filter(screen(pairs)) for pairs in coalesce_batches(batches))
    buffered = coalesce_batches(filtered, MAX_BUFFERED_PAIRS)
    rechunked = (
        batch[chunk]
        for batch in buffered
        for chunk in chunk_slices(len(batch), ROWS_PER_LARGE_BATCH)
    )
    return (pairs.filter(screen(pairs)) for pairs in rechunked)


def reaches(pairs: pa.RecordBatch, score: str, bar: float) -> np.ndarray:
    """Return a mask of pairs whose score is non-null and at least the threshold ``bar``, within the tie tolerance."""
    return pairs[score].to_numpy(zero_copy_only=False) >= bar - _TIE_TOLERANCE


def top_k_candidate_mask(
    pairs: pa.RecordBatch, score: str, k: int, null_as: float
) -> np.ndarray:
    """Apply ``TopKCandidateFilter`` to a single batch and return its mask."""
    return TopKCandidateFilter(score, k, null_as)(pairs)


class TopKCandidateFilter:
    """Rejects pairs that cannot be in the top ``k`` of either of their items, based on the batches seen so far.

    Each item's pairs are assigned to buckets (piles). The ``k``-th highest bucket maximum is a lower bound on the
    item's ``k``-th best score. The bucket depends only on the other item, so a pair seen twice counts once.
    """

    def __init__(self, score: str, k: int, null_as: float):
        self._score = score
        self._k = k
        self._null_as = null_as
        self._n_piles = 2 * k + 1
        self._forget()

    def __call__(self, pairs: pa.RecordBatch) -> np.ndarray:
        item_codes, item_ids = encode(
            np.concatenate(
                [pairs["item_1_id"].to_numpy(), pairs["item_2_id"].to_numpy()]
            )
        )
        if len(item_ids) * self._n_piles > MAX_PILES:
            return np.ones(len(pairs), dtype=bool)
        pair_codes = item_codes.reshape(2, -1)
        state_rows = self._rows(item_ids)
        scores = pairs[self._score].fill_null(self._null_as).to_numpy()
        maxima = self._maxima[state_rows]
        buckets = state_rows % self._n_piles
        # Thresholds from earlier batches reject most pairs. Those pairs cannot raise a threshold, so skip them.
        mask = self._reach_a_bar(maxima, pair_codes, scores)
        candidates = np.flatnonzero(mask)
        pair_codes = pair_codes.take(candidates, axis=1)
        scores = scores[candidates]
        scores_f32 = scores.astype(np.float32)
        for item, other_item in (pair_codes, pair_codes[::-1]):
            np.maximum.at(
                maxima.ravel(), item * self._n_piles + buckets[other_item], scores_f32
            )
        self._maxima[state_rows] = maxima
        mask[candidates] = self._reach_a_bar(maxima, pair_codes, scores)
        return mask

    def _reach_a_bar(
        self, maxima: np.ndarray, pair_codes: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        # Subtract one ULP to compensate for any upward rounding in the cast to float32.
        thresholds = np.nextafter(np.sort(maxima, axis=1)[:, -self._k], -np.inf).astype(
            np.float64
        )
        return (
            scores
            >= np.minimum(thresholds[pair_codes[0]], thresholds[pair_codes[1]])
            - _TIE_TOLERANCE
        )

    def _forget(self) -> None:
        self._item_ids, self._maxima = pd.Index([], np.int64), np.empty(
            (0, self._n_piles), np.float32
        )

    def _rows(self, item_ids: np.ndarray) -> np.ndarray:
        """Return the row indices in ``_maxima`` for distinct ``item_ids``, adding empty buckets for unseen items."""
        new_ids = item_ids[self._item_ids.get_indexer(item_ids) < 0]
        if self._maxima.size + len(new_ids) * self._n_piles > MAX_PILES:
            self._forget()
            new_ids = item_ids
        if len(new_ids):
            self._item_ids = pd.Index(np.concatenate([self._item_ids, new_ids]))
            self._maxima = np.pad(
                self._maxima, [(0, len(new_ids)), (0, 0)], constant_values=-np.inf
            )
        return self._item_ids.get_indexer(item_ids)
