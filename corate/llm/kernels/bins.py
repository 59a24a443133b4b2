"""Bin packing using the bin completion algorithm (Korf, 2002 and 2003). A bin is a tuple of item lengths."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, takewhile

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins, free_space = [], []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(free_space, (length, 0))
        remaining, bin_idx = (
            free_space.pop(pos) if pos < len(free_space) else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(length)
        insort(free_space, (remaining - length, bin_idx))
    return list(map(tuple, bins))


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    The space left by an item longer than half the capacity counts as waste unless smaller items can fill it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    free_space = np.where(2 * sizes < capacity, counts[::-1] * sizes, 0)
    waste = max(0, int((np.cumsum(free_space) - np.cumsum(counts * sizes)).max()))
    return -(-(sum(lengths) + waste) // capacity)


def search_bin_completion(
    lengths: list[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Run a branch-and-bound search for a packing with fewer bins than best-fit decreasing.

    Each level completes the bin containing the longest remaining item. A branch is pruned once it wastes too much space
    to beat the incumbent. Each step evaluates one completion. The result is optimal unless ``max_steps`` is exhausted,
    in which case the best packing found so far is returned.
    """
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    if len(best) == lower_bound:
        return best
    total = sum(lengths)
    unpacked = _UnpackedLengths(
        lengths, capacity, ((len(best) - 1) * capacity - total) // len(best), max_steps
    )
    path = []
    branches = [unpacked.branches()]
    waste = 0
    while branches and len(best) > lower_bound and unpacked.steps_left > 0:
        min_load = capacity - ((len(best) - 1) * capacity - total - waste)
        candidates = takewhile(
            lambda items: sum(items) >= min(min_load, capacity - unpacked.fair_waste),
            branches[-1],
        )
        completion = (
            next((items for items in candidates if sum(items) >= min_load), None)
            if min_load <= capacity
            else None
        )
        if completion is None:
            branches.pop()
            if path:
                waste -= capacity - sum(path[-1])
                unpacked.change(path.pop(), 1)
            continue
        path.append(completion)
        waste += capacity - sum(completion)
        unpacked.change(completion, -1)
        if not unpacked.present:
            best = list(path)
        branches.append(unpacked.branches())
    return best


class _UnpackedLengths:
    """Multiset of the item lengths not yet packed. Sets of lengths and subset sums are stored as integer bitsets.

    ``fair_waste`` is the per-bin waste budget: the space every bin could leave unused while still beating best fit.
    """

    def __init__(
        self, lengths: list[int], capacity: int, fair_waste: int, max_steps: int
    ):
        self.capacity = capacity
        self.fair_waste = fair_waste
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.change(lengths, 1)

    def change(self, lengths: Bin | list[int], delta: int) -> None:
        for length in lengths:
            self.counts[length] += delta
            self.present = (
                self.present | 1 << length
                if self.counts[length]
                else self.present & ~(1 << length)
            )

    def branches(self) -> Iterator[Bin]:
        """Iterate over ``_fillings``, retaining its tables only if the search backtracks for a second completion."""
        return chain(
            list(islice(self._fillings(), 1)), islice(self._fillings(), 1, None)
        )

    def _fillings(self) -> Iterator[Bin]:
        """Yield the undominated bin completions containing the longest item, in ``_subsets`` order."""
        if not self.present:
            return
        longest = self.present.bit_length() - 1
        for subset in self._subsets(longest):
            self.steps_left -= 1
            if self.steps_left < 0:
                return
            if not self._is_dominated(longest, subset):
                yield (longest, *subset)

    def _subsets(self, longest: int) -> Iterator[Bin]:
        """Yield every subset of items that fits in a bin with the longest item.

        Subsets within the waste budget come first, ordered to save short items for later bins. The rest follow in
        descending order of their sum.
        """
        remaining = self.capacity - longest
        min_fill = max(remaining - self.fair_waste, 1)
        # subset_sums[i] is the bitset of sums reachable with the first i choices.
        choices, subset_sums = [], [1]

        def iter_subsets_ending_at(i: int, target: int) -> Iterator[Bin]:
            length, available = choices[i]
            for n in range(1, min(available, target // length) + 1):
                if subset_sums[i] >> target - n * length & 1:
                    yield from (
                        prefix + (length,) * n
                        for prefix in iter_subsets_with_sum(target - n * length, i)
                    )

        def iter_subsets_with_sum(target: int, n_choices: int) -> Iterator[Bin]:
            if not target:
                return iter([()])
            first = (
                bisect_left(
                    subset_sums,
                    1,
                    hi=n_choices + 1,
                    key=lambda reachable: reachable >> target & 1,
                )
                - 1
            )
            return chain.from_iterable(
                iter_subsets_ending_at(i, target) for i in range(first, n_choices)
            )

        capacity_mask = (2 << remaining) - 1
        for length in range(min(remaining, longest), 0, -1):
            if available := min(
                self.counts[length] - (length == longest), remaining // length
            ):
                reachable = subset_sums[-1]
                for _ in range(available):
                    reachable |= reachable << length & capacity_mask
                choices.append((length, available))
                subset_sums.append(reachable)
                for target in range(reachable.bit_length() - 1, min_fill - 1, -1):
                    yield from iter_subsets_ending_at(len(choices) - 1, target)
        for target in range(min_fill - 1, -1, -1):
            if subset_sums[-1] >> target & 1:
                yield from iter_subsets_with_sum(target, len(choices))

    def _is_dominated(self, longest: int, subset: Bin) -> bool:
        """Check whether an excluded item could be added or swapped in without exceeding the bin's capacity.

        A swap replaces either one shorter item or several items whose total length is at most that of the new item.
        """
        excluded = self.present
        for length, n_used in Counter((longest, *subset)).items():
            if n_used == self.counts[length]:
                excluded &= ~(1 << length)
        single_sums, multi_sums = 0, 0
        for length in subset:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        slack = self.capacity - longest - sum(subset)
        improving_lengths = (1 | single_sums | multi_sums) << 1 if slack else 0
        covered = 1
        while covered < slack:
            improving_lengths |= improving_lengths << min(covered, slack - covered)
            covered *= 2
        return bool(excluded & (multi_sums | improving_lengths))
