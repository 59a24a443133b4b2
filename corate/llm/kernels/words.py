"""Vectorized word splitting and 64-bit hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corate.llm.kernels.ragged import (
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    unpack,
)

# Constants from the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def passage(self, start: int, stop: int) -> bytes:
        """Return the words from ``start`` to ``stop`` (exclusive), including the whitespace between them."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()


def split_words(texts: pa.Array) -> WordSpans:
    """Split on ASCII whitespace, like ``bytes.split``. A null text has no words."""
    data, byte_offsets = unpack(texts)
    starts, ends = find_true_runs(
        (data != 0x20) & (data - np.uint8(0x09) > 4), byte_offsets
    )
    return WordSpans(data, starts, ends, np.searchsorted(starts, byte_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _GOLDEN
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) // 8
    block_idx = concat_ranges(1, n_extra_blocks)
    block_starts = np.repeat(starts[long_idx], n_extra_blocks) + 8 * block_idx
    extra_blocks = (
        blocks[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_idx], n_extra_blocks) - block_starts, 8)
        ]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(extra_blocks) + block_idx.view(np.uint64) * _GOLDEN),
        lengths_to_offsets(n_extra_blocks)[:-1],
    )
    return mix64(hashes)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` values, indexed by start. The caller must skip those that cross text boundaries."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:n_ngrams].copy()
    for shift in range(1, width):
        ngrams *= _GOLDEN
        ngrams += hashes[shift : shift + n_ngrams]
    return mix64(ngrams)


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the ``ngram_hashes`` value for each start and width. Prefix sums make the cost independent of width."""
    inverse = np.uint64(pow(int(_GOLDEN), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), factor)) for factor in (_GOLDEN, inverse)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * inverse_powers))
    stops = starts + widths
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * powers[stops - 1])


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, indexed by start."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a sorted array. Return a membership mask and indices, which are valid only for matches."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[indices] == values, indices
