"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The top bits of a shingle's hash select a bucket. Each bucket's 16-bit register encodes its minimum hash as a small
float: five bits for the leading-zero count and ten for the bits after the leading one. Sketches are densified so that
LSH banding also works on short texts: an empty bucket copies a non-empty one, chosen in an order shared by all sets.
The register's top bit flags a copied value.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.llm.kernels.ragged import (
    run_start_mask,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from corate.llm.kernels.words import ngram_hashes, mix64, split_words

BUCKET_BITS = 8
ZERO_COUNT_BITS = 5
MANTISSA_BITS = 10
N_REGISTERS = 1 << BUCKET_BITS
BORROWED_FLAG = np.uint16(1 << ZERO_COUNT_BITS + MANTISSA_BITS)
# Prune a pair on its estimated similarity only if that is this many standard deviations below the threshold.
MARGIN_STDDEVS = 5


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes and their offsets.

    A non-empty text with fewer than ``width`` words is padded to a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = ngram_hashes(padded, width)[
        concat_ranges(padded_offsets[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = run_start_mask(shingles, parent_indices(offsets))
    return shingles[is_distinct], lengths_to_offsets(list_sums(is_distinct, offsets))


def sketch(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per sorted shingle set. An empty set produces all zeros."""
    suffix_bits = 64 - BUCKET_BITS
    register_idx = parent_indices(offsets) * N_REGISTERS + (
        shingles >> suffix_bits
    ).view(np.int64)
    is_bucket_min = run_start_mask(register_idx)
    mantissa, exponent = np.frexp(
        (shingles[is_bucket_min] & (1 << suffix_bits) - 1 | 1).astype(np.float64)
    )
    zero_counts = np.clip(suffix_bits - exponent + 1, 1, (1 << ZERO_COUNT_BITS) - 1)
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), np.uint16)
    registers.flat[register_idx[is_bucket_min]] = zero_counts << MANTISSA_BITS | (
        (2 * mantissa - 1) * (1 << MANTISSA_BITS)
    ).astype(int)
    return _fill_empty_buckets(registers)


def _fill_empty_buckets(registers: np.ndarray) -> np.ndarray:
    priorities = (
        mix64(np.arange(1, N_REGISTERS**2 + 1, dtype=np.uint64)) >> 32
    ).astype(np.uint32)
    # Entry [source, target] packs the source bucket's priority into the high bits and its index into the low bits.
    source_keys = (
        priorities.reshape(N_REGISTERS, -1) << BUCKET_BITS
        | np.arange(N_REGISTERS, dtype=np.uint32)[:, None]
    )
    for row_idx in np.flatnonzero(registers.any(axis=1) & ~registers.all(axis=1)):
        row = registers[row_idx]
        is_empty = row == 0
        row[is_empty] = (
            row[source_keys[~is_empty].min(axis=0)[is_empty] % N_REGISTERS]
            | BORROWED_FLAG
        )
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
):
    """Return the estimated Jaccard similarity of each pair of non-empty sets and the number of buckets used.

    Different minimum hashes can round to the same register value, so the expected number of collisions for sets of
    these sizes is subtracted from the count of matching registers.
    """
    n_used = np.count_nonzero((left & right) < BORROWED_FLAG, axis=1)
    n_equal = np.count_nonzero((left == right) & (left < BORROWED_FLAG), axis=1)
    load_factor = (n_left + n_right) / N_REGISTERS
    left_fraction = n_left / (n_left + n_right)
    relative_step = 1 / (2 * np.log(2) * (1 << MANTISSA_BITS))
    n_collisions = (
        N_REGISTERS
        * relative_step
        * left_fraction
        * (1 - left_fraction)
        * (1 - np.exp(-load_factor) * (1 + load_factor))
    )
    return (n_equal - n_collisions) / n_used, n_used


def may_reach_threshold(
    left: np.ndarray,
    right: np.ndarray,
    n_left: np.ndarray,
    n_right: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return a mask of the pairs whose set sizes and sketches allow a Jaccard similarity of ``threshold_pct``."""
    threshold = threshold_pct / 100
    estimate, n_used = estimate_jaccard(left, right, n_left, n_right)
    # Buckets sample the union without replacement, so the estimate for small sets is nearly exact.
    finite_population_correction = np.maximum(
        1 - n_used * (1 + threshold) / (n_left + n_right), 0
    )
    margin = (
        MARGIN_STDDEVS
        * np.sqrt(threshold * (1 - threshold) * finite_population_correction / n_used)
        + 1 / n_used
    )
    passes_size_filter = 100 * np.minimum(
        n_left, n_right
    ) >= threshold_pct * np.maximum(n_left, n_right)
    return passes_size_filter & (estimate >= threshold - margin)


def first_matching_band(
    left: np.ndarray, right: np.ndarray, band_width: int
) -> np.ndarray:
    """Return the index of the first matching LSH band for each pair of sketches. Every pair must have a match."""
    n_bands = N_REGISTERS // band_width
    matches = (left == right)[:, : n_bands * band_width]
    return matches.reshape(len(left), n_bands, band_width).all(axis=2).argmax(axis=1)
