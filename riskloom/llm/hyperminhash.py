"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The first 8 bits of a hash select one of 256 buckets. Each bucket has a 16-bit register that encodes
its minimum hash as the number of leading zeros plus one, and the 10 bits after the leading one.
Zero marks an empty bucket. Functions take and return one row per set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from riskloom.llm.arrays import splitmix64

N_REGISTERS = 256
MANTISSA_BITS = 10
_BUCKET_BITS = 8
# The number of hash bits that a double can represent exactly.
_FRACTION_BITS = 53
# For each bucket, the order in which donor buckets are probed when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    splitmix64(np.arange(N_REGISTERS**2, dtype=np.uint64)).reshape(N_REGISTERS, -1),
    axis=0,
).astype(np.uint8)
_MARGIN_STDDEVS = 4.5
_MARGIN_REGISTERS = 2


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the registers of each set, given as a sorted array of unsigned 64-bit hashes."""
    hashes = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    register_ids = set_ids * N_REGISTERS + (hashes >> (64 - _BUCKET_BITS)).astype(
        np.int64
    )
    min_indices = np.flatnonzero(np.diff(register_ids, prepend=-1))
    fraction = (hashes[min_indices] << _BUCKET_BITS) >> (64 - _FRACTION_BITS)
    significand, bit_length = np.frexp(np.maximum(fraction, 1).astype(np.float64))
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(sets) * N_REGISTERS, np.uint16)
    registers[register_ids[min_indices]] = (
        _FRACTION_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(len(sets), N_REGISTERS)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``max_miss_rate`` for pairs at the threshold."""
    valid_widths = [
        width
        for width in range(1, N_REGISTERS + 1)
        if (1 - threshold**width) ** (N_REGISTERS // width) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH key per band of ``width`` registers."""
    n_bands = N_REGISTERS // width
    densified = _densify(registers)
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(width):
        keys = splitmix64(keys ^ densified[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of non-empty buckets that match, corrected for expected collisions."""
    n_matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    n_collisions = expected_collisions(left_sizes, right_sizes)
    return (n_matches - n_collisions) / np.count_nonzero(left | right, axis=1)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint, non-empty sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers an
    interval that the mantissa divides into equal bins, and two minima collide if they share a bin.
    """
    totals, inverse_indices = np.unique(left_sizes + right_sizes, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    tail_probs = np.exp(-np.outer(totals / N_REGISTERS, lower_bounds))
    mean_bin_width = (tail_probs * (1 - tail_probs) * lower_bounds).sum(
        axis=1
    ) / 2**MANTISSA_BITS
    return left_sizes * right_sizes * (mean_bin_width / totals)[inverse_indices]


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return False where the Jaccard estimate is below the threshold by more than its error margin.

    The non-empty buckets are a sample of the union, drawn without replacement.
    """
    n_nonempty = np.count_nonzero(left | right, axis=1)
    unsampled_fraction = np.maximum(
        1 - n_nonempty * (1 + threshold) / (left_sizes + right_sizes), 0
    )
    std_error = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / n_nonempty)
    margin = _MARGIN_STDDEVS * std_error + _MARGIN_REGISTERS / n_nonempty
    return estimate_jaccard(left, right, left_sizes, right_sizes) >= threshold - margin


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed random probe order.

    Short texts leave most buckets empty and would otherwise collide on all-empty bands. After
    densification, two sketches match in any register with probability equal to their Jaccard
    similarity (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing").
    """
    source_buckets = np.tile(np.arange(N_REGISTERS), (len(registers), 1))
    set_ids, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for donors in _DENSIFICATION_ORDER:
        source_buckets[set_ids, buckets] = donors[buckets]
        still_empty = registers[set_ids, donors[buckets]] == 0
        set_ids = set_ids[still_empty]
        buckets = buckets[still_empty]
    return (
        source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
    ).astype(np.uint64)
