"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

Each shingle is hashed into one of 256 buckets. A 16-bit *register* stores the bucket's minimum hash in
floating-point form: the number of leading zeros and the ten mantissa bits after the first set bit.

    1 bit: borrowed | 5 bits: leading zeros | 10 bits: mantissa

Sketches are densified: each empty bucket borrows the register of the first non-empty bucket in its own
fixed random probe order. Any register then matches between two sets with probability equal to their
Jaccard similarity, so LSH banding also works for short texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spate.kernels.ragged import sizes_to_offsets, concat_ranges, run_start_mask
from spate.llm.arrays import NgramHasher, mix64, split_words

NUM_BUCKETS = 256
REGISTER_DTYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
_MOST_ZEROS = 31
_BORROWED = 1 << 15
_VALUE_BITS = 52
# Fraction of pairs exactly at the threshold that LSH banding may miss; the rate is lower above it.
_FALSE_NEGATIVE_RATE = 1e-5
_ESTIMATE_DEVIATIONS = 5


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets into them.

    ASCII letters are lowercased first. A text shorter than ``width`` words is one shingle; one without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = sizes_to_offsets(counts)
    shingles = NgramHasher(words.hashes())(
        starts, starts + np.repeat(np.minimum(n_words, width), counts)
    )
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per shingle set."""
    sizes = np.diff(offsets)
    empty_sentinel = 1 << _VALUE_BITS
    min_hashes = np.full((len(sizes), NUM_BUCKETS), empty_sentinel)
    flat_indices = np.repeat(np.arange(len(sizes)) * NUM_BUCKETS, sizes) + (
        shingles % NUM_BUCKETS
    ).astype(np.int64)
    np.minimum.at(
        min_hashes.ravel(),
        flat_indices,
        (shingles >> 64 - _VALUE_BITS).astype(np.int64),
    )
    fraction, exponent = np.frexp(np.maximum(min_hashes, 1) / empty_sentinel)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = (
        np.clip(-exponent, 0, _MOST_ZEROS) << _MANTISSA_BITS | mantissa
    ).astype(REGISTER_DTYPE)

    is_filled = min_hashes < empty_sentinel
    probe_order = np.argsort(
        mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        ),
        axis=0,
    )
    row, bucket = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for probe in probe_order:
        if not len(row):
            break
        found = is_filled[row, probe[bucket]]
        registers[row[found], bucket[found]] = (
            registers[row[found], probe[bucket[found]]] | _BORROWED
        )
        row, bucket = row[~found], bucket[~found]
    return registers


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several others, correcting for random collisions."""
    is_filled = registers < _BORROWED
    n_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_filled = np.count_nonzero((other_registers < _BORROWED) | is_filled, axis=1)
    collisions = expected_collisions(size, other_sizes)
    return (n_matches - collisions) / (n_filled - collisions)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed, with the bucket's load as its rate. Two minima
    collide when they fall in the same mantissa step, and steps have equal width within each octave.
    """
    load = size / NUM_BUCKETS
    other_loads = other_sizes[:, None] / NUM_BUCKETS
    total_load = load + other_loads
    octaves = 0.5 ** np.arange(1, _MOST_ZEROS + 2)
    survival = np.exp(-total_load * octaves)
    return NUM_BUCKETS * (
        load
        * other_loads
        / total_load
        * (survival - survival**2)
        * octaves
        / 2**_MANTISSA_BITS
    ).sum(axis=1)


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate at ``threshold`` within the limit."""
    too_wide = (
        width
        for width in range(2, NUM_BUCKETS + 1)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) > _FALSE_NEGATIVE_RATE
    )
    return next(too_wide, NUM_BUCKETS + 1) - 1


def min_jaccard_estimate(threshold: float) -> float:
    """Return the estimate below which the true similarity is almost certainly less than ``threshold``."""
    return (
        threshold
        - _ESTIMATE_DEVIATIONS * math.sqrt(threshold * (1 - threshold) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )
