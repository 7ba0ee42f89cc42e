"""NumPy views of Arrow batches for vectorized text processing without per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spate.kernels.ragged import sizes_to_offsets, concat_ranges, run_start_mask

# Lookup table of word bytes: everything except space and the control characters from tab to carriage return.
NON_WHITESPACE_BYTES = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if set."""
        lengths = (
            self.stops - self.starts
            if max_bytes is None
            else np.minimum(self.stops - self.starts, max_bytes)
        )
        u64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        hashes = mix64(
            u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = (
            u64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + offsets.astype(np.uint64))
        )
        return mix64(hashes)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class NgramHasher:
    """Hashes any word n-gram in constant time using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray, base: int = GOLDEN_GAMMA):
        size = len(word_hashes) + 1
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            word_hashes * np.full(size - 1, base, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(size, pow(base, -1, 2**64), np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._unshift[starts])


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_BYTES
) -> WordSpans:
    """Split non-null texts into words, defined as maximal runs of the bytes selected by ``word_byte_mask``."""
    data, offsets = to_byte_buffer(texts)
    in_word = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, stops, np.searchsorted(starts, offsets))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a flat byte buffer and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(
    sizes: np.ndarray, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Group rows into slices of about ``target_bytes`` to bound a task's memory usage. Rows are never split."""
    slice_ids = sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // target_bytes
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(sizes)]
        )
    )


def slice_by_length(
    values: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the byte lengths of a string or binary array."""
    return slice_by_size(pc.binary_length(values).to_numpy(), target_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
