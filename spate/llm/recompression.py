"""Recompression of word sequences, used to assign identical text windows the same anchor symbol.

Each level first collapses every run of equal symbols into one symbol. It then partitions the alphabet
into left and right symbols and merges every adjacent left-right pair into a new symbol
(Jez, "Recompression: a simple and powerful technique for word equations", 2016). A new symbol's
``name`` is a hash of its components, and one bit of that hash determines its side. Names are therefore
consistent across tasks, and no shuffle is needed between levels.

Identical passages compress identically except near their boundaries. To make this precise, each symbol
tracks its *context*: the span of words that determined it. Any text containing that span produces the
same symbol at the same position within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spate.kernels.ragged import run_start_mask
from spate.llm.arrays import GOLDEN_GAMMA, mix64

_NUM_LEVELS = 4
# A symbol with this many words is selective enough; beyond that, prefer the anchor that covers more windows.
_SUFFICIENT_WORDS = 4


class Symbols(NamedTuple):
    """Columnar symbols, each spanning the words ``start:stop`` with context ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at ``indices``."""
        return Symbols(*(column.take(indices) for column in self))


def choose_anchors(words: np.ndarray, window: int) -> tuple[Symbols, np.ndarray]:
    """Return the symbols for a sequence of word hashes, and the anchor index of the window starting at each word.

    A window's anchor is the highest-scoring symbol whose context fits inside it, so it depends only on
    the window's words. The index is -1 if no symbol qualifies, for example inside a long run.
    """
    symbols = Symbols(*map(np.concatenate, zip(*_generate_symbols(words))))
    symbols = symbols.take(np.flatnonzero(symbols.high - symbols.low <= window))
    window_counts = window + 1 - (symbols.high - symbols.low)
    scores = (
        np.minimum(symbols.stop - symbols.start, _SUFFICIENT_WORDS).astype(np.int64)
        * (window + 1)
        + window_counts
    )
    packed_scores = scores << 32 | np.arange(len(scores))
    # Reverse sparse table: each symbol's range of windows is written as two overlapping power-of-two
    # ranges, then maxima are pushed down level by level. The table is left-padded by ``window`` positions.
    table = np.full((window.bit_length(), len(words) + 2 * window), -1)
    range_levels = np.log2(window_counts).astype(np.int32)
    range_ends = range_levels * table.shape[1] + symbols.low + window + 1
    np.maximum.at(table.ravel(), range_ends - window_counts, packed_scores)
    np.maximum.at(table.ravel(), range_ends - (1 << range_levels), packed_scores)
    for level in range(len(table) - 1, 0, -1):
        half, lower_row = 1 << level - 1, table[level - 1]
        np.maximum(lower_row, table[level], out=lower_row)
        np.maximum(lower_row[half:], table[level, :-half], out=lower_row[half:])
    return symbols, table[0, window : window + len(words)].astype(np.int32)


def _generate_symbols(words: np.ndarray) -> Iterator[Symbols]:
    """Yield the run and pair symbols created at each level."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    for level in range(_NUM_LEVELS):
        symbols, new_indices = _compress_runs(symbols, words)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, level)
        yield symbols.take(new_indices)


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of equal symbols, and return the result with the indices of the new symbols.

    One adjacent word of context usually proves that a neighbour differs; otherwise the context is
    extended to include the neighbour's.
    """
    name = symbols.name
    start = symbols.start
    stop = symbols.stop
    low = np.minimum(symbols.low, start - 1)
    high = np.maximum(symbols.high, stop + 1)
    first_word = words.take(start)
    last_word = words.take(stop - 1)
    same_last = np.flatnonzero(last_word[1:] == last_word[:-1])
    same_first = np.flatnonzero(first_word[1:] == first_word[:-1])
    for current, neighbour in (
        (same_last + 1, same_last),
        (same_first, same_first + 1),
    ):
        low[current], high[current] = (
            np.minimum(low[current], symbols.low[neighbour]),
            np.maximum(high[current], symbols.high[neighbour]),
        )

    is_run_start = run_start_mask(name)
    runs = Symbols(name, start, stop, low, high).take(np.flatnonzero(is_run_start))
    repeats = np.flatnonzero(~is_run_start)
    run_indices = repeats - np.arange(1, len(repeats) + 1)
    np.maximum.at(runs.stop, run_indices, stop[repeats])
    np.minimum.at(runs.low, run_indices, low[repeats])
    np.maximum.at(runs.high, run_indices, high[repeats])
    new_indices, counts = np.unique(run_indices, return_counts=True)
    runs.name[new_indices] = mix64(runs.name[new_indices] + counts.astype(np.uint64))
    return runs, new_indices


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, and return the result with the indices of the new symbols.

    Whether a symbol merges depends on the next symbol if it is left, and on the previous one if it is right.
    """
    is_left = (symbols.name >> level & 1).astype(bool)
    is_second = np.zeros(len(is_left) + 1, bool)
    is_second[1:-1] = is_left[:-1] & ~is_left[1:]
    heads = np.flatnonzero(~is_second[:-1])
    compressed = symbols.take(heads)
    neighbour = heads + 2 * is_left.take(heads) - 1
    np.minimum(
        compressed.low, symbols.low.take(neighbour, mode="clip"), out=compressed.low
    )
    np.maximum(
        compressed.high, symbols.high.take(neighbour, mode="clip"), out=compressed.high
    )
    new_indices = np.flatnonzero(is_second.take(heads + 1))
    compressed.name[new_indices] = mix64(
        compressed.name[new_indices] * GOLDEN_GAMMA
        + symbols.name[heads[new_indices] + 1]
    )
    compressed.stop[new_indices] = symbols.stop[heads[new_indices] + 1]
    return compressed, new_indices
