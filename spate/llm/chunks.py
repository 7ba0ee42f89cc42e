"""Content-defined chunking of texts, and repair of token ids at chunk boundaries.

A rolling hash of the last 32 bytes selects the boundaries, even mid-word, so a passage is chunked the same
way wherever it occurs. Tokenizing chunks independently therefore gives incorrect ids near the boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from spate.llm.arrays import GOLDEN_GAMMA, mix64

# Gear hash from Xia et al., "FastCDC" (2016): each byte adds its table entry, which drops out after 32 shifts.
_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA) >> 32).astype(
    np.uint32
)
_WINDOW_BITS = 5
_WINDOW_BYTES = 2**_WINDOW_BITS

# No normalizer, pre-tokenization rule or merge crosses the start of a whitespace run.
_WORD_END_PATTERN = re.compile(r"\S[\x20\x09-\x0D]")
_INITIAL_WINDOW_RADIUS = 24


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, avg_chunk_bytes: int
) -> np.ndarray:
    """Return the chunk boundaries in the concatenated UTF-8 ``data``, including the text ``offsets``.

    A cut point depends only on nearby bytes of the same text, never splits a character, and is at
    least one hash window after the previous cut point.
    """
    rolling_hashes = _GEAR_TABLE.take(data)
    for shift in (2**bit for bit in range(_WINDOW_BITS)):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    cut_points = np.flatnonzero(rolling_hashes[:-1] < 2**32 // avg_chunk_bytes) + 1
    text_starts = offsets[np.searchsorted(offsets, cut_points, side="right") - 1]
    cut_points = cut_points[
        (cut_points - text_starts >= _WINDOW_BYTES) & (data[cut_points] >> 6 != 0b10)
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _WINDOW_BYTES], offsets
    )


def has_word_end(chunk: str) -> bool:
    """Return whether a chunk contains a word end, without which none of its ids are reused after boundary repair."""
    return _WORD_END_PATTERN.search(chunk) is not None


def merge_chunk_token_ids(
    text: bytes,
    chunks: Iterable[tuple[int, int, bytes]],
    encode: Callable[[str], list[int]],
    id_dtype: np.dtype,
) -> bytearray:
    """Merge the independently encoded ``(start, stop, ids)`` chunks of a text into its full token id sequence.

    A window around each boundary is re-encoded, and doubled until it is consistent with both sides: the
    ids being replaced, plus one id of context at each end, must match the existing ids on each side. The
    window must also contain a word end on each side, which guarantees that no ids change outside it.
    """

    def pack_ids(ids: Sequence[int]) -> bytes:
        return np.array(ids, id_dtype).tobytes()

    def try_repair_boundary(
        start: int, stop: int, next_ids: bytes, radius: int
    ) -> bool:
        left = text[max(start - radius, 0) : start].decode(errors="ignore")
        right = text[start : min(start + radius, stop)].decode(errors="ignore")
        left_truncated = start - radius > 0
        right_truncated = start + radius < stop
        if (
            left_truncated
            and not has_word_end(left)
            or right_truncated
            and not has_word_end(right)
        ):
            return False
        left_ids = encode(left)
        right_ids = encode(right)
        window_ids = encode(left + right)
        prefix_len = _common_prefix_length(left_ids, window_ids)
        suffix_len = _common_prefix_length(
            right_ids[::-1], window_ids[prefix_len:][::-1]
        )
        head = prefix_len - left_truncated
        tail = suffix_len - right_truncated
        if min(head, tail) < 0:
            return False
        old_left = pack_ids(left_ids[head:])
        old_right = pack_ids(right_ids[: len(right_ids) - tail])
        if not (merged.endswith(old_left) and next_ids.startswith(old_right)):
            return False
        merged[len(merged) - len(old_left) :] = (
            pack_ids(window_ids[head : len(window_ids) - tail])
            + next_ids[len(old_right) :]
        )
        return True

    merged = bytearray()
    for start, stop, ids in chunks:
        if start == 0:
            merged += ids
            continue
        radius = _INITIAL_WINDOW_RADIUS
        while not try_repair_boundary(start, stop, ids, radius):
            radius *= 2
    return merged


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
