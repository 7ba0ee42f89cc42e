"""Find the maximal-scoring segments of texts from per-token scores."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spate.llm.arrays import WordSpans, mix64, split_words

SCAN_SCHEMA = "struct<n_tokens: bigint, passages: array<struct<start: bigint, stop: bigint, score: double>>>"

# Per-token penalty. Two toxic words merge into one segment if the lower score exceeds the penalty for the gap.
TOKEN_COST = 0.05

_STEM_BYTES = 5
_IS_TOKEN_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "score": pa.float64()})
)


class Tokens(NamedTuple):
    """Lowercased alphanumeric tokens for a batch of texts, with hashes of each token and its stem (leading bytes)."""

    words: WordSpans
    hashes: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize ``texts``, which must not contain nulls."""
        words = split_words(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
            ),
            _IS_TOKEN_BYTE,
        )
        return cls(
            words,
            words.hashes().view(np.int64),
            mix64(words.hashes(_STEM_BYTES)).view(np.int64),
        )


class Lexicon(NamedTuple):
    """Hashes of the tokens and stems that indicate toxicity, with their log-odds."""

    hashes: np.ndarray
    log_odds: np.ndarray

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count and maximal segments. Tokens not in the lexicon fall back to their stem."""
        tokens = Tokens.of(texts)
        lexicon_hashes = pa.array(self.hashes)
        lexicon_indices = (
            pc.coalesce(
                pc.index_in(tokens.hashes, lexicon_hashes),
                pc.index_in(tokens.stems, lexicon_hashes),
            )
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(lexicon_indices >= 0)
        bounds = tokens.words.bounds
        hit_bounds = np.searchsorted(hits, bounds)
        scored_hits = list(
            zip(
                (hits - np.repeat(bounds[:-1], np.diff(hit_bounds))).tolist(),
                self.log_odds[lexicon_indices[hits]].tolist(),
            )
        )
        passages = [
            maximal_segments(scored_hits[start:stop])
            for start, stop in pairwise(hit_bounds.tolist())
        ]
        return pa.StructArray.from_arrays(
            [np.diff(bounds), pa.array(passages, _PASSAGES_TYPE)],
            ["n_tokens", "passages"],
        )


def maximal_segments(
    hits: Iterable[tuple[int, float]], cost: float = TOKEN_COST
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as ``(start, stop, score)``, in time linear in the number of ``hits``.

    Every token scores ``-cost``. ``hits`` holds ``(position, gain)`` pairs in ascending position order,
    each with a gain greater than ``cost``. Implements Ruzzo and Tompa ("A linear time algorithm for
    finding all maximal scoring subsequences", 1999). Each segment stores the cumulative score before
    and after it, and a pointer to the nearest earlier segment that starts at a lower cumulative score.
    """
    segments: list[tuple[int, int, float, float, int]] = []
    total_gain = 0.0
    for position, gain in hits:
        start, score_before = position, total_gain - cost * position
        total_gain += gain
        score_after, prev_index = total_gain - cost * (position + 1), len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index][2] >= score_before:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][3] >= score_after:
                break
            merged_segment = segments[prev_index]
            del segments[prev_index:]
            start, _, score_before, _, prev_index = merged_segment
        segments.append((start, position + 1, score_before, score_after, prev_index))
    return [
        (start, stop, score_after - score_before)
        for start, stop, score_before, score_after, _ in segments
    ]
