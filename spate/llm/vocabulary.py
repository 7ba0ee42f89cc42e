"""Encode texts on executors with a ``tokenizers`` file, caching each distinct word per worker.

Running a tokenizer costs far more than a cache lookup. Texts are therefore split into *chunks*
at boundaries that no token can span, and every Python worker caches its per-chunk results.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spate.llm.arrays import (
    NON_WHITESPACE_BYTES,
    to_binary_array,
    to_byte_buffer,
    slice_by_length,
)

# The pre-tokenizer regex used by word-level BPE tokenizer files.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACES, _MARKS = " \t\n\v\f\r", ".,;:!?"
# Letters that exist in every Unicode version and that no normalizer composes with a neighbour or decomposes.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
_IS_CHUNK_START_BYTE = np.isin(np.arange(256), list((_SPACES + _MARKS).encode()))

_SLICE_BYTES = 6 * 2**20
_MEMO_BYTES = 48 * 2**20
_MAX_BYTES_PER_CALL = 2**19


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer file of a few megabytes, broadcast so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})
        self.cuts_freely = _supports_chunking(json.loads(definition))
        max_token_id = max(self.tokenizer().get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def tokenizer(self) -> Tokenizer:
        """Return the underlying tokenizer, with truncation and padding disabled."""

        def load() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self._worker_state.value["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        return self.kept("tokenizer", load)

    def splitter(self) -> Callable[[str], list[str] | None]:
        """Build a function that returns a chunk's pre-tokens, or None if the chunk needs the full tokenizer.

        A plain word is a single pre-token mapped character by character, bypassing the normalizer and pre-tokenizer.
        """
        tokenizer = self.tokenizer()
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

        def pre_tokenize(chunk: str) -> list[str] | None:
            normalized = (
                chunk if normalizer is None else normalizer.normalize_str(chunk)
            )
            if pre_tokenizer is None or any(
                token in chunk or token in normalized for token in added_tokens
            ):
                return None
            return [
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        if not self.cuts_freely or any(
            map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens)
        ):
            return pre_tokenize
        letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(ord("я") + 1)))
        char_map = {ord(letter): pre_tokenize(letter)[0] for letter in letters} | {
            ord(" "): pre_tokenize(" a")[0][:-1]
        }
        return lambda chunk: (
            [chunk.translate(char_map)]
            if _PLAIN_WORD_PATTERN.fullmatch(chunk)
            else pre_tokenize(chunk)
        )

    def kept(self, name: str, factory: Callable[[], Any]) -> Any:
        """Return the value cached under ``name``, calling ``factory`` once per Python process and reusing it across tasks."""
        state = self._worker_state.value
        if name not in state:
            state[name] = factory()
        return state[name]

    def map_chunks(
        self, texts: pa.Array, func: Callable[[list[str]], pa.Array]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each slice of ``texts``, yield the per-chunk results of ``func`` and each text's offsets into them."""
        cache = self.kept(func.__qualname__, lambda: _ChunkCache(func))
        for part in slice_by_length(texts, _SLICE_BYTES):
            data, offsets = to_byte_buffer(texts[part])
            boundaries = (
                _find_chunk_boundaries(data, offsets)
                if self.cuts_freely
                else np.unique(offsets)
            )
            yield cache(to_binary_array(data, boundaries)), np.searchsorted(
                boundaries, offsets
            )
        # The worker is reused for other jobs, and Arrow's pool would otherwise hold on to freed memory.
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text as token ids followed by ``end_id``, packed as :attr:`id_type` bytes. No special tokens are added."""
        tokenizer = self.tokenizer()
        pre_tokenize = self.kept("splitter", self.splitter)
        tokenize = tokenizer.model.tokenize

        def encode_chunk(chunk: str) -> list[int]:
            if (pre_tokens := pre_tokenize(chunk)) is None:
                return tokenizer.encode(chunk, add_special_tokens=False).ids
            return [
                token.id for pre_token in pre_tokens for token in tokenize(pre_token)
            ]

        def encode_chunks(chunks: list[str]) -> pa.Array:
            return pa.array(
                [encode_chunk(chunk) for chunk in chunks],
                pa.list_(pa.from_numpy_dtype(self.id_type)),
            )

        def pack_with_end_id(ids: pa.ListArray, chunk_bounds: np.ndarray) -> pa.Array:
            bounds = ids.offsets.to_numpy()[chunk_bounds]
            return to_binary_array(
                np.insert(ids.flatten().to_numpy(), bounds[1:], end_id),
                bounds + np.arange(len(bounds)),
            )

        encoded = [
            pack_with_end_id(*part) for part in self.map_chunks(texts, encode_chunks)
        ]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()


class _ChunkCache:
    """Memoizes ``func`` per chunk. When the cache is full, the most recently added half is evicted.

    Frequent words tend to appear first, so the older half gets the most hits.
    """

    def __init__(self, func: Callable[[list[str]], pa.Array]):
        self._work = func
        self._chunks = pa.array([], pa.binary())
        self._results = func([])

    def __call__(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._results.nbytes > _MEMO_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        encoded = chunks.dictionary_encode()
        dict_indices = (
            pc.index_in(self._chunks, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        new_results = [
            self._work(
                [chunk.decode(errors="replace") for chunk in misses[part].to_pylist()]
            )
            for part in slice_by_length(misses, _MAX_BYTES_PER_CALL)
        ]
        self._chunks, self._results = pa.concat_arrays(
            [self._chunks, misses]
        ), pa.concat_arrays([self._results, *new_results])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, starts of whitespace runs, and punctuation that follows a letter."""
    candidates = np.flatnonzero(_IS_CHUNK_START_BYTE.take(data[3:])) + 3
    prev1 = data[candidates - 1]
    prev2 = data[candidates - 2]
    prev3 = data[candidates - 3]
    # In UTF-8, all non-ASCII whitespace begins with C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        NON_WHITESPACE_BYTES.take(data[candidates]), after_letter, after_visible
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_chunking(definition: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids chunk by chunk; others receive whole texts."""
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {"type": None}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    uses_word_pattern = first == {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (
            uses_word_pattern
            or first["type"] == "ByteLevel"
            and first.get("use_regex", True)
        )
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(step.get("add_prefix_space") for step in [first, *rest])
        and (
            not normalizer
            or all(
                step in _SAFE_NORMALIZERS
                for step in normalizer.get("normalizers", [normalizer])
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(_SPACES + _MARKS)
            for token in definition.get("added_tokens", [])
        )
    )
