"""Substring deduplication: remove every passage that repeats an earlier one, using recompression.

Shuffling a hash of every window would move several times the corpus size. Instead:

1. Tasks recompress their texts, which assigns each window a high-level symbol as its *anchor*; equal
   windows get equal anchors. Consecutive windows usually share an anchor and are shuffled as one *span*.
2. Spans are grouped by anchor. A span whose words equal an earlier span's is entirely a repeat. If all
   spans of an anchor are equal, the first is entirely original. This resolves most of the corpus.
3. Different spans that share an anchor, such as those at the ends of a repeat, are *contested*. Only
   their windows are verified individually.

Each batch of documents is deduplicated locally first and emits a single row per anchor or window,
so a passage that occurs in a large fraction of documents does not cause skew. Words are compared by
hash: 64 bits among the spans of one 64-bit anchor, and 96 bits among windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    length,
    rank,
    struct,
    substring,
    when,
)

from spate.kernels.ragged import sizes_to_offsets, concat_ranges, run_start_mask
from spate.llm.arrays import (
    GOLDEN_GAMMA,
    NgramHasher,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    slice_by_length,
    mix64,
    split_words,
)
from spate.llm.documents import (
    DOCUMENT_KEY,
    doc_id_from_key,
    select_with_document_key,
    text,
    document_struct,
)
from spate.llm.recompression import choose_anchors
from spate.runtime import materialize

# A span is ``count`` windows starting at word ``start``. Rows are grouped by ``name`` and compared by ``words``.
_SPAN_SCHEMA = "id bigint, variant bigint, start int, count int, name bigint, words bigint, verdict tinyint"
_OPEN, _REPEAT, _CONTESTED = 0, 1, 2
_REMOVAL_SCHEMA = "struct<n_words: bigint, n_removed: bigint, spans: array<struct<start: bigint, stop: bigint>>, text: string>"
_COMBINE_BATCH_BYTES = 8 * 2**20
_CHUNK_WORDS = 2**17


def find_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word covered by a run of ``window`` consecutive words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document; windows are compared on
    the original input. Returns per row: ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans``,
    and the remaining ``text``. Whitespace following a removed word is also removed.

    Null and empty texts have no words. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, and each receives its result.
    """
    return _with_removal_result(
        select_with_document_key(documents, text()), window
    ).select(doc_id_from_key(), "cut.*")


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove the passages found by :func:`find_repeats` and drop documents that lose all their words.

    ``n_chars``, if present, is updated to match the text. Documents without repeats are unchanged.
    """
    # The text is carried in its own column, so the struct only needs to record whether it was null.
    metadata = (
        document_struct().withField("text", substring("text", 1, 0)).alias("document")
    )
    deduplicated = _with_removal_result(
        select_with_document_key(documents, text(), metadata), window
    )
    result = col("document").withField("text", concat("document.text", "cut.text"))
    if "n_chars" in documents.columns:
        n_chars = length("cut.text").cast(documents.schema["n_chars"].dataType)
        result = result.withField(
            "n_chars",
            when(col("cut.n_removed") > 0, n_chars).otherwise(col("document.n_chars")),
        )
    should_keep = expr("cut.n_removed < cut.n_words OR cut.n_words = 0")
    # A filter would be pushed below the projection and evaluate the UDF twice.
    return deduplicated.select(inline(when(should_keep, array(result))))


def _with_removal_result(texts: DataFrame, window: int) -> DataFrame:
    """Add the removal result to keyed texts as the struct column ``cut``."""

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_words(contents: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeated_words(contents[part], repeats[part], window)
                for part in slice_by_length(contents)
            ]
        )

    with_repeats = texts.join(
        _find_repeated_windows(texts, window).hint("merge"), DOCUMENT_KEY, "left"
    )
    return with_repeats.withColumn("cut", remove_words("text", "repeats"))


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``repeats``, the ranges of windows that also occur earlier, for each document that has any.

    Contested texts are joined with all their columns so that the removal step can reuse the shuffle.
    """

    def collect_ranges(condition: Column) -> Column:
        return collect_list(when(condition, struct("start", "count")))

    by_content = Window.partitionBy("name", "words").orderBy(*DOCUMENT_KEY, "start")
    by_anchor = Window.partitionBy("name")
    is_repeat = (col("verdict") == _REPEAT) | (rank().over(by_content) > 1)
    is_contested = (F.max("verdict").over(by_anchor) == _CONTESTED) | (
        F.min("words").over(by_anchor) != F.max("words").over(by_anchor)
    )
    classified = materialize(
        _find_and_classify_spans(
            texts.select(*DOCUMENT_KEY, "text"), _anchored_spans, window
        )
        .repartition("name")
        .withColumn("is_repeat", is_repeat)
        .withColumn("matters", col("is_repeat") | is_contested)
        .where("matters")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_ranges(col("is_repeat")).alias("repeats"),
            collect_ranges(~col("is_repeat")).alias("contested"),
        )
    )
    contested = classified.where("size(contested) > 0").drop("repeats")
    verified = (
        _find_and_classify_spans(
            texts.join(contested.hint("merge"), DOCUMENT_KEY),
            _single_window_spans,
            window,
        )
        .withColumn("is_repeat", is_repeat)
        .where("is_repeat")
        .select(*DOCUMENT_KEY, array(struct("start", "count")).alias("repeats"))
    )
    all_repeats = classified.drop("contested").unionByName(verified)
    return all_repeats.groupBy(*DOCUMENT_KEY).agg(
        flatten(collect_list("repeats")).alias("repeats")
    )


def _find_and_classify_spans(
    texts: DataFrame,
    find_spans: Callable[[pa.RecordBatch, int], Iterator[tuple]],
    window: int,
) -> DataFrame:
    """Apply ``find_spans`` to distinct texts and classify each span against the others in its batch.

    Sorting orders each batch from earliest to latest and makes batches deterministic across task retries.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[part]
            for input_batch in batches
            for part in slice_by_length(input_batch["text"], _COMBINE_BATCH_BYTES)
        ):
            batch = batch.filter(
                run_start_mask(*(batch[name].to_numpy() for name in DOCUMENT_KEY))
            )
            spans = [
                (part.start + row, *rest)
                for part in slice_by_length(batch["text"])
                for row, *rest in find_spans(batch[part], window)
            ]
            yield _classify_batch_spans(batch, *map(np.concatenate, zip(*spans)))

    return texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        process_partition, _SPAN_SCHEMA
    )


def _anchored_spans(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, start, count, anchor and content hash of each run of windows that share an anchor.

    An anchor depends only on its own window, so very long texts can be recompressed in chunks.
    """
    words = split_words(batch["text"])
    all_hashes = words.hashes()
    all_positions = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    for chunk_start in range(0, len(all_hashes) + 1, _CHUNK_WORDS):
        hashes = all_hashes[chunk_start : chunk_start + _CHUNK_WORDS + window]
        positions = (
            all_positions[
                slice(
                    *np.searchsorted(
                        all_positions, [chunk_start, chunk_start + _CHUNK_WORDS]
                    )
                )
            ]
            - chunk_start
        )
        hasher, (symbols, symbol_idx) = NgramHasher(hashes), choose_anchors(
            hashes, window
        )
        symbol_idx = symbol_idx.take(positions)
        run_starts = np.flatnonzero(run_start_mask(symbol_idx) | (symbol_idx < 0))
        start = positions[run_starts]
        count = np.diff(run_starts, append=len(positions))
        symbol_idx = symbol_idx[run_starts]
        content_hash = hasher(start, start + count + window - 1)
        # A window without a symbol is its own anchor. Symbols are hashed with their context to be more selective.
        anchor = content_hash.copy()
        symbols = symbols.take(symbol_idx[symbol_idx >= 0])
        anchor[symbol_idx >= 0] = symbols.name ^ hasher(symbols.low, symbols.high)
        row = np.searchsorted(words.bounds, chunk_start + start, side="right") - 1
        yield row, chunk_start + start - words.bounds[row], count, anchor, content_hash


def _single_window_spans(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each contested window as its own span, keyed by the hash of its words."""
    words = split_words(batch["text"])
    row, start, count = _window_ranges(batch["contested"])
    row = np.repeat(row, count)
    start = concat_ranges(start, count)
    position = words.bounds[row] + start
    hashes = words.hashes()
    group_key = NgramHasher(hashes)(position, position + window)
    checksum = NgramHasher(mix64(hashes))(position, position + window) >> 32
    yield row, start, np.ones_like(start), group_key, checksum


def _classify_batch_spans(
    batch: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    count: np.ndarray,
    group_key: np.ndarray,
    content_hash: np.ndarray,
) -> pa.RecordBatch:
    """Classify spans, ordered from earliest to latest, against the others in their batch.

    One span per group keeps its key and represents the batch in the shuffle. The rest are already
    classified and get unique keys to avoid skew. Consecutive repeats are merged into one row.
    """
    order = np.lexsort((content_hash, group_key))
    is_new_key = run_start_mask(group_key[order])
    is_new_content = run_start_mask(group_key[order], content_hash[order])
    group_id = np.cumsum(is_new_key)
    is_contested = np.bincount(group_id[is_new_content])[group_id] > 1
    verdict = np.empty(len(order), np.int8)
    verdict[order] = np.where(
        is_new_content, np.where(is_contested, _CONTESTED, _OPEN), _REPEAT
    )
    ids, variants = (batch[key].to_numpy()[row] for key in DOCUMENT_KEY)
    resolved = order[~is_new_key]
    group_key[resolved] = mix64(
        mix64((ids ^ variants)[resolved].astype(np.uint64))
        + start[resolved].astype(np.uint64) * GOLDEN_GAMMA
    )
    content_hash[resolved] = 0
    is_repeat = verdict == _REPEAT
    run_starts = np.flatnonzero(
        run_start_mask(row, start - sizes_to_offsets(count)[:-1], is_repeat)
        | ~is_repeat
    )
    location_columns = {
        "id": ids[run_starts],
        "variant": variants[run_starts],
        "start": start[run_starts].astype(np.int32),
    }
    location_columns["count"] = np.add.reduceat(count, run_starts, dtype=np.int32)
    hash_columns = {
        "name": group_key[run_starts].view(np.int64),
        "words": content_hash[run_starts].view(np.int64),
    }
    return pa.record_batch(
        location_columns | hash_columns | {"verdict": verdict[run_starts]}
    )


def _window_ranges(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of window ranges into row, start and count arrays, sorted by row and start."""
    row = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    start, count = (
        field.to_numpy().astype(np.int64) for field in ranges.flatten().flatten()
    )
    order = np.argsort(row << 32 | start)
    return row[order], start[order], count[order]


def _remove_repeated_words(
    texts: pa.Array, repeats: pa.ListArray, window: int
) -> pa.StructArray:
    """Remove the words covered by repeated windows from ``texts``."""
    (data, offsets), words = to_byte_buffer(texts), split_words(texts)
    row, start, count = _window_ranges(repeats)
    stop = start + count + window - 1
    is_span_start = run_start_mask(row)
    is_span_start[1:] |= start[1:] > stop[:-1]
    row = row[is_span_start]
    start = start[is_span_start]
    stop = stop[np.roll(is_span_start, -1)]
    span_bounds = np.searchsorted(row, np.arange(len(texts) + 1))

    word_starts = np.append(words.starts, len(data))
    start_byte = word_starts[words.bounds[row] + start]
    stop_byte = np.minimum(word_starts[words.bounds[row] + stop], offsets[row + 1])
    edges = np.concatenate(
        [[0], np.column_stack([start_byte, stop_byte]).ravel(), [len(data)]]
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    ]
    remaining_texts = to_binary_array(
        remaining_bytes, offsets - sizes_to_offsets(stop_byte - start_byte)[span_bounds]
    ).view(pa.string())

    spans = to_list_array(
        pa.StructArray.from_arrays([start, stop], ["start", "stop"]), span_bounds
    )
    columns = [
        np.diff(words.bounds),
        np.diff(sizes_to_offsets(stop - start)[span_bounds]),
        spans,
        remaining_texts,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "spans", "text"]
    )
