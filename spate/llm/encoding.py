"""Encode documents as token ids, tokenizing shared text only once, and decode ids back to text.

1. Split texts into content-defined chunks (:mod:`spate.llm.chunks`) and count the chunks by digest.
2. Encode each repeated chunk once for the whole corpus, using the first document that contains it.
3. Join its ids to all of its occurrences, salting the join key for very frequent chunks.
4. Encode the text between each document's shared chunks and fix up the tokens at chunk boundaries.

Texts are compressed and shuffled once; steps 2 and 4 both reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, lit, struct

from spate.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    slice_by_length,
    slice_by_size,
)
from spate.llm.chunks import find_chunk_boundaries, has_word_end, merge_chunk_token_ids
from spate.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    doc_id_from_key,
    select_with_document_key,
    text,
)
from spate.llm.vocabulary import Vocabulary
from spate.operators.skew import salted_join
from spate.runtime import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 5 * 2**20
_DECODE_BATCH_BYTES = 2**20


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 1024,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` as little-endian 32-bit integers, and ``reused_bytes``.

    The ids match the tokenizer's output for the whole text, without added special tokens, truncation
    or padding, regardless of the mean chunk size ``chunk_bytes``. If ``decoded`` is set, the result
    also includes the ``text`` that :func:`decode_documents` would produce from them.

    Null and empty texts have no ids, and texts of any length are encoded in full. Rows with a null or
    duplicate ``doc_id`` each get a result. Chunks without whitespace are not reused, since fixing up their
    boundaries would re-encode them. Reuse is disabled for tokenizers whose tokens may span words.
    """
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)
    texts = select_with_document_key(documents, text())
    chunks = materialize(_chunks(texts.where(lit(vocabulary.cuts_freely)), chunk_bytes))
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "start", "stop")).alias("first")
    shared = materialize(
        chunks.groupBy("digest")
        .agg(count("*").alias("uses"), first_occurrence)
        .where("uses > 1")
    )
    compressed = _compress_texts(texts)
    occurrences = salted_join(
        chunks,
        _encode_shared_chunks(shared, compressed, vocabulary),
        ["digest"],
        by=[*DOCUMENT_KEY, "start"],
        like=shared,
        weight="uses",
    )
    reused = occurrences.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "stop", "ids")).alias("reused")
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, contents in _decompress_batches(batches):
            cached_chunks = [
                sorted({tuple(chunk.values()) for chunk in doc_chunks or ()})
                for doc_chunks in rows["reused"].to_pylist()
            ]
            ids = _encode_with_cached_chunks(vocabulary, contents, cached_chunks)
            reused_bytes = pa.array(
                [
                    sum(stop - start for start, stop, _ in doc_chunks)
                    for doc_chunks in cached_chunks
                ],
                pa.int64(),
            )
            result = pa.record_batch(
                {"id": rows["id"], "ids": ids, "reused_bytes": reused_bytes}
            )
            yield from _decode_rows(vocabulary, result) if decoded else [result]

    schema = "id bigint, ids binary, reused_bytes bigint" + (
        ", text string" if decoded else ""
    )
    encoded = compressed.join(reused.hint("merge"), DOCUMENT_KEY, "left").mapInArrow(
        encode, schema
    )
    return encoded.select(doc_id_from_key(), *encoded.columns[1:])


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row, including special tokens.

    Null ``ids`` decode to an empty text, and out-of-vocabulary ids are skipped. Does not shuffle.
    """
    vocabulary = Vocabulary(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_rows(vocabulary, batch)

    rows = encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return rows.mapInArrow(decode, "doc_id bigint, ids binary, text string")


def _chunks(texts: DataFrame, mean_bytes: int) -> DataFrame:
    """Return one row per reusable chunk: its document key, ``start`` and ``stop`` byte offsets, and ``digest``."""

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_length(batch["text"])
        ):
            data, offsets = to_byte_buffer(rows["text"])
            boundaries = find_chunk_boundaries(data, offsets, mean_bytes)
            row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            digests = [
                (
                    blake2b(chunk, digest_size=16).digest()
                    if has_word_end(chunk.decode(errors="ignore"))
                    else None
                )
                for chunk in to_binary_array(data, boundaries).to_pylist()
            ]
            columns = {name: rows[name].take(row_indices) for name in DOCUMENT_KEY} | {
                "start": pa.array(boundaries[:-1] - offsets[row_indices], pa.int32()),
                "stop": pa.array(boundaries[1:] - offsets[row_indices], pa.int32()),
                "digest": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch(columns).drop_null()

    return texts.mapInArrow(
        split_into_chunks,
        "id bigint, variant bigint, start int, stop int, digest binary",
    )


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts with Zstandard, keeping the original ``size``. This is far smaller than the shuffle codec's output."""

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_length(batch["packed"])
        ):
            frames = pa.array(map(compress, rows["packed"].to_pylist()), pa.binary())
            yield rows.drop_columns("packed").append_column("packed", frames)

    uncompressed = texts.selectExpr(
        *DOCUMENT_KEY, "octet_length(text) AS size", "binary(text) AS packed"
    )
    return uncompressed.mapInArrow(compress_batches, uncompressed.schema)


def _decompress_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-bounded slices of :func:`_compress_texts` rows, each with its decompressed texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), _SLICE_BYTES):
            yield batch[row_slice], [
                decompress(frame) for frame in batch["packed"][row_slice].to_pylist()
            ]


def _encode_shared_chunks(
    shared: DataFrame, compressed: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the token ``ids`` for each shared ``digest``, reading the chunk from its ``first`` occurrence."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, contents in _decompress_batches(batches):
            docs = zip(contents, rows["owned"].to_pylist())
            ids = _encode_pieces(
                vocabulary,
                [
                    content[span["start"] : span["stop"]]
                    for content, doc_spans in docs
                    for span in doc_spans
                ],
            )
            digests = rows["owned"].flatten().field("digest")
            yield pa.record_batch(
                {"digest": digests, "ids": pa.array(ids, pa.binary())}
            )

    spans = collect_list(struct("start", "stop", "digest")).alias("owned")
    spans_by_document = (
        shared.select("digest", "first.*").groupBy(*DOCUMENT_KEY).agg(spans)
    )
    return compressed.join(spans_by_document.hint("merge"), DOCUMENT_KEY).mapInArrow(
        encode, "digest binary, ids binary"
    )


def _encode_with_cached_chunks(
    vocabulary: Vocabulary, contents: list[bytes], cached_chunks: list[list[tuple]]
) -> pa.Array:
    """Encode whole texts, reusing each text's sorted list of cached ``(start, stop, ids)`` chunks."""
    tokenizer = vocabulary.tokenizer()

    def encode_window(window: str) -> list[int]:
        return tokenizer.encode(window, add_special_tokens=False).ids

    def find_gaps(chunks: list[tuple], size: int) -> list[tuple[int, int]]:
        adjacent_pairs = pairwise([(0, 0), *chunks, (size, size)])
        return [
            (before[1], after[0])
            for before, after in adjacent_pairs
            if before[1] < after[0]
        ]

    gaps = [
        find_gaps(chunks, len(content))
        for content, chunks in zip(contents, cached_chunks)
    ]
    gap_ids = iter(
        _encode_pieces(
            vocabulary,
            [
                content[slice(*span)]
                for content, doc_gaps in zip(contents, gaps)
                for span in doc_gaps
            ],
        )
    )
    pieces = (
        sorted(chunks + [(*span, next(gap_ids)) for span in doc_gaps])
        for chunks, doc_gaps in zip(cached_chunks, gaps)
    )
    merged_ids = [
        merge_chunk_token_ids(content, doc_pieces, encode_window, vocabulary.id_type)
        for content, doc_pieces in zip(contents, pieces)
    ]
    data, offsets = to_byte_buffer(pa.array(merged_ids, pa.binary()))
    return to_binary_array(
        data.view(vocabulary.id_type).astype(_TOKEN_ID_DTYPE),
        offsets // vocabulary.id_type.itemsize,
    )


def _encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """Encode each piece of text independently, stripping the end-of-text id that the vocabulary appends."""
    terminated_ids = vocabulary.encode(pa.array(pieces, pa.binary()), end_id=0)
    return [ids[: -vocabulary.id_type.itemsize] for ids in terminated_ids.to_pylist()]


def _decode_rows(
    vocabulary: Vocabulary, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Append the ``text`` decoded from ``ids``. A tokenizer without a decoder just joins tokens with spaces."""
    tokenizer = vocabulary.tokenizer()
    tokens = vocabulary.kept(
        "tokens",
        lambda: pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))),
    )
    for row_slice in slice_by_length(rows["ids"], _DECODE_BATCH_BYTES):
        data, offsets = to_byte_buffer(rows["ids"][row_slice])
        ids, id_offsets = (
            data.view(_TOKEN_ID_DTYPE),
            offsets // _TOKEN_ID_DTYPE.itemsize,
        )
        if (
            tokenizer.decoder is None
            and not tokens.null_count
            and ids.max(initial=0) < len(tokens)
        ):
            texts = pc.binary_join(to_list_array(tokens.take(ids), id_offsets), " ")
        else:
            id_lists = (
                ids[start:stop].tolist() for start, stop in pairwise(id_offsets)
            )
            texts = pa.array(
                (
                    tokenizer.decode(doc_token_ids, skip_special_tokens=False)
                    for doc_token_ids in id_lists
                ),
                pa.string(),
            )
        yield rows[row_slice].append_column("text", texts)
