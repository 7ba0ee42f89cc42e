"""Sequence packing with a controlled source mixture, using deficit round-robin over per-source token queues.

In each cycle a queue is credited its *quantum*: the window size times its target proportion. It emits
as many whole tokens as its credit allows and carries the fractional remainder (its deficit) into the
next cycle. After ``c`` cycles a queue has therefore emitted ``floor(c * quantum)`` tokens, so any task
can compute any deficit directly. Deficits thus carry across windows and partitions with no sequential
step. Every source gets its own queue, regardless of the number of sources: turns are rows in a
DataFrame, and a prefix sum ordered by cycle and queue gives each turn its global token offset.

The resulting token stream is split into windows. Each window matches the target proportions to within
the deficits, and only the last can be partial. When a queue is exhausted, the others take up its share.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    rpad,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from spate.kernels.ragged import sizes_to_offsets, concat_ranges, run_start_mask
from spate.llm.arrays import to_binary_array, to_byte_buffer, slice_by_length
from spate.llm.documents import doc_id, text
from spate.llm.ordering import with_row_id, with_prefix_sum
from spate.llm.vocabulary import Vocabulary
from spate.operators.columns import explode_range
from spate.runtime import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)
# Quanta and deficits are fixed-point token counts with this scale, so all arithmetic is exact.
_FIXED_POINT_SCALE = 2**16


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into pieces that fill ``window``-token sequences.

    ``weights`` sets the target proportion of each source; unlisted sources get the minimum weight.
    By default every window matches the source distribution of the corpus. Queues are shuffled using
    ``seed``, and every token is packed exactly once.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` within the document,
    ``length``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian uint32.
    Null or empty text yields only ``end_id``, and a null source is treated as its own source. Rows with
    a null or duplicate ``doc_id`` are all packed, and duplicates are shuffled independently.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError(
            "Weights must be positive; filter out a source that is not wanted."
        )
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)
    id_type = vocabulary.id_type

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts, end_id)

    encoded_df = with_row_id(
        documents.select(
            doc_id(), col("source").cast("string"), encode(text()).alias("ids")
        )
    )
    doc_tokens_expr = f"length(ids) DIV {id_type.itemsize} AS doc_tokens"
    sizes_df = materialize(
        encoded_df.selectExpr(
            "row", "doc_id", "source AS queue", doc_tokens_expr, "crc32(ids) AS crc"
        )
    )
    queued_df = with_prefix_sum(
        sizes_df, "repeat", lit(1), ["crc", "queue", "row"], by=["doc_id"]
    )
    shuffle_key = xxhash64(lit(seed), "doc_id", "repeat").alias("lot")
    queued_df = materialize(queued_df.select("row", "queue", "doc_tokens", shuffle_key))
    queued_df = with_prefix_sum(
        queued_df,
        "position",
        "doc_tokens",
        ["lot", "row"],
        by=["queue"],
        total="queue_tokens",
    )
    schedule_df = build_schedule(
        queued_df.withColumn("quantum", _quantum(sizes_df, weights, window))
    )
    turns_df = schedule_df.groupBy("row").agg(
        sort_array(collect_list(struct("place", "length"))).alias("turns")
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _pieces(batch[chunk], id_type, window)
                for chunk in slice_by_length(batch["ids"])
            )

    return (
        encoded_df.join(turns_df.hint("merge"), "row")
        .selectExpr("*", doc_tokens_expr)
        .mapInArrow(split_batches, _PIECE_SCHEMA)
    )


def build_sequences(
    pieces: DataFrame, *, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into training sequences.

    Returns ``sequence_id``, ``n_tokens``, the ordered ``doc_ids``, ``starts`` and ``lengths`` of the
    pieces, and ``ids``. The ids are padded to ``window`` unless ``n_tokens`` is a power of two.
    Null ``doc_id`` values are preserved, duplicate documents have separate pieces, empty text is a
    one-token piece, and long documents span multiple sequences. Empty input produces empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences_df = (
        pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
    )
    padded_bytes = expr(f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {window:d}))")
    ids = rpad(
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)),
        padded_bytes,
        lit(pad_id.to_bytes(4, "little")),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        *[
            col(f"pieces.{name}").alias(f"{name}s")
            for name in ("doc_id", "start", "length")
        ],
        ids.alias("ids"),
    )


def build_schedule(queued_df: DataFrame) -> DataFrame:
    """Build the round-robin schedule, with one row per document and cycle in which it emits tokens.

    Each input document has a unique ``row``, a ``queue``, the queue's ``quantum`` in units of 2 ** -16
    tokens, its ``position`` in the queue and ``doc_tokens``. Returns ``row``, the ``length`` emitted and
    its global token offset, ``place``. Within a cycle, turns are ordered by ``queue``.
    """

    def cycle_expr(position: str) -> str:
        return f"((({position} + 1) * {_FIXED_POINT_SCALE} - 1) DIV quantum)"

    # A queue whose quantum is less than one token gets one turn per token and skips the other cycles.
    last_turn_expr = f"least({cycle_expr('position + doc_tokens - 1')} - {cycle_expr('position')}, doc_tokens - 1)"
    turns_df = (
        queued_df.withColumn("turn", explode_range("0", last_turn_expr))
        .selectExpr(
            "*",
            f"greatest({cycle_expr('position')} + turn, {cycle_expr('position + turn')}) AS cycle",
        )
        .selectExpr(
            "*",
            f"greatest(cycle * quantum DIV {_FIXED_POINT_SCALE}, position) AS first",
        )
        .selectExpr(
            "*",
            f"least((cycle + 1) * quantum DIV {_FIXED_POINT_SCALE}, position + doc_tokens) - first AS length",
        )
        .select("row", "cycle", "queue", "first", "length")
    )
    return with_prefix_sum(
        turns_df, "place", "length", ["cycle", "queue", "first"]
    ).select("row", "length", "place")


def _quantum(
    sizes_df: DataFrame, weights: Mapping[str | None, float] | None, window: int
) -> Column:
    """Compute each row's quantum from ``queue`` or ``queue_tokens``, scaled so that one cycle fills a window."""
    if weights:
        min_weight = float(min(weights.values()))
        source_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        configured_weight = try_element_at(
            from_json(lit(json.dumps(source_weights)), "map<string, double>"),
            col("queue"),
        )
        weight = when(isnull("queue"), weights.get(None, min_weight)).otherwise(
            coalesce(configured_weight, lit(min_weight))
        )
    else:
        weight = col("queue_tokens")
    queues_df = sizes_df.groupBy("queue").agg(F.sum("doc_tokens").alias("queue_tokens"))
    # Sum as decimals so the result does not depend on aggregation order.
    total_weight = queues_df.agg(F.sum(weight.cast("decimal(38, 18)"))).first()[0]
    return ceil(weight / float(total_weight or 1) * window * _FIXED_POINT_SCALE)


def _pieces(batch: pa.RecordBatch, id_type: np.dtype, window: int) -> pa.RecordBatch:
    """Split documents at window boundaries and wherever another queue's tokens are interleaved."""
    sizes = batch["doc_tokens"].to_numpy()
    turns = batch["turns"]
    doc_index = np.repeat(np.arange(len(batch)), turns.value_lengths().to_numpy())
    global_offset, length = (column.to_numpy() for column in turns.flatten().flatten())
    run_starts = np.flatnonzero(
        run_start_mask(doc_index, global_offset - sizes_to_offsets(length)[:-1])
    )
    doc_index, global_offset, length = (
        doc_index[run_starts],
        global_offset[run_starts],
        np.add.reduceat(length, run_starts),
    )

    window_counts = (global_offset + length - 1) // window - global_offset // window + 1
    sequence_id, doc_index = concat_ranges(
        global_offset // window, window_counts
    ), np.repeat(doc_index, window_counts)
    offset = np.maximum(
        np.repeat(global_offset, window_counts) - sequence_id * window, 0
    )
    length = (
        np.minimum(
            np.repeat(global_offset + length, window_counts) - sequence_id * window,
            window,
        )
        - offset
    )

    bounds = sizes_to_offsets(length)
    columns = {
        name: batch[name].take(doc_index) for name in ("doc_id", "source", "doc_tokens")
    }
    columns |= {
        "start": bounds[:-1] - sizes_to_offsets(sizes)[doc_index],
        "length": length,
        "sequence_id": sequence_id,
    }
    ids = to_byte_buffer(batch["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        columns | {"offset": offset, "ids": to_binary_array(ids, bounds)}
    )
