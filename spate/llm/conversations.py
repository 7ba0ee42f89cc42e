"""Repair conversations so that user and assistant turns alternate after at most one system message.

The weighted CYK parser in :mod:`spate.llm.turn_grammar` finds the minimum-cost edits. Filling a chart
is cubic in its width, and a single conversation may hold a third of all rows. Because the grammar can
split a span at any row, splitting long spans only at block boundaries still gives the optimal result.
Each Spark iteration fills the charts for blocks of eight adjacent spans and passes their top cells to
the next iteration as spans. A conversation is finished once it is reduced to a single span, which
usually takes one iteration.

Parsing does not use the message text. Rows are identified by digest, and the text is joined back only
in the final result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructType

from spate.llm import turn_grammar
from spate.llm.documents import WORD_PATTERN, text
from spate.llm.ordering import with_prefix_sum
from spate.llm.turn_grammar import (
    BLANK,
    DUPLICATE,
    FAULTS,
    LEGAL_PAIRS,
    TRUNCATED,
    START_SYMBOLS,
    ChartCell,
    EditCosts,
)
from spate.operators.tasks import map_partitions, map_rows
from spate.runtime import materialize

FAULT_COUNT_COLUMNS = ["gaps", *FAULTS, "illegal"]

_CHART_WIDTH = 8
_CHART_CACHE_SIZE = 2**14
_PREFIX_CHARS = 24
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_CHART_CELL_TYPE = pa.list_(
    pa.struct({"cost": pa.int64(), "audit": pa.string(), "symbol": pa.string()})
)


class RepairResult(NamedTuple):
    """The output of :func:`repair_conversations`.

    ``report`` has one row per ``conv_id``, with the :data:`FAULT_COUNT_COLUMNS` and the ``cost`` and
    ``audit`` of its edits. ``turns`` has the repaired rows: ``conv_id``, zero-based ``turn``, ``role``,
    ``text``, the ``edit`` that produced the row, and the ``original_turn``.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Apply the minimum-cost edits that put rows of ``conv_id``, ``turn``, ``role`` and ``text`` in a valid order.

    Each row is flagged with the first fault that applies: *blank* if it has no visible character,
    *duplicate* if its role and text appeared earlier, and *truncated* unless it ends in ``.``, ``!`` or
    ``?``. Blank and duplicate rows are always deleted. ``gaps`` counts skipped turn numbers, and
    ``illegal`` counts adjacent rows with an invalid role transition. Roles are identified by their first
    letter. The audit has one letter per edit (Keep, Rerole, Delete, Insert); ties in cost are broken by
    the ASCII order of the audit.

    Null roles and texts are treated as empty, and inserted rows have empty text. Rows with a null
    ``conv_id`` form one conversation. Null turns sort first. Rows with the same turn are ordered by role,
    text prefix and digest; repeated rows are duplicates of the first. Texts and conversations may have
    any length. Other columns are dropped, and empty input produces empty output.
    """
    messages = _with_message_key(conversations)
    positioned = with_prefix_sum(
        _deduplicate_and_flag_faults(messages),
        "position",
        "copies",
        ["message"],
        ["conv_id"],
        total="length",
    )
    positioned = materialize(positioned)
    parsed = _parse_conversations(positioned, costs)
    best_parse = array_min(
        F.filter("item", lambda entry: entry["symbol"].isin(*START_SYMBOLS))
    )
    report = parsed.select(
        "conv_id",
        *FAULT_COUNT_COLUMNS,
        best_parse["cost"].alias("cost"),
        best_parse["audit"].alias("audit"),
    )
    return RepairResult(report, _apply_repairs(report, positioned, messages))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the hex ``sha256`` of the ``role:text`` lines, in turn order, for each ``conv_id`` in ``turns``.

    SHA-256 cannot be combined from partial hashes, so each conversation is streamed through it row by row.
    """

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = sha256(next(conv_rows)[1])
            for _, line in conv_rows:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    lines = turns.selectExpr(
        "conv_id", "turn", "binary(concat(role, ':', text)) AS line"
    )
    sorted_lines = (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .drop("turn")
    )
    return map_partitions(
        sorted_lines,
        hash_partition,
        StructType([turns.schema["conv_id"]]).add("sha256", StringType()),
    )


def _with_message_key(conversations: DataFrame) -> DataFrame:
    """Select each row's ``text`` and a compact, sortable ``message`` key that identifies distinct rows."""
    message_key = struct(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        substring(text(), 1, _PREFIX_CHARS).alias("opening"),
        substring(unhex(sha2(text(), 256)), 1, 16).alias("digest"),
    )
    return conversations.select(message_key.alias("message"), text())


def _deduplicate_and_flag_faults(messages: DataFrame) -> DataFrame:
    """Return each distinct ``message`` with its ``conv_id``, number of ``copies`` and the first copy's ``fault``."""
    text_fault = when(~col("text").rlike(WORD_PATTERN), BLANK).when(
        ~col("text").rlike(_SENTENCE_END_PATTERN), TRUNCATED
    )
    deduplicated = materialize(
        messages.groupBy("message", text_fault.alias("fault")).agg(
            count("*").alias("copies")
        )
    )
    first_occurrences = deduplicated.groupBy(
        "message.conv_id", "message.role", "message.digest"
    ).agg(F.min("message").alias("first"))
    is_duplicate = isnull("first") & ~col("fault").eqNullSafe(BLANK)
    return deduplicated.join(
        first_occurrences.select("first").hint("merge"),
        col("message") == col("first"),
        "left",
    ).select(
        "message",
        "message.conv_id",
        "copies",
        when(is_duplicate, DUPLICATE).otherwise(col("fault")).alias("fault"),
    )


def _parse_conversations(positioned: DataFrame, costs: EditCosts) -> DataFrame:
    """Reduce each conversation to a single span, with its chart cell in ``item``.

    ``slot`` is a span's index within its conversation, and ``last_slot`` is the highest such index.
    ``head`` and ``tail`` hold the turn and role initial of the span's first and last rows, and the
    :data:`FAULT_COUNT_COLUMNS` count the faults within it.
    """
    endpoint_expr = "struct(message.turn AS turn, left(message.role, 1) AS initial)"
    spans = positioned.selectExpr(
        "conv_id",
        "position AS slot",
        "length - 1 AS last_slot",
        f"{endpoint_expr} AS head",
        f"{endpoint_expr} AS tail",
        "0L AS gaps",
        f"if(fault = '{BLANK}', copies, 0) AS blank",
        f"CASE fault WHEN '{BLANK}' THEN 0 WHEN '{DUPLICATE}' THEN copies ELSE copies - 1 END AS duplicate",
        f"if(fault = '{TRUNCATED}', 1L, 0L) AS truncated",
        "copies - 1 AS illegal",
        "struct(left(message.role, 1) AS initial, fault, copies) AS item",
    )
    parser, finished = _make_row_parser(costs), []
    while True:
        remaining = Observation()
        spans = materialize(
            _merge_adjacent_spans(spans, parser).observe(
                remaining, expr("count_if(last_slot > 0) AS spans")
            )
        )
        finished.append(spans.where("last_slot = 0"))
        if not remaining.get.get("spans"):
            return reduce(DataFrame.union, finished)
        spans = spans.where("last_slot > 0")
        parser = _make_span_parser()


def _merge_adjacent_spans(
    spans: DataFrame, parser: Callable[[Column], Column]
) -> DataFrame:
    """Merge each block of adjacent spans into one. Faults between two spans are counted when they are merged."""
    block_keys = [
        expr(f"{name} DIV {_CHART_WIDTH} AS next_{name}")
        for name in ("slot", "last_slot")
    ]
    parts = sort_array(collect_list(struct("slot", "head", "tail", "item"))).alias(
        "parts"
    )
    adjacent_pairs = "transform(slice(parts, 2, size(parts)), (part, n) -> struct(parts[n].tail AS before, part.head AS after))"
    skipped_turns = "greatest(try_subtract(pair.after.turn, pair.before.turn) - 1, 0)"
    is_illegal = f"concat(pair.before.initial, pair.after.initial) NOT IN {LEGAL_PAIRS}"
    return (
        spans.groupBy("conv_id", *block_keys)
        .agg(parts, *[F.sum(name).alias(name) for name in FAULT_COUNT_COLUMNS])
        .selectExpr(
            "conv_id",
            "next_slot AS slot",
            "next_last_slot AS last_slot",
            "parts[0].head AS head",
            "element_at(parts, -1).tail AS tail",
            f"aggregate({adjacent_pairs}, gaps, (total, pair) -> total + {skipped_turns}) AS gaps",
            *FAULTS,
            f"aggregate({adjacent_pairs}, illegal, (total, pair) -> total + int({is_illegal})) AS illegal",
            "parts.item AS item",
        )
        .withColumn("item", parser(col("item")))
    )


def _make_row_parser(costs: EditCosts) -> Callable[[Column], Column]:
    """Build a UDF that parses lists of rows. A few role and fault patterns dominate, so parses are cached per batch."""

    def parse_blocks(blocks: list[list[dict]]) -> Iterator[ChartCell]:
        build_cell = lru_cache(_CHART_CACHE_SIZE)(
            lambda row: turn_grammar.build_row_cell(*row, costs)
        )
        parse = lru_cache(_CHART_CACHE_SIZE)(
            lambda rows: turn_grammar.parse_cells([build_cell(row) for row in rows])
        )
        return (
            parse(tuple(map(itemgetter("initial", "fault", "copies"), rows)))
            for rows in blocks
        )

    return _make_parser_udf(parse_blocks)


def _make_span_parser() -> Callable[[Column], Column]:
    """Build a UDF that parses lists of chart cells."""

    def to_cell(entries: list[dict]) -> ChartCell:
        return {entry["symbol"]: (entry["cost"], entry["audit"]) for entry in entries}

    return _make_parser_udf(
        lambda blocks: (
            turn_grammar.parse_cells([to_cell(span) for span in spans])
            for spans in blocks
        )
    )


def _make_parser_udf(
    parse_blocks: Callable[[list], Iterator[ChartCell]],
) -> Callable[[Column], Column]:
    @arrow_udf("array<struct<cost bigint, audit string, symbol string>>")
    def compute_top_cells(blocks: pa.Array) -> pa.Array:
        cells = parse_blocks(blocks.to_pylist())
        return pa.array(
            [[(*best, symbol) for symbol, best in cell.items()] for cell in cells],
            _CHART_CELL_TYPE,
        )

    return compute_top_cells


def _apply_repairs(
    report: DataFrame, positioned: DataFrame, messages: DataFrame
) -> DataFrame:
    """Apply the edits in each audit. Both joins use unique keys, and only the second shuffles the text."""
    placement_schema = "turn bigint, edit string, position bigint, new_role string"
    edits = map_rows(
        report, turn_grammar.placements, ["audit"], placement_schema, ["conv_id"]
    )
    origin_key = struct("conv_id", "position").alias("origin")
    retained = (
        edits.where(isnotnull("position"))
        .select("*", origin_key)
        .join(positioned.select(origin_key, "message").hint("merge"), "origin")
        .join(messages.dropDuplicates(["message"]).hint("merge"), "message")
    )
    return retained.unionByName(
        edits.where(isnull("position")), allowMissingColumns=True
    ).selectExpr(
        "conv_id",
        "turn",
        "coalesce(new_role, message.role) AS role",
        "coalesce(text, '') AS text",
        "edit",
        "message.turn AS original_turn",
    )
