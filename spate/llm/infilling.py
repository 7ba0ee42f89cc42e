"""Fill-in-the-middle (FIM): move the middle of a text to the end, so a model learns to infill between prefix and suffix.

Each text is matched once, in full, against ``(unit)*``. The ``regex`` library captures every
repetition of a group, so the group's end offsets are the valid split points: their count is the
number of units, and two lookups give both splits without looping over the units. Python returns only
those three numbers; Spark does the random sampling and rearranges the parts. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from spate.llm.documents import doc_id, text

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
SPACED_WORD_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates, split granularity and sentinel tokens for fill-in-the-middle.

    ``percent`` of the documents are rearranged, and ``suffix_first_percent`` of those put the suffix
    first. Repetitions of the ``unit`` pattern must match any text in full. ``sentinels`` mark the start
    of the prefix, suffix and middle. They must not overlap each other or themselves, or splitting a
    text could accidentally form one.
    """

    percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42
    unit: str = SPACED_WORD_PATTERN
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        has_substring = any(
            sentinel in other for sentinel, other in permutations(self.sentinels, 2)
        )
        has_partial_overlap = any(
            other.startswith(sentinel[offset:])
            for sentinel, other in product(self.sentinels, repeat=2)
            for offset in range(1, len(sentinel))
        )
        if has_substring or has_partial_overlap:
            raise ValueError(f"The sentinels {self.sentinels} overlap.")


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, returning ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the new ``text``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. Plain texts are unchanged and
    have null lengths; null texts, empty texts and texts containing a sentinel are always plain. Any
    part may be empty. The form and split points are sampled from the seed and id only, so reruns are
    deterministic and rows with the same id get the same random draws; a null id uses just the seed.
    Texts of any length are matched in full.
    """
    digest = sha2(
        concat(lit(f"{config.seed}:"), coalesce(col("doc_id").cast("string"), lit(""))),
        256,
    )
    split_draw_a, split_draw_b, sample_draw, order_draw = (
        conv(substring(digest, start, 8), 16, 10).cast("bigint")
        for start in range(1, 32, 8)
    )
    text_col = col("text")
    is_plain = (text_col == "") | (sample_draw % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text_col.contains(sentinel)
    form = (
        when(is_plain, "plain")
        .when(order_draw % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    with_splits = documents.select(doc_id(), text()).withColumns(
        {
            "form": form,
            "cuts": _compute_split_points(
                config.unit, text_col, split_draw_a, split_draw_b
            ),
        }
    )

    start = col("cuts.prefix_chars")
    length = col("cuts.middle_chars")
    parts = (
        left(text_col, start),
        substr(text_col, start + length + 1),
        substr(text_col, start + 1, length),
    )
    prefix, suffix, middle = (
        concat(lit(sentinel), part) for sentinel, part in zip(config.sentinels, parts)
    )
    is_rearranged = col("form") != "plain"
    return with_splits.select(
        "doc_id",
        "cuts.n",
        "form",
        when(is_rearranged, start).alias("prefix_chars"),
        when(is_rearranged, length).alias("middle_chars"),
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(text_col)
        .alias("text"),
    )


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` columns of :func:`fill_in_middle`."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.sentinels
    context = substring_index("text", middle_sentinel, 1)
    middle = substring_index("text", middle_sentinel, -1)
    prefix = substring_index(
        substring_index(context, prefix_sentinel, -1), suffix_sentinel, 1
    )
    suffix = substring_index(
        substring_index(context, suffix_sentinel, -1), prefix_sentinel, 1
    )
    return when(col("form") == "plain", col("text")).otherwise(
        concat(prefix, middle, suffix)
    )


def _compute_split_points(
    unit: str, text_col: Column, draw_a: Column, draw_b: Column
) -> Column:
    """Return a text's unit count and the lengths of its prefix and middle in code points."""
    # The atomic group and possessive quantifier keep the regex engine from storing backtracking state.
    units_regex = regex.compile(f"(?>({unit}))*+")

    def compute_split(content: str, *draws: int) -> tuple[int, int, int]:
        match = units_regex.fullmatch(content)
        if match is None:
            raise ValueError(f"Repeating {unit!r} does not cover a text.")
        ends = match.ends(1)
        first, second = sorted(draw % (len(ends) + 1) for draw in draws)
        start = ends[first - 1] if first else 0
        stop = ends[second - 1] if second else 0
        return len(ends), start, stop - start

    @arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_FIELDS))
    def split_points_udf(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        splits = map(
            compute_split,
            (content.as_py() for content in texts),
            draws_a.to_pylist(),
            draws_b.to_pylist(),
        )
        return pa.array(
            splits, pa.struct([(name, pa.int64()) for name in _SPLIT_FIELDS])
        )

    return split_points_udf(text_col, draw_a, draw_b)
