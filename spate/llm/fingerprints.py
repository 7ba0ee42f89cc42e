"""Document fingerprints from closed syncmers, with DataFrame functions only.

A *k-mer* is a run of ``k`` words. It is a closed syncmer if, of all runs of ``s`` words within it,
the one with the smallest hash is its first or its last (Edgar, "Syncmers are more sensitive than
minimizers", 2021). That depends on the k-mer alone, so a passage has the same *anchors* wherever it
stands, and an edit disturbs only those it touches. About ``2 / (k - s + 1)`` of all k-mers are
chosen, and never ``k - s`` in a row are passed over: texts that share ``2k - s - 1`` words share an anchor.

In a run of more than 32 characters without white space, each character counts as a word. That gives
anchors to scripts that are written without spaces, and to encoded data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from spate.llm.documents import doc_id, text
from spate.llm.successors import with_next_document

K_MER, S_MER = 8, 2

_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
WORD_OR_CHAR_PATTERN = f"(?<!{_NON_WHITESPACE}){_NON_WHITESPACE}{{1,32}}+(?!{_NON_WHITESPACE})|{_NON_WHITESPACE}"


def extract_anchors(
    content: Column, k: int = K_MER, s: int = S_MER, unit: str = WORD_OR_CHAR_PATTERN
) -> Column:
    """The closed syncmers of a text, in order, each with its ``position`` in words and a 32-bit ``hash``.

    ``unit`` is the pattern of a word; ``(?s).`` gives k-mers of characters. A text too short to have
    a syncmer is one anchor as a whole, and a text without words, or null, has none.
    """
    if not 0 < s < k:
        raise ValueError(
            "The inner substring must be shorter than the k-mer, and not empty."
        )

    def anchor(position: Column, hashed: Column) -> Column:
        return struct(position.alias("position"), hashed.alias("hash"))

    def of_words(words: Column) -> Column:
        def starts(length: int) -> Column:
            return F.slice(
                sequence(lit(0), size(words)),
                1,
                greatest(size(words) - length + 1, lit(0)),
            )

        def run(values: Column, first: Column, length: int) -> list[Column]:
            return [values[first + step] for step in range(length)]

        def closed(inner: Column) -> Column:
            return F.filter(
                starts(k),
                lambda at: least(inner[at], inner[at + (k - s)])
                == least(*run(inner, at, k - s + 1)),
            )

        def hashed(chosen: Column) -> Column:
            syncmers = transform(
                chosen, lambda at: anchor(at, F.hash(*run(words, at, k)))
            )
            whole = array(anchor(lit(0), F.hash(words)))
            return when((size(chosen) == 0) & (size(words) > 0), whole).otherwise(
                syncmers
            )

        return _bind_once(
            _bind_once(
                transform(starts(s), lambda at: xxhash64(*run(words, at, s))), closed
            ),
            hashed,
        )

    words = regexp_extract_all(coalesce(content, lit("")), lit(unit), 0)
    return _bind_once(transform(words, lambda word: xxhash64(word)), of_words)


def format_anchors(found: Column) -> Column:
    """Anchors as one string of ``position:HASH`` entries."""
    return array_join(
        transform(
            found,
            lambda anchor: concat_ws(
                ":", anchor["position"], F.hex(_unsigned_hash(anchor))
            ),
        ),
        " ",
    )


def anchor_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two texts' anchors, wherever they stand; 1 if neither has any."""
    shared = array_intersect(left["hash"], right["hash"])
    either = array_union(left["hash"], right["hash"])
    return coalesce(try_divide(size(shared), size(either)), lit(1.0))


def matching_anchor_positions(left: Column, right: Column) -> Column:
    """The rising positions at which two texts have the same anchor."""

    def packed(found: Column) -> Column:
        return transform(
            found,
            lambda anchor: shiftleft(anchor["position"].cast("bigint"), 32)
            + _unsigned_hash(anchor),
        )

    return transform(
        array_intersect(packed(left), packed(right)), lambda both: shiftright(both, 32)
    )


def with_next_anchors(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text`` and ``anchors``, and those of the next document as in :func:`with_next`."""
    return with_next_document(documents, anchors=extract_anchors(col("text")))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compare each row of :func:`with_next_anchors` with its ``edited_text``, and with the next document.

    Gives ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` as text,
    and the :func:`likeness` ``near_edited`` and ``near_next``. ``unmoved_anchors`` are at the same
    position in both versions, and the last of them is at the word ``last_unmoved``, which locates an
    edit of the end; that is null if there is none. A null edited text counts as empty.
    """
    edited_text = coalesce("edited_text", lit(""))
    own, edited = col("anchors"), col("edited")
    compared = versions.withColumn("edited", extract_anchors(edited_text)).withColumn(
        "unmoved", matching_anchor_positions(own, edited)
    )
    return compared.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        sha2(edited_text, 256).alias("edited_sha256"),
        format_anchors(own).alias("fingerprint"),
        format_anchors(edited).alias("edited_fingerprint"),
        anchor_similarity(own, edited).alias("near_edited"),
        anchor_similarity(own, col("next_anchors")).alias("near_next"),
        size("unmoved").cast("bigint").alias("unmoved_anchors"),
        array_max("unmoved").alias("last_unmoved"),
    )


def fingerprint_documents(
    documents: DataFrame, k: int = K_MER, s: int = S_MER
) -> DataFrame:
    """Per row, whatever its id: ``doc_id`` and ``anchors``. Nothing is shuffled."""
    return documents.select(doc_id(), extract_anchors(text(), k, s).alias("anchors"))


def align_passages(pairs: DataFrame, k: int = K_MER, s: int = S_MER) -> DataFrame:
    """Locate what given pairs of texts share, from ``pair_id`` and their anchors ``left`` and ``right``.

    Each anchor on the left is matched to its first occurrence on the right. Matches that keep the
    same distance, without a gap, form a passage: ``pair_id``, ``left_start``, ``right_start``, ``n_words``.
    """

    def side(name: str) -> DataFrame:
        return pairs.select("pair_id", inline(name)).withColumnRenamed("position", name)

    firsts = side("right").groupBy("pair_id", "hash").agg(F.min("right").alias("right"))
    matches = (
        side("left")
        .join(firsts.hint("merge"), ["pair_id", "hash"])
        .withColumn("shift", col("right") - col("left"))
    )
    diagonal = Window.partitionBy("pair_id", "shift").orderBy("left")
    return (
        matches.withColumn(
            "after_gap", col("left") - lag("left").over(diagonal) > k - s
        )
        .withColumn("passage", count_if("after_gap").over(diagonal))
        .groupBy("pair_id", "shift", "passage")
        .agg(
            F.min("left").alias("left_start"),
            F.min("right").alias("right_start"),
            (F.max("left") - F.min("left") + k).alias("n_words"),
        )
        .drop("shift", "passage")
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once; used within a lambda, it would be computed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _unsigned_hash(anchor: Column) -> Column:
    return anchor["hash"].cast("bigint").bitwiseAND(2**32 - 1)
