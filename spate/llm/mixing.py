"""Mix sources to target weights using weighted fair queueing, with DataFrame functions only.

Each source is a queue of documents, reshuffled every epoch. A document's *virtual finish time* is the
cumulative word count of its queue up to and including that document, divided by the source's weight.
Sorting all queues by that time interleaves them in proportion to their weights throughout the mix,
which ends at the virtual time when the word budget is exhausted. Each source's in-progress document
is truncated at that point, so even a source with a few long documents meets its target. A source that
reaches its epoch limit stops contributing, and its unused quota is redistributed by weight.

Only document sizes are sorted and summed, and range partitioning keeps large sources from causing skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from spate.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    doc_id,
    select_with_document_key,
    text,
    document_struct,
)
from spate.llm.ordering import with_row_id, with_prefix_sum
from spate.operators.columns import explode_range
from spate.operators.skew import salted_join
from spate.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# Prevents floating-point error from flooring a whole-number target to the integer below.
_TOLERANCE = 1e-6


class SourceMix:
    """A weighted mix of ``documents`` with a budget of ``share`` times their total word count.

    No document is sampled more than ``max_epochs`` times. ``weights`` is either a mapping from source to
    weight, which excludes unlisted sources, or a sequence that is cycled over the sources in code point
    order, nulls last. Each source contributes its target rounded down to whole words, which may truncate
    one of its documents. The same ``seed`` produces the same mix on any cluster.

    Documents with no words are never sampled. Null is treated as a regular source, and rows with null or
    duplicate ids are counted individually.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        *,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        word_count = (
            regexp_count(text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
        )
        self._documents = documents
        self._sized = with_row_id(
            select_with_document_key(
                documents, doc_id(), _source_key(col("source")), word_count
            )
        )
        sources = materialize(
            self._sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
        )
        self.budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self._sources = materialize(_with_weight(sources, weights))
        self._max_epochs, self._seed = max_epochs, seed

    def draws(self) -> DataFrame:
        """Return one row per document draw, with the number of ``words`` sampled and their ``position`` in the mix."""
        epochs = self._sized.where("size > 0").withColumn(
            "epoch", explode_range("1", f"{self._max_epochs:d}")
        )
        shuffled = epochs.withColumn(
            "lot", xxhash64(lit(self._seed), "epoch", *DOCUMENT_KEY)
        )
        weighted = salted_join(
            shuffled,
            self.targets.where("weight > 0").drop("source_size"),
            ["queue"],
            by=["row"],
        )
        queued = with_prefix_sum(
            weighted, "sent", "size", ["epoch", "lot", "row"], by=["queue"]
        )
        capped = queued.withColumn(
            "words", least("size", floor(col("target") + _TOLERANCE) - col("sent"))
        )
        scheduled = capped.where("words > 0").withColumn(
            "finish", expr("(sent + words) / weight")
        )
        mixed = with_prefix_sum(scheduled, "position", "words", ["finish", "queue"])
        return mixed.where(col("position") < self.budget)

    @cached_property
    def targets(self) -> DataFrame:
        """The ``source_size``, ``weight`` and ``target`` word count of each source.

        A target is the source's weight times the virtual time at which the budget is exhausted, capped by
        the epoch limit. That time is found by water-filling: assuming that the first n sources to run out
        are at their cap gives a lower bound for each n, and the largest bound is exact.
        """
        sources = self._sources.withColumn(
            "most", col("source_size") * float(self._max_epochs)
        )
        active = sources.where("weight > 0").withColumn(
            "runs_out", expr("most / weight")
        )
        active = with_prefix_sum(active, "full", "most", ["runs_out", "queue"])
        active = with_prefix_sum(active, "full_weight", "weight", ["runs_out", "queue"])
        remaining_weight = greatest(
            sources.agg(F.sum("weight")).scalar() - col("full_weight"), "weight"
        )
        lower_bounds = active.select(
            ((self.budget - col("full")) / remaining_weight).alias("level")
        )
        end_time = lower_bounds.agg(F.max("level")).first()[0]
        return sources.withColumn(
            "target", least("most", col("weight") * (end_time or 0.0))
        ).drop("most")

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target``, words ``taken`` and ``source``."""
        words_taken = self.draws().groupBy("row").agg(F.sum("words").alias("taken"))
        joined = salted_join(self._sized, self.targets, ["queue"], by=["row"]).join(
            words_taken.hint("merge"), "row", "left"
        )
        return joined.fillna(0, ["taken"]).select(
            "doc_id", "size", "source_size", "target", "taken", "queue.source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus in order, with the input columns and one row per document draw.

        Rows with the same id, text and source are all represented by one of them. A truncated document
        keeps its leading words, and its ``n_chars`` column, if present, is updated to match.
        """
        join_key = [*DOCUMENT_KEY, "queue"]
        originals = select_with_document_key(
            self._documents, _source_key(col("source")), document_struct()
        ).dropDuplicates(join_key)
        sampled = originals.join(
            self.draws().select(*join_key, "position", "size", "words").hint("merge"),
            join_key,
        )
        num_words = col("words").cast("int")
        prefix = array_join(
            F.slice(
                split("document.text", _WORD_END_PATTERN, num_words + 1), 1, num_words
            ),
            "",
        )
        truncated = col("document").withField("text", prefix)
        if "n_chars" in self._documents.columns:
            truncated = truncated.withField(
                "n_chars",
                length(prefix).cast(self._documents.schema["n_chars"].dataType),
            )
        document = when(num_words < col("size"), truncated).otherwise(col("document"))
        return (
            sampled.orderBy("position")
            .select(document.alias("document"))
            .select("document.*")
        )


def _source_key(source: Column) -> Column:
    """Wrap the source in a non-null struct key that sorts null sources last."""
    source = source.cast("string")
    return struct(source.isNull().alias("is_null"), source.alias("source")).alias(
        "queue"
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        source_keys = [_source_key(lit(source)) for source in weights]
        return sources.withColumn(
            "weight",
            lit([0.0, *values])[
                array_position(array(*source_keys), col("queue")).cast("int")
            ],
        )
    ranked = with_prefix_sum(sources, "rank", lit(1), ["queue"])
    return ranked.withColumn(
        "weight", lit(values)[(col("rank") % len(values)).cast("int")]
    ).drop("rank")
