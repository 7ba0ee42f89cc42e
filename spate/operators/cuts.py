"""Single-pass aggregation of samples against many thresholds.

Joining each query to each cell of its shape would be a per-shape cross join, and one shape may have
millions of queries. Instead, a shape's thresholds are collected into a sorted list; each sample is
assigned to a bucket by binary search; buckets are partially aggregated before the shuffle; and a
cumulative sum over the buckets answers every query. List size is bounded, so a hot shape gets several
lists and no group, array or window grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    desc_nulls_first,
    expr,
    lit,
    sort_array,
)

from spate.operators.columns import named_aggregates, compute_once
from spate.operators.skew import assign_packs, count_keys, replicate_per_pack
from spate.runtime import measured

# Queries are hashed into lists of about 1,024; the binary search can address twice as many.
_SEARCH_STEPS = 11
THRESHOLDS_PER_LIST = 2 ** (_SEARCH_STEPS - 1)
_SAMPLES_PER_UNIT = 2**14

# True if a block's summary elevation range lies entirely on one side of each of the row's thresholds.
NO_THRESHOLD_SPLITS_BLOCK = f"""
    aggregate(
        array({", ".join(str(2**step) for step in reversed(range(_SEARCH_STEPS)))}),
        0,
        (passed, stride) -> if(get(cuts, passed + stride - 1) <= summary.low, passed + stride, passed),
        passed -> (get(cuts, passed) <= summary.high) IS NOT TRUE)
"""


class ThresholdQueries:
    """A set of queries, each with a threshold (``cut``) for the group identified by ``keys``.

    ``by`` uniquely identifies a query within its group. Join :attr:`lists` to the samples on ``keys``,
    as early and at as coarse a grain as possible, and pass the result to :meth:`tally`. :attr:`packs`
    is an upper bound on the number of lists per group.
    """

    def __init__(self, queries: DataFrame, keys: list[str], *, by: list[str]):
        self._group = [*keys, "pack"]
        queries, counts = measured(queries, count_keys(queries, keys))
        self._questions = assign_packs(
            queries, keys, THRESHOLDS_PER_LIST, by=by, counts=counts
        )
        self.packs = counts.in_packs(THRESHOLDS_PER_LIST)
        threshold_lists = self._questions.groupBy(*self._group).agg(
            sort_array(collect_set("cut")).alias("cuts")
        )
        size_check_sql = f"if(size(cuts) < {2**_SEARCH_STEPS}, cuts, raise_error('Questions are not told apart.'))"
        self.lists = threshold_lists.withColumn("cuts", expr(size_check_sql))

    def with_lists(self, samples: DataFrame, *, by: list[str]) -> DataFrame:
        """Join each sample to every threshold list of its group; ``by`` uniquely identifies a sample within a group."""
        keys = self._group[:-1]
        samples, counts = measured(samples, count_keys(samples, keys))
        return replicate_per_pack(
            samples,
            self.lists,
            keys,
            _SAMPLES_PER_UNIT,
            by=by,
            counts=(counts, self.packs),
        )

    def tally(
        self, samples: DataFrame, value_col: str = "elevation", **weights: str
    ) -> DataFrame:
        """Return each query with its group's samples aggregated relative to its threshold.

        Each weight is a SQL expression, summed into ``<name>_below`` over the samples strictly below
        the threshold and ``<name>_total`` over all samples. ``highest_below`` and ``lowest_from`` are the
        nearest values on either side of the threshold; ``lowest`` and ``highest`` are the group's min and max.
        """
        buckets = (
            _with_next_threshold(samples, value_col)
            .groupBy(*self._group, "cut")
            .agg(
                *named_aggregates(
                    slot_min=f"min({value_col})", slot_max=f"max({value_col})"
                ),
                *named_aggregates(
                    **{
                        f"slot_{name}": f"sum({weight})"
                        for name, weight in weights.items()
                    }
                ),
            )
        )
        # A bucket holds the samples just below its threshold, so it sorts before that threshold's queries.
        combined = self._questions.withColumn("is_question", lit(True)).unionByName(
            buckets.withColumn("is_question", lit(False)), allowMissingColumns=True
        )
        asc_window = Window.partitionBy(*self._group).orderBy(
            asc_nulls_last("cut"), "is_question"
        )
        desc_window = Window.partitionBy(*self._group).orderBy(
            desc_nulls_first("cut"), desc("is_question")
        )
        below_window = asc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        above_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = asc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        result_cols = {
            "highest_below": F.max("slot_max").over(below_window),
            "lowest_from": F.min("slot_min").over(above_window),
            "lowest": F.min("slot_min").over(full_window),
            "highest": F.max("slot_max").over(full_window),
        }
        for name in weights:
            total = expr(f"sum(coalesce(slot_{name}, 0))")
            result_cols |= {
                f"{name}_below": total.over(below_window),
                f"{name}_total": total.over(full_window),
            }
        query_results = combined.withColumns(result_cols).where("is_question")
        return query_results.select(*self._questions.columns, *result_cols).drop("pack")


def with_bucket_index(
    samples: DataFrame, value_col: str, thresholds_col: str, steps: int = _SEARCH_STEPS
) -> DataFrame:
    """Add ``slot``, the number of entries in the sorted array ``thresholds_col`` at or below ``value_col``.

    The binary search is unrolled because Spark interprets loops but generates code for plain expressions.
    The array must have fewer than ``2 ** steps`` entries.
    """
    df = samples.withColumn("_passed", lit(0))
    for stride in (2**step for step in reversed(range(steps))):
        next_index_sql = f"if(get({thresholds_col}, _passed | {stride - 1}) <= {value_col}, _passed | {stride}, _passed)"
        df = df.selectExpr("* EXCEPT (_passed)", f"{next_index_sql} AS _passed")
    return compute_once(df, {"slot": col("_passed")}).drop("_passed")


def _with_next_threshold(samples: DataFrame, value_col: str) -> DataFrame:
    return with_bucket_index(samples, value_col, "cuts").withColumn(
        "cut", expr("get(cuts, slot)")
    )
