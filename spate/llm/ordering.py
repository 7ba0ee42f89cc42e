"""Distributed prefix sums over a global order, without forcing any group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    first,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from spate.operators.columns import compute_once
from spate.runtime import Metric, materialize, measured, get_shuffle_partitions

_SAMPLES_PER_RANGE = 50


def with_row_id(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row`` id that serves as a tiebreaker and is stable across task retries."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: Column | str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``value_col`` within each ``by`` group, in ``order_by`` order.

    Rows are shuffled once into range partitions of roughly equal size, so a large group spans many tasks.
    Only the first and last group of a partition can cross its boundaries; each of those gets an extra
    carry row with its sum over the preceding partitions. ``order_by`` must be unique within a group.
    If given, ``total`` names an additional column with the sum over the whole group.
    """
    df, row_count = measured(df, Metric(count("*"), int))
    num_partitions = max(
        min(get_shuffle_partitions(df.sparkSession), row_count // _SAMPLES_PER_RANGE), 1
    )
    sort_key = struct(*by, *order_by)
    range_id = col("_range")
    data_rows = df.select(
        "*",
        (col(value_col) if isinstance(value_col, str) else value_col).alias("_amount"),
    )
    combined = data_rows.selectExpr(
        "*", "0 AS _range", "NULL AS _whole", "NULL AS _is_carry"
    )
    if num_partitions > 1:
        lower_bounds = _sample_range_bounds(
            df.select(sort_key.alias("key")), row_count, num_partitions
        )
        data_rows = compute_once(
            data_rows,
            {"_range": find_range_index(sort_key, lower_bounds, num_partitions)},
        )
        boundary_groups = [
            struct(*[get(lower_bounds, range_id + offset)[column] for column in by])
            for offset in (0, 1)
        ]
        boundary_rows = (
            data_rows.where(struct(*by).isin(boundary_groups)) if by else data_rows
        )
        carry_window = Window.partitionBy(*by).orderBy("_range")
        carry_rows = (
            boundary_rows.groupBy("_range", *by)
            .agg(F.sum("_amount").alias("_amount"))
            .withColumns(
                {
                    "_amount": _preceding_sum(carry_window),
                    "_whole": _window_total(carry_window),
                    "_is_carry": lit(True),
                }
            )
        )
        combined = data_rows.unionByName(carry_rows, allowMissingColumns=True)

    local_window = Window.partitionBy("_range", *by).orderBy(
        isnull("_is_carry"), *order_by
    )
    sums = {output_col: _preceding_sum(local_window)}
    if total:
        sums[total] = coalesce(
            first("_whole").over(local_window), _window_total(local_window)
        )
    summed = combined.repartitionById(num_partitions, range_id).withColumns(sums)
    return summed.where(isnull("_is_carry")).select(*df.columns, *sums)


def find_range_index(value: Column, lower_bounds: Column, num_ranges: int) -> Column:
    """Binary search the ascending ``lower_bounds`` for the index of the last one <= ``value``, or 0 if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(lower_bounds, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))]),
        lit(0),
        advance,
    )


def _sample_range_bounds(keys: DataFrame, row_count: int, num_ranges: int) -> Column:
    """Return a constant array with the lower bound ``key`` of each range, from a hash-based sample of bounded size."""
    sample = keys.where(
        pmod(xxhash64("key"), lit(row_count)) < num_ranges * _SAMPLES_PER_RANGE
    )
    quantiles_sql = f"transform(sequence(0L, {num_ranges - 1}), n -> get(sorted, int(n * size(sorted) DIV {num_ranges})))"
    (bounds_json,) = (
        sample.selectExpr("sort_array(collect_list(key)) AS sorted")
        .selectExpr(f"to_json({quantiles_sql})")
        .first()
    )
    return from_json(lit(bounds_json), ArrayType(keys.schema["key"].dataType))


def _preceding_sum(window: Window) -> Column:
    return coalesce(
        F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _window_total(window: Window) -> Column:
    return F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
