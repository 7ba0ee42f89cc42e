"""Pair each document with the next one by id, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lead,
    lit,
    percentile_approx,
    pmod,
    when,
)

from spate.llm.documents import (
    DOCUMENT_KEY,
    doc_id_from_key,
    select_with_document_key,
    text,
)
from spate.llm.ordering import find_range_index
from spate.operators.skew import spread
from spate.runtime import get_shuffle_partitions

_RANGES_PER_TASK = 8


def with_next_document(documents: DataFrame, **derived: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``derived`` columns, plus the next row's values as ``next_<name>``.

    The last document wraps around to the first. Null texts are treated as empty. Null ids sort last, and
    rows that share an id are ordered by text hash. Texts are shuffled once, by id range, and the derived
    columns are computed afterwards. The first document of each range is replicated to the previous range.
    """
    texts = select_with_document_key(documents, text())
    lower_bounds = _compute_range_bounds(documents)
    with_range = texts.withColumn("home", _range_index(col("id"), lower_bounds))
    is_range_start = col("id") == _array_literal(lower_bounds)[col("home")]
    replicated = with_range.withColumn(
        "is_guest", explode(when(is_range_start, lit([0, 1])).otherwise(lit([0])))
    )
    replicated = spread(
        replicated.withColumn(
            "range", pmod(col("home") - col("is_guest"), lit(len(lower_bounds)))
        ),
        "range",
    )

    range_window = Window.partitionBy("range").orderBy("is_guest", *DOCUMENT_KEY)
    column_names = ["text", *derived]
    lead_columns = {
        f"next_{name}": lead(name).over(range_window) for name in column_names
    }
    paired = (
        replicated.withColumns(derived).withColumns(lead_columns).where("is_guest = 0")
    )
    return paired.select(doc_id_from_key(), *column_names, *lead_columns)


def _compute_range_bounds(documents: DataFrame) -> list[int]:
    """Return existing ids, including the minimum, that split the table into balanced ranges, several per task."""
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(documents.sparkSession)
    fractions = from_json(
        lit(str([i / num_ranges for i in range(num_ranges)])), "array<double>"
    )
    min_id, split_points = (
        select_with_document_key(documents)
        .agg(F.min("id"), percentile_approx("id", fractions, 10 * num_ranges))
        .first()
    )
    # Quantiles are computed as doubles and may lose precision, so look up the actual first id of each range.
    split_points = sorted({min_id or 0, *(split_points or [])})
    first_ids = (
        select_with_document_key(documents)
        .groupBy(_range_index(col("id"), split_points).alias("range"))
        .agg(F.min("id").alias("id"))
    )
    return sorted(row.id for row in first_ids.collect()) or [0]


def _range_index(value: Column, lower_bounds: list[int]) -> Column:
    return find_range_index(value, _array_literal(lower_bounds), len(lower_bounds))


def _array_literal(ids: list[int]) -> Column:
    return from_json(lit(str(ids)), "array<bigint>")
