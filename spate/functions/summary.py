"""Block summary statistics: the count, minimum and maximum of a block's valid cells.

The catalog stores these alongside the cells. Queries can use them instead of the cells when a geometry
fully covers a block and the result is the same for every elevation between the minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

SUMMARY_FIELD_DDL = "summary struct<cells: int, low: double, high: double>"


def with_summary(blocks_df: DataFrame, only: Column | None = None) -> DataFrame:
    """Add a ``summary`` column computed from ``cells``, optionally just for rows matching the ``only`` predicate.

    The minimum and maximum are null for blocks with no valid cells. Spark interprets array filters but
    generates code for the other functions, so cells are filtered only to exclude nulls from the count
    or to remove infinities.
    """

    def build_stats_sql(count_expr: str, values_expr: str) -> str:
        return f"struct({count_expr} AS cells, double(array_min({values_expr})) AS low, double(array_max({values_expr})) AS high)"

    non_nan_cells = expr("array_remove(cells, float('NaN'))")
    # For an absent value, array_contains returns null if and only if the array contains a null.
    count_sql = "size(if(array_contains(_numbers, float('NaN')) IS NULL, array_compact(_numbers), _numbers))"
    finite_sql = "filter(_numbers, z -> abs(z) < double('inf'))"
    summary_sql = f"""
        CASE WHEN greatest(-array_min(_numbers), array_max(_numbers)) = double('inf')
             THEN {build_stats_sql(f"size({finite_sql})", finite_sql)}
             WHEN _numbers IS NOT NULL THEN {build_stats_sql(count_sql, "_numbers")}
        END AS summary
    """
    cleaned_df = blocks_df.withColumn(
        "_numbers", non_nan_cells if only is None else when(only, non_nan_cells)
    )
    return cleaned_df.selectExpr("* EXCEPT (_numbers)", summary_sql)
