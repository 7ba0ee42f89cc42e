"""Reusable column expressions and DataFrame helpers."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so that downstream filters do not recompute them.

    Catalyst pushes a predicate below a projection by inlining the projection's expressions, which
    repeats parsing and can blow up chained expressions. It never pushes one below a generator.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def explode_range(first: str, last: str) -> Column:
    """Generate one row per integer between two SQL expressions (inclusive), or no rows if ``last < first``."""
    return expr(f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))")


def named_aggregates(**expressions: str) -> list[Column]:
    """Convert SQL aggregate expressions to aliased columns for ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def create_local_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def double_array_literal(values: np.ndarray) -> Column:
    """Build a possibly nested array literal of doubles, sent to the JVM in one call instead of one per element."""
    array_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), array_type)
