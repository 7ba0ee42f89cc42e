"""Floating-point helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

# Rump, Zimmermann, Boldo and Melquiond, "Computing predecessor and successor in rounding to
# nearest" (2009): a step of this relative size, plus the smallest subnormal, rounds to the adjacent double.
_RELATIVE_STEP = 2.0**-53 * (1 + 2.0**-52)
_MIN_SUBNORMAL = math.ulp(0.0)


def to_column(value: Column | str | float) -> Column:
    """Convert a Column, column name or numeric literal to a Column."""
    return col(value) if isinstance(value, str) else lit(value)


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite: false for NaN and infinity, null for null, so a filter drops all three."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast a value to double, replacing NaN and infinity with null."""
    value = to_column(value).cast("double")
    return when(is_finite(value), value)


def float_step_sql(value: str) -> str:
    """Return SQL for the step to add to or subtract from a double to reach the adjacent double."""
    return f"(abs({value}) * {_RELATIVE_STEP!r}D + {_MIN_SUBNORMAL!r}D)"


def next_up(value: str) -> Column:
    """Return the next larger double, so that ``x <= value`` can be expressed as ``x < next_up(value)``."""
    return expr(f"{value} + {float_step_sql(value)}")


def zero_if_below(value: Column | str, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero to suppress rounding noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(to_column(value))
