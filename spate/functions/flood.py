"""Flood model: expressions for whether a cell is flooded and to what depth.

The water surface is ``level`` metres above a ``datum``. Terrain exactly at the surface is dry. The
order of floating-point operations matters: ``z - datum < level`` and ``z < datum + level`` round
differently, and disagree for elevation 293.7 with datum 293 and level 0.7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from spate.functions.numeric import to_column, float_step_sql

ColumnOrNumber = Column | str | float


def is_wet(
    elevation: ColumnOrNumber, datum: ColumnOrNumber, level: ColumnOrNumber
) -> Column:
    """Return whether terrain at ``elevation`` is flooded."""
    return to_column(elevation) - to_column(datum) < to_column(level)


def flood_depth(
    elevation: ColumnOrNumber, datum: ColumnOrNumber, level: ColumnOrNumber
) -> Column:
    """Return the water depth in metres, or null (never zero) for dry terrain."""
    height = to_column(elevation) - to_column(datum)
    level = to_column(level)
    return when(height < level, level - height)


def flood_threshold(datum: str = "min_elevation", level: str = "flood_level") -> Column:
    """Return the lowest dry elevation: terrain is flooded if and only if it is below this threshold.

    The threshold is ``datum + level`` corrected for rounding. It allows floods with different datums
    to be sorted on one axis and evaluated together, with identical results.

    ``z - datum`` rounds to less than the level up to half the floating-point spacing below the level.
    That bound is added to the datum without rounding error (Knuth's two-sum), and the result is either
    the nearest double or its successor.
    """
    surface = f"({datum} + {level})"
    rounding_error = f"(({datum} - ({surface} - ({surface} - {datum}))) + ({level} - ({surface} - {datum})))"
    spacing = f"({level} - ({level} - {float_step_sql(level)}))"
    nearest = f"({surface} + ({rounding_error} - {spacing} * 0.5D))"
    return expr(
        f"nanvl({nearest} + if({nearest} - {datum} < {level}, {float_step_sql(nearest)}, 0D), {surface})"
    )
