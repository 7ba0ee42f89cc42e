"""Depth legend: seven equal-interval classes over an elevation range, plus one for deeper water.

A depth is assigned to the first class whose break is greater than or equal to it. Breaks are never
sorted or adjusted, so the legend is well defined for zero-width, inverted and very large ranges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, element_at, lit

from spate.functions.numeric import to_column

# Map colour scheme: the RGB endpoints of the blue ramp, the alpha of the ramp and of the last
# class, and the upper break of the last class in metres.
LIGHTEST_RGB = (0xB5, 0xD1, 0xE8)
DARKEST_RGB = (0x00, 0x2B, 0x7F)
RAMP_ALPHA = 0xAB
LAST_CLASS_ALPHA = 0xB3
LAST_CLASS_BREAK = 500.0

RAMP_STEPS = 7
NUM_CLASSES = RAMP_STEPS + 1


def class_colours() -> list[bytes]:
    """Return the RGBA bytes of each class, shallowest first."""
    ramp = [
        [
            light + int((dark - light) * step / (RAMP_STEPS - 1))
            for light, dark in zip(LIGHTEST_RGB, DARKEST_RGB)
        ]
        for step in range(RAMP_STEPS)
    ]
    return [bytes([*rgb, RAMP_ALPHA]) for rgb in ramp] + [
        bytes([*DARKEST_RGB, LAST_CLASS_ALPHA])
    ]


def class_breaks(min_elevation, max_elevation) -> list:
    """Return the upper break of each class. Accepts two numbers or two Columns."""
    step = (max_elevation - min_elevation) / RAMP_STEPS
    return [i * step for i in range(1, NUM_CLASSES)] + [LAST_CLASS_BREAK]


def class_breaks_array(
    min_elevation: Column | str = "min_elevation",
    max_elevation: Column | str = "max_elevation",
) -> Column:
    """Return the upper breaks as an array column."""
    return array(
        *map(lit, class_breaks(to_column(min_elevation), to_column(max_elevation)))
    )


def class_colour_hex(depth_class: Column | str) -> Column:
    """Return the colour of a 1-based depth class as an eight-digit RGBA hex string."""
    colours = lit([rgba.hex().upper() for rgba in class_colours()])
    return element_at(colours, to_column(depth_class))
