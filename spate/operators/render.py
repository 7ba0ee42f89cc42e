"""Flood map tile rendering: wet cells are coloured by depth class and all other cells are transparent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from spate.functions import legend
from spate.grid import MAP_TILE_SIZE
from spate.kernels.blocks import Raster
from spate.kernels.png import PngWriter
from spate.operators.cover import ShapeCoverage
from spate.operators.flood_tiles import map_flood_tiles
from spate.operators.skew import salted_join

# Together with the shape and tile keys, these columns uniquely determine a rendered image.
RENDER_PARAMS = ["min_elevation", "max_elevation", "flood_level"]


def render_flood_tiles(floods: DataFrame, coverage: ShapeCoverage) -> DataFrame:
    """Return the ``png`` and per-class pixel counts (``class_pixels``) for each flood and non-blank map tile."""
    writer = PngWriter(MAP_TILE_SIZE)
    palette = np.frombuffer(
        b"".join(legend.class_colours()) + bytes(4), np.uint8
    ).reshape(-1, 4)

    def render_tile(depths: Raster, dem: Raster, flood: dict) -> Iterator[tuple]:
        # The running maximum makes the breaks sorted without changing which is the first one >= a given depth.
        # Dry cells are NaN, which sorts after every break and so maps to the transparent palette entry.
        breaks = np.fmax.accumulate(
            legend.class_breaks(flood["min_elevation"], flood["max_elevation"])
        )
        classes = np.searchsorted(breaks, depths.values)
        counts = np.bincount(classes.ravel(), minlength=legend.NUM_CLASSES)[
            : legend.NUM_CLASSES
        ]
        if counts.any():
            yield counts, writer.encode(
                palette[classes], depths.col % MAP_TILE_SIZE, depths.row % MAP_TILE_SIZE
            )

    return map_flood_tiles(
        floods, coverage, render_tile, "class_pixels array<bigint>, png binary"
    )


def with_rendered_tiles(
    tile_requests: DataFrame, coverage: ShapeCoverage, salts: Column | None = None
) -> DataFrame:
    """Add ``png`` and ``class_pixels`` to each tile request, deduplicating identical requests before rendering."""
    render_key = [*coverage.keys, *RENDER_PARAMS]
    rendered = render_flood_tiles(
        tile_requests.select(*render_key).distinct(), coverage
    ).select(*render_key, "class_pixels", "png")
    defaults = {
        "class_pixels": expr(f"array_repeat(0L, {legend.NUM_CLASSES})"),
        "png": blank_tile_png(),
    }
    return salted_join(
        tile_requests,
        rendered.hint("merge"),
        render_key,
        "left",
        by=tile_requests.columns,
        salts=salts,
    ).withColumns({name: coalesce(name, value) for name, value in defaults.items()})


def blank_tile_png() -> Column:
    """Return a fully transparent PNG tile as a literal column."""
    return lit(PngWriter(MAP_TILE_SIZE).blank())
