"""Size a flood barrier along the outline of each zone.

Shells (exterior rings) are split into *pieces*, one per cell crossed, which are joined to the layer once
regardless of the number of floods. Even the number of wet stretches then reduces to a sum over values
below the flood threshold (:mod:`spate.operators.cuts`): +1 for each wet piece, -1 for each pair of
adjacent wet pieces, and +1 for a fully submerged ring.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    cos,
    explode,
    first,
    floor,
    greatest,
    hypot,
    lead,
    least,
    lit,
    radians,
    sequence,
    try_divide,
    when,
)

from spate.functions.flood import flood_depth, flood_threshold
from spate.functions.numeric import finite_or_null
from spate.functions.projection import EARTH_RADIUS
from spate.grid import Grid
from spate.layer import Layer
from spate.operators.cells import with_block_key
from spate.operators.columns import named_aggregates, compute_once
from spate.operators.cuts import ThresholdQueries
from spate.operators.skew import spread
from spate.runtime import materialize

_RING_KEY = ["zone_id", "polygon"]
_MIN_LENGTH_DEGREES = 1e-9
# Pieces are sorted within chunks (legs) of about this many cells, so no single task sorts a whole ring.
_LEG_CELLS = 4096


def measure_barriers(
    floods: DataFrame, zones: DataFrame, layer: Layer, ids: list[str]
) -> DataFrame:
    """Measure the barrier along each flood's zone shells on a geographic layer, in ground metres.

    ``outline_m`` is the total length, ``unknown_m`` the length over NoData and ``barrier_m`` the wet length.
    ``stretches`` counts the contiguous wet sections, ``face_m2`` is their length times their depth, and
    ``max_height`` is their maximum depth. Holes are ignored, and overlapping shells each count in full.
    """
    requested_zones = zones.join(
        floods.select("zone_id").distinct().hint("merge"), "zone_id", "left_semi"
    )
    # Treat NoData as infinitely high, so neither the piece nor any pair containing it is ever flooded.
    elevation = coalesce(finite_or_null(F.expr("cells[place]")), lit(math.inf)).alias(
        "elevation"
    )
    joined = layer.fetch(
        with_block_key(split_shells_by_cell(requested_zones, layer.grid)), "left"
    )
    pieces = materialize(
        joined.select(*_RING_KEY, "leg", "edge", "share", "metres", elevation)
    )

    queries = ThresholdQueries(
        floods.withColumn("cut", flood_threshold()), ["zone_id"], by=ids
    )
    is_known_sql = "elevation < double('inf')"
    sums = queries.tally(
        queries.with_lists(_samples(pieces), by=["elevation"]),
        metres="metres",
        unknown=f"if({is_known_sql}, 0D, metres)",
        ground=f"if({is_known_sql}, metres * elevation, 0D)",
        stretches="stretches",
    )
    face_area_sql = (
        "flood_level * metres_below - (ground_below - min_elevation * metres_below)"
    )
    return sums.withColumn(
        "max_height", flood_depth("lowest", "min_elevation", "flood_level")
    ).selectExpr(
        *ids,
        "metres_total AS outline_m",
        "unknown_total AS unknown_m",
        "metres_below AS barrier_m",
        f"if(metres_below > 0, least(greatest({face_area_sql}, 0D), metres_below * max_height), 0D) AS face_m2",
        "max_height",
        "stretches_below AS stretches",
    )


def split_shells_by_cell(zones: DataFrame, grid: Grid) -> DataFrame:
    """Split shells at cell boundaries, returning each piece's length in ``metres`` and the cell at its midpoint.

    Pieces are ordered along a ring by ``leg``, ``edge`` and ``share``, their fractional start offset on the edge.
    """
    x0, y0, dx, dy = map(col, ("x0", "y0", "dx", "dy"))
    preceding_window = (
        Window.partitionBy(*_RING_KEY)
        .orderBy("edge")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edges = (
        zones.selectExpr(
            "zone_id",
            "posexplode(transform(geom, rings -> rings[0])) AS (polygon, ring)",
        )
        .selectExpr("*", "explode(sequence(1, size(ring) - 1)) AS edge")
        .selectExpr(
            *_RING_KEY,
            "edge",
            "ring[edge - 1].x AS x0",
            "ring[edge - 1].y AS y0",
            "ring[edge] AS stop",
        )
        .selectExpr("* EXCEPT (stop)", "stop.x - x0 AS dx", "stop.y - y0 AS dy")
        .withColumn("cells", ceil(F.abs(dx) / grid.cell_w + F.abs(dy) / grid.cell_h))
        .withColumn(
            "cells_before", coalesce(F.sum("cells").over(preceding_window), lit(0))
        )
    )
    full_edges = spread(edges, *_RING_KEY, "edge").withColumns(
        {"share": lit(0.0), "end_share": lit(1.0)}
    )
    pieces = _split_at_grid_lines(
        _split_at_grid_lines(full_edges, x0, dx, grid.origin_x, grid.cell_w),
        y0,
        dy,
        grid.origin_y,
        -grid.cell_h,
    )
    fraction = F.expr("end_share - share")
    midpoint = F.expr("(share + end_share) / 2")
    lng, lat = x0 + midpoint * dx, y0 + midpoint * dy
    metres = EARTH_RADIUS * radians(
        hypot(fraction * dx * cos(radians(lat)), fraction * dy)
    )
    return pieces.where(fraction * hypot(dx, dy) >= _MIN_LENGTH_DEGREES).select(
        *_RING_KEY,
        F.expr(f"floor((cells_before + share * cells) / {_LEG_CELLS}) AS leg"),
        "edge",
        "share",
        metres.alias("metres"),
        grid.col_at(lng).alias("cell_col"),
        grid.row_at(lat).alias("cell_row"),
    )


def _split_at_grid_lines(
    segments: DataFrame, start: Column, delta: Column, origin: float, step: float
) -> DataFrame:
    """Split edge segments, from ``share`` to ``end_share``, at the grid lines ``origin + n * step`` on one axis."""
    first_idx, last_idx = (
        floor((start + col(name) * delta - origin) / step)
        for name in ("share", "end_share")
    )
    cell_idx = col("lane")
    crossings = [
        try_divide(origin + (cell_idx + side) * step - start, delta) for side in (0, 1)
    ]
    clipped_bounds = {
        "enters": when(
            cell_idx != first_idx, greatest("share", least(*crossings))
        ).otherwise(col("share")),
        "leaves": when(
            cell_idx != last_idx, least("end_share", greatest(*crossings))
        ).otherwise(col("end_share")),
    }
    exploded = compute_once(
        segments.withColumn("lane", explode(sequence(first_idx, last_idx))),
        clipped_bounds,
    )
    return exploded.drop("lane", "share", "end_share").withColumnsRenamed(
        {"enters": "share", "leaves": "end_share"}
    )


def _samples(pieces: DataFrame) -> DataFrame:
    """Sum the outline ``metres`` and the change in ``stretches`` when flooded, per zone and ``elevation``."""
    leg_window = Window.partitionBy(*_RING_KEY, "leg").orderBy("edge", "share")
    within_legs = pieces.withColumn(
        "next", lead("elevation").over(leg_window)
    ).selectExpr(
        "zone_id",
        "stack(2, elevation, metres, 1, greatest(elevation, next), 0D, if(next IS NULL, 0, -1))"
        " AS (elevation, metres, stretches)",
    )
    legs = pieces.groupBy(*_RING_KEY, "leg").agg(
        *named_aggregates(
            first="min_by(elevation, struct(edge, share))",
            last="max_by(elevation, struct(edge, share))",
            highest="max(elevation)",
        )
    )
    ring_window = Window.partitionBy(*_RING_KEY).orderBy("leg")
    window_exprs = {
        "next": lead("first"),
        "start": first("first"),
        "top": F.max("highest"),
    }
    between_legs = legs.withColumns(
        {name: expr.over(ring_window) for name, expr in window_exprs.items()}
    ).selectExpr(
        "zone_id",
        "stack(2, greatest(last, coalesce(next, start)), 0D, -1, top, 0D, if(next IS NULL, 1, 0))",
    )
    return (
        within_legs.union(between_legs)
        .groupBy("zone_id", "elevation")
        .agg(*named_aggregates(metres="sum(metres)", stretches="sum(stretches)"))
    )
