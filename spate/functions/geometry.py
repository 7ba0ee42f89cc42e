"""Geometry expressions. A geometry is a nested array: polygons, then closed rings, then ``struct<x, y>`` points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    expr,
    flatten,
    lit,
    struct,
    transform,
    xxhash64,
)

from spate.functions.projection import project

GEOMETRY_HASH_KEY = ["shape_high", "shape_low"]


def project_geometry(geom: Column | str, epsg: int) -> Column:
    """Project each point of a longitude/latitude geometry to the CRS ``epsg``."""

    def project_point(point: Column) -> Column:
        x, y = project(point["x"], point["y"], epsg)
        return struct(x.alias("x"), y.alias("y"))

    return transform(
        geom,
        lambda polygon: transform(polygon, lambda ring: transform(ring, project_point)),
    )


def envelope(geom: Column | str = "geom") -> dict[str, Column]:
    """Return the bounding box of a geometry as ``xmin``, ``ymin``, ``xmax`` and ``ymax`` columns."""
    points = flatten(flatten(geom))
    xs, ys = points["x"], points["y"]
    return {
        "xmin": array_min(xs),
        "ymin": array_min(ys),
        "xmax": array_max(xs),
        "ymax": array_max(ys),
    }


def part_counts(geom: Column | str = "geom") -> dict[str, Column]:
    """Return ``n_polygons``, ``n_rings`` and ``n_points`` (including closing points) for a geometry."""
    rings = flatten(geom)
    return {
        "n_polygons": array_size(geom),
        "n_rings": array_size(rings),
        "n_points": array_size(flatten(rings)),
    }


def geometry_hash_columns(geom: str = "geom") -> dict[str, Column]:
    """Return a 128-bit geometry hash as two columns, so that duplicate geometries are processed only once."""
    # Spark hashes nested arrays as if they were flat, so include the ring sizes to capture the structure.
    ring_sizes = expr(
        f"cast(transform({geom}, polygon -> transform(polygon, ring -> size(ring))) AS string)"
    )
    return {name: xxhash64(lit(name), ring_sizes, geom) for name in GEOMETRY_HASH_KEY}
