"""Point-in-polygon joins.

Points are equi-joined to shape edges on small grid buckets, so each point is tested against only
the few edges near its y coordinate, regardless of how complex the geometry is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    shiftright,
)

from spate.functions.flood import flood_depth, flood_threshold
from spate.functions.geometry import GEOMETRY_HASH_KEY, envelope, geometry_hash_columns
from spate.functions.projection import project
from spate.grid import CELL_KEY, Grid
from spate.layer import Layer
from spate.operators.columns import explode_range
from spate.operators.cuts import ThresholdQueries
from spate.operators.points import sample
from spate.operators.shapes import edges, crosses_west_sql
from spate.operators.skew import PACK_PAIR_KEY, salted_join, join_many_to_many, spread
from spate.runtime import materialize

# Shapes are indexed in buckets 8 cells high, which leaves few edges to test per point. The bucket
# width starts at 32 cells and is multiplied by 256 until the shape spans at most 256 buckets.
_BUCKET_ROW_BITS = 3
_BUCKET_COL_BITS = 5
_WIDENING_BITS = 8
_BUCKET_KEY = ["col_bits", "bucket_col", "bucket_row"]
_ROWS_PER_PACK = 1024


def join_shapes(points: DataFrame, shapes: DataFrame, grid: Grid) -> DataFrame:
    """Join each point to the shapes that contain it, using its exact position rather than its cell centre.

    The result has all columns of both inputs except ``geom``; these must uniquely identify each
    input's rows. Skewed buckets are split by point and by shape, so all edge crossings for a
    point-shape pair are produced and counted in one task, and the matches are never shuffled.
    """
    shape_keys = shapes.drop("geom").columns
    shapes = shapes.withColumn("col_bits", _bucket_col_bits(grid))
    bucketed_edges = materialize(_assign_edges_to_buckets(shapes, shape_keys, grid))
    distinct_col_bits = [
        row.col_bits for row in bucketed_edges.select("col_bits").distinct().collect()
    ]
    bucketed_points = materialize(
        points.withColumns(dict(zip("xy", project("lng", "lat", grid.epsg))))
        .withColumn("col_bits", explode(lit(distinct_col_bits).cast("array<int>")))
        .withColumns(
            {
                "bucket_col": _bucket_col(grid, col("x")),
                "bucket_row": _bucket_row(grid, col("y")),
            }
        )
    )
    match_keys = [*_BUCKET_KEY, *PACK_PAIR_KEY, *points.columns, *shape_keys]
    return (
        join_many_to_many(
            bucketed_points,
            bucketed_edges,
            _BUCKET_KEY,
            _ROWS_PER_PACK,
            left_by=points.columns,
            right_by=shape_keys,
        )
        .where(f"x <= east AND {crosses_west_sql('x', 'y')}")
        .groupBy(*match_keys, "polygon")
        .count()
        .where("count & 1 = 1")
        .select(*match_keys)
        .distinct()
        .select(*points.columns, *shape_keys)
    )


def compute_exposure(
    probes: DataFrame,
    floods: DataFrame,
    zones: DataFrame,
    layer: Layer,
    id_cols: list[str],
) -> DataFrame:
    """Per flood, count the ``points`` on valid cells in its zone and the ``wet_points``, and find their ``max_depth``.

    Only zones referenced by a flood are tested, and identical geometries are deduplicated first.
    """
    queried_zones = zones.join(
        floods.select("zone_id").distinct(), "zone_id", "left_semi"
    ).withColumns(geometry_hash_columns())
    shapes = queried_zones.select(*GEOMETRY_HASH_KEY, "geom").dropDuplicates(
        GEOMETRY_HASH_KEY
    )
    valid_probes = sample(probes.select("probe_id", "lng", "lat"), layer).where(
        "elevation IS NOT NULL"
    )
    elevation_counts = (
        join_shapes(valid_probes.drop(*CELL_KEY), shapes, layer.grid)
        .groupBy(*GEOMETRY_HASH_KEY, "elevation")
        .count()
    )
    keyed_floods = salted_join(
        floods,
        zones.withColumns(geometry_hash_columns()).select(
            "zone_id", *GEOMETRY_HASH_KEY
        ),
        ["zone_id"],
        "left",
        by=id_cols,
    )
    queries = ThresholdQueries(
        keyed_floods.withColumn("cut", flood_threshold()), GEOMETRY_HASH_KEY, by=id_cols
    )
    return queries.tally(
        queries.with_lists(elevation_counts, by=["elevation"]), points="count"
    ).select(
        *id_cols,
        col("points_total").alias("points"),
        col("points_below").alias("wet_points"),
        flood_depth("lowest", "min_elevation", "flood_level").alias("max_depth"),
    )


def _assign_edges_to_buckets(
    shapes: DataFrame, keys: list[str], grid: Grid
) -> DataFrame:
    """Replicate each edge to every bucket from its own to its polygon's ``east`` bound in that bucket row."""
    edges_by_row = (
        edges(shapes, [*keys, "col_bits"], grid.epsg)
        .where("south_y < north_y")
        .withColumns(
            {
                "first": _bucket_row(grid, col("north_y")),
                "last": _bucket_row(grid, col("south_y")),
            }
        )
        .withColumn("bucket_row", explode_range("first", "last"))
    )
    west = least("south_x", "north_x")
    east = F.max(greatest("south_x", "north_x")).over(
        Window.partitionBy(*keys, "bucket_row", "polygon")
    )
    return (
        spread(edges_by_row.drop("first", "last"), keys[0], "bucket_row")
        .withColumn("east", east)
        .withColumns(
            {"first": _bucket_col(grid, west), "last": _bucket_col(grid, col("east"))}
        )
        .withColumn("bucket_col", explode_range("first", "last"))
        .drop("first", "last")
    )


def _bucket_col_bits(grid: Grid) -> Column:
    bbox = envelope()
    west, east = (
        grid.col_at(project(bbox[bound], bbox["ymin"], grid.epsg)[0])
        for bound in ("xmin", "xmax")
    )
    widening_steps = floor(
        log2(shiftright(east - west, _BUCKET_COL_BITS) + 1) / _WIDENING_BITS
    )
    return (widening_steps * _WIDENING_BITS + _BUCKET_COL_BITS).cast("int")


def _bucket_col(grid: Grid, x: Column) -> Column:
    return call_function("shiftright", grid.col_at(x), col("col_bits"))


def _bucket_row(grid: Grid, y: Column) -> Column:
    return shiftright(grid.row_at(y), _BUCKET_ROW_BITS)
