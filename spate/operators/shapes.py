"""Parse GeoJSON polygons into geometries and explode geometries into edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, expr, xxhash64

from spate.functions import json
from spate.functions.projection import MAX_LAT, MAX_LNG, project
from spate.operators import bloom
from spate.operators.columns import compute_once
from spate.operators.skew import KeyCounts, count_keys, join_many_to_many, spread
from spate.runtime import Metric, measured

_COPIES_PER_PACK = 256

# Matches coordinates that are missing, or that contain an empty list or a position with a single number.
_SHORT_POSITION_PATTERN = r"^$|\[[-+.0-9E]*+\]"

_POSITIONS_SQL = f"""
    from_json(
        CASE WHEN _numbers RLIKE r'{_SHORT_POSITION_PATTERN}' THEN NULL
             WHEN _kind = 'MultiPolygon' THEN _numbers
             WHEN _kind = 'Polygon' THEN concat('[', _numbers, ']')
        END,
        'array<array<array<array<double>>>>')
"""

_CLOSED_RINGS_SQL = f"""
    transform({_POSITIONS_SQL}, polygon -> transform(
        transform(polygon, ring -> transform(ring, p -> named_struct('x', p[0], 'y', p[1]))),
        ring -> if(ring[0] = element_at(ring, -1), ring, concat(ring, slice(ring, 1, 1)))))
"""

_VALIDATION_ERROR_SQL = f"""
    CASE WHEN NOT _is_json THEN 'not JSON'
         WHEN NOT coalesce(_kind IN ('MultiPolygon', 'Polygon'), false) THEN 'not a MultiPolygon or Polygon'
         WHEN _closed IS NULL THEN 'coordinates are not positions nested to match the type'
         WHEN greatest(array_max(_points.x), -array_min(_points.x)) > {MAX_LNG}
           OR greatest(array_max(_points.y), -array_min(_points.y)) > {MAX_LAT} THEN 'point off the map'
         WHEN exists(flatten(_closed), ring -> size(ring) < 4) THEN 'ring of fewer than four points'
    END
"""


def with_geometry(df: DataFrame, geojson: json.JsonValue) -> DataFrame:
    """Add ``geom`` from a parsed GeoJSON value, or a validation error in ``problem`` if it is invalid.

    A Polygon becomes a single-polygon geometry, open rings are closed and Z coordinates are dropped.
    Nothing else is repaired: the even-odd rule is well defined for any winding order or self-intersection.
    """
    validated_df = (
        df.selectExpr(
            "*",
            f"{geojson.document} IS NOT NULL AS _is_json",
            f"{geojson.member('type').string()} AS _kind",
            f"{geojson.member('coordinates').only_numbers(finite=False)} AS _numbers",
        )
        .selectExpr("*", f"{_CLOSED_RINGS_SQL} AS _closed")
        .selectExpr("*", "flatten(flatten(_closed)) AS _points")
        .selectExpr("*", f"{_VALIDATION_ERROR_SQL} AS _problem")
    )
    output_cols = {
        "geom": expr("if(_problem IS NULL, _closed, NULL)"),
        "problem": col("_problem"),
    }
    return compute_once(validated_df, output_cols).select(*df.columns, *output_cols)


def parse_zones(zones: DataFrame) -> DataFrame:
    """Add ``geom`` and ``problem`` to a DataFrame of ``zone_id`` and raw ``geojson`` strings."""
    parsed_df = json.with_parsed_json(spread(zones), "geojson", "document")
    return with_geometry(parsed_df, json.JsonValue("document")).drop("document")


def get_valid_zones(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed zones that have a valid geometry, without the raw GeoJSON."""
    return parsed_df.where("problem IS NULL").drop("geojson", "problem")


def get_invalid_zones(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed zones that failed validation, with the raw GeoJSON and the error."""
    return parsed_df.where("problem IS NOT NULL").select(
        "zone_id", "geojson", "problem"
    )


def with_zone_geometry(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each row to its zone's ``geom``. Rows must be distinct and may be heavily skewed by zone.

    A bounded-size Bloom filter drops most unreferenced geometries before the shuffle.
    """
    join_keys = ["zone_id"]
    key_hash = xxhash64(col("zone_id").cast(df.schema["zone_id"].dataType))
    df, zone_counts, num_zones = measured(
        df, count_keys(df, join_keys), Metric(approx_count_distinct("zone_id"), int)
    )
    geometries = bloom.apply_bloom_filter(
        zones.select("zone_id", "geom"), key_hash, df, num_zones
    )
    counts = zone_counts, KeyCounts.at_most(1)
    joined_df = join_many_to_many(
        df,
        geometries,
        join_keys,
        _COPIES_PER_PACK,
        left_by=df.columns,
        right_by=join_keys,
        counts=counts,
    )
    return joined_df.select(*df.columns, "geom")


def edges(shapes: DataFrame, keys: list[str], epsg: int) -> DataFrame:
    """Return one row per ring edge of each ``geom``, projected to the CRS ``epsg``.

    Columns are ``keys``, ``polygon``, and the endpoints as ``south_x``, ``south_y``, ``north_x`` and
    ``north_y``. Because the endpoints are ordered, two shapes that share an edge compute bit-identical
    crossings, regardless of ring orientation.
    """
    x0, y0 = project("start.x", "start.y", epsg)
    x1, y1 = project("stop.x", "stop.y", epsg)
    return (
        shapes.selectExpr(*keys, "posexplode(geom) AS (polygon, rings)")
        .selectExpr(*keys, "polygon", "explode(rings) AS ring")
        .selectExpr(
            *keys, "polygon", "ring", "explode(sequence(1, size(ring) - 1)) AS point"
        )
        .selectExpr(*keys, "polygon", "ring[point - 1] AS start", "ring[point] AS stop")
        .withColumns({"x0": x0, "y0": y0, "x1": x1, "y1": y1})
        .selectExpr(
            *keys,
            "polygon",
            "if(y0 <= y1, x0, x1) AS south_x",
            "least(y0, y1) AS south_y",
            "if(y0 <= y1, x1, x0) AS north_x",
            "greatest(y0, y1) AS north_y",
        )
    )


def crossing_x_sql(y: str) -> str:
    """Return SQL for the x coordinate at which a non-horizontal edge crosses ``y``."""
    return f"(south_x + ({y} - south_y) * (north_x - south_x) / (north_y - south_y))"


def crosses_west_sql(x: str, y: str) -> str:
    """Return a SQL predicate for whether an edge crosses a ray cast west from a point, including the point.

    A point is inside a polygon if the crossing count is odd. Left and top edges are therefore inclusive and
    right and bottom edges exclusive, so shapes that only share an edge never contain the same point.
    """
    return f"if(south_y < {y} AND {y} <= north_y, {crossing_x_sql(y)} <= {x}, false)"
