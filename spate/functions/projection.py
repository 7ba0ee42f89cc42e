"""Conversions between longitude/latitude and Web Mercator.

Longitude and latitude are treated as EPSG:4269 without transformation: the datum shift from WGS 84 is
one to two metres, well below the cell size. Both conversions transform the two axes independently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, atan, degrees, radians, sin, sinh, tan, when

from spate.functions.numeric import to_column

# EPSG codes of the analysis CRS (NAD83) and the display CRS (Web Mercator), and the Web Mercator sphere.
GEOGRAPHIC_EPSG = 4269
MERCATOR_EPSG = 3857
EARTH_RADIUS = 6378137.0
MERCATOR_HALF_EXTENT = math.pi * EARTH_RADIUS

MAX_LNG = 180.0
MAX_LAT = 85.0


def is_valid_point(lng: Column | str, lat: Column | str) -> Column:
    """Return whether a point is within the supported longitude/latitude bounds; null if a coordinate is null."""
    return (F.abs(lng) <= MAX_LNG) & (F.abs(lat) <= MAX_LAT)


def to_mercator(lng: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """Convert longitude and latitude to Web Mercator x and y in metres."""
    return radians(lng) * EARTH_RADIUS, asinh(tan(radians(lat))) * EARTH_RADIUS


def from_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert Web Mercator x and y to longitude and latitude in degrees."""
    return degrees(x / EARTH_RADIUS), degrees(atan(sinh(y / EARTH_RADIUS)))


def project(lng: Column | str, lat: Column | str, epsg: int) -> tuple[Column, Column]:
    """Project longitude and latitude to the CRS ``epsg``."""
    if epsg == MERCATOR_EPSG:
        return to_mercator(lng, lat)
    if epsg == GEOGRAPHIC_EPSG:
        return to_column(lng), to_column(lat)
    raise ValueError(f"EPSG:{epsg} is not supported.")


def reproject(
    x: Column, y: Column, source_epsg: Column, target_epsg: int
) -> tuple[Column, Column]:
    """Reproject a point from its per-row ``source_epsg`` to ``target_epsg``."""
    new_x, new_y = (
        to_mercator(x, y) if target_epsg == MERCATOR_EPSG else from_mercator(x, y)
    )
    is_same_crs = source_epsg == target_epsg
    return when(is_same_crs, x).otherwise(new_x), when(is_same_crs, y).otherwise(new_y)


def cell_area(north: Column, south: Column, width: float) -> Column:
    """Return the area in square metres between two latitudes over ``width`` degrees of longitude."""
    return (
        EARTH_RADIUS**2
        * math.radians(width)
        * (sin(radians(north)) - sin(radians(south)))
    )
