"""Parsing and validation of the flood service's raw request log into a single typed table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from spate.functions import json
from spate.functions.geometry import GEOMETRY_HASH_KEY, geometry_hash_columns
from spate.functions.projection import is_valid_point
from spate.grid import MAP_TILE_KEY, has_valid_map_tile_key
from spate.operators.columns import compute_once
from spate.operators.shapes import with_geometry
from spate.operators.skew import spread


class Route(NamedTuple):
    """A route's URL path prefix and the typed columns required for its requests."""

    prefix: str
    columns: tuple[str, ...]


# The service's routes, and the mapping from column names to JSON fields in the request body.
ROUTES = {
    "elevation": Route("/elevation", ("geom",)),
    "percentages": Route(
        "/flood-percentages", ("geom", "min_elevation", "flood_levels")
    ),
    "tiles": Route(
        "/flood-tiles/",
        (*MAP_TILE_KEY, "geom", "min_elevation", "max_elevation", "flood_level"),
    ),
    "value": Route(
        "/flood-value/", (*MAP_TILE_KEY, "lng", "lat", "min_elevation", "flood_level")
    ),
}
BODY_FIELDS = {
    "lng": "lng",
    "lat": "lat",
    "min_elevation": "minElevation",
    "max_elevation": "maxElevation",
    "flood_level": "floodLevel",
    "flood_levels": "floodLevels",
    "geom": "multiPolygon",
}
OTHER_ROUTE = "other"
ALL_ROUTES = (*ROUTES, OTHER_ROUTE)
REQUEST_KEY = ["request_id", "unnamed"]

_TILE_PATH_PATTERN = "^/[a-z-]+/([0-9]+)/([0-9]+)/([0-9]+)"


def filter_by_route(log: DataFrame, routes: Sequence[str] = ALL_ROUTES) -> DataFrame:
    """Add a ``route`` column to a raw log and keep only the rows that match ``routes``."""
    when_clauses = " ".join(
        f"WHEN startswith(url_path, '{route.prefix}') THEN '{name}'"
        for name, route in ROUTES.items()
    )
    return log.withColumn(
        "route", F.expr(f"CASE {when_clauses} ELSE '{OTHER_ROUTE}' END")
    ).where(col("route").isin(*routes))


def with_request_key(log: DataFrame) -> DataFrame:
    """Add the fallback column of :data:`REQUEST_KEY`: a hash of the body for rows with no ``request_id``."""
    return log.withColumn(
        "unnamed", F.expr("if(request_id IS NULL, sha2(body_json, 256), NULL)")
    )


def decode_requests(log: DataFrame, routes: Sequence[str] = ALL_ROUTES) -> DataFrame:
    """Deduplicate and parse the requests to ``routes``, adding ``route``, ``status`` and typed arguments.

    The status is the first match among ``unknown_route``, ``bad_tile``, ``bad_body``, ``bad_geometry``
    and ``ok``. An argument is null unless the status is ``ok`` and the route requires it.
    The geometry's hash is added as :data:`GEOMETRY_HASH_KEY`.
    """
    requests = spread(
        with_request_key(filter_by_route(log, routes))
        .dropDuplicates(REQUEST_KEY)
        .drop("unnamed")
    )
    parsed = json.with_parsed_json(requests, "body_json", "body")
    json_values = {
        name: json.JsonValue("body").member(json_key)
        for name, json_key in BODY_FIELDS.items()
    }
    polygon = json_values.pop("geom")
    levels = json_values.pop("flood_levels")
    field_exprs = {name: value.number() for name, value in json_values.items()}
    field_exprs |= {
        "flood_levels": levels.number_list(),
        "has_polygon": f"geom IS NOT NULL OR {polygon.is_object()}",
    }
    for group, name in enumerate(MAP_TILE_KEY, 1):
        field_exprs[name] = (
            f"try_cast(regexp_extract(url_path, '{_TILE_PATH_PATTERN}', {group}) AS int)"
        )
    typed = compute_once(
        with_geometry(parsed, polygon),
        {name: F.expr(expr) for name, expr in field_exprs.items()},
    )
    argument_exprs = [
        f"if(status = 'ok' AND {_route_requires_sql(name)}, {name}, NULL) AS {name}"
        for name in (*MAP_TILE_KEY, *BODY_FIELDS)
    ]
    decoded = typed.withColumn("status", _request_status()).selectExpr(
        *requests.columns, "status", *argument_exprs
    )
    return decoded.withColumns(geometry_hash_columns())


def is_accepted(route: str) -> Column:
    """Return a predicate that matches valid decoded requests for ``route``."""
    return (col("route") == route) & (col("status") == "ok")


def accepted(requests: DataFrame, route: str) -> DataFrame:
    """Return the valid decoded requests for ``route``, with only that route's arguments."""
    columns = ROUTES[route].columns
    hash_columns = GEOMETRY_HASH_KEY if "geom" in columns else []
    return requests.where(is_accepted(route)).select(
        "request_id", "received_at", *columns, *hash_columns
    )


def refused(requests: DataFrame) -> DataFrame:
    """Return the decoded requests that failed validation, with their status and raw text."""
    return requests.where("status != 'ok'").drop(
        *MAP_TILE_KEY, *BODY_FIELDS, *GEOMETRY_HASH_KEY
    )


def _request_status() -> Column:
    missing_checks = {name: f"{name} IS NULL" for name in BODY_FIELDS} | {
        "geom": "NOT has_polygon"
    }
    missing_required_sql = " OR ".join(
        f"({_route_requires_sql(name)} AND {check})"
        for name, check in missing_checks.items()
    )
    has_valid_geometry = when(
        F.expr(_route_requires_sql("geom")), isnotnull("geom")
    ).otherwise(is_valid_point("lng", "lat"))
    return (
        when(col("route") == OTHER_ROUTE, "unknown_route")
        .when(
            F.expr(_route_requires_sql("zoom")) & ~has_valid_map_tile_key(), "bad_tile"
        )
        .when(F.expr(missing_required_sql), "bad_body")
        .when(~has_valid_geometry, "bad_geometry")
        .otherwise("ok")
    )


def _route_requires_sql(column: str) -> str:
    route_names = ", ".join(
        f"'{name}'" for name, route in ROUTES.items() if column in route.columns
    )
    return f"route IN ({route_names})"
