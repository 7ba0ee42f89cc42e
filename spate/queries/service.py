"""Queries that parse the flood service's request log and compute the responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spate.functions.geometry import GEOMETRY_HASH_KEY
from spate.operators.requests import ALL_ROUTES
from spate.plans.service import (
    Settings,
    process_new_requests,
    partition_requests_by_route,
)
from spate.queries.inputs import Inputs


def requests_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each request into its route, status and typed arguments."""
    data = Inputs(spark, folder)
    requests = partition_requests_by_route(
        spark, data.request_log(), data.new_folder("sorted")
    ).drop(*GEOMETRY_HASH_KEY)
    return requests.selectExpr(
        "* EXCEPT (received_at, url_path, body_json, geom)",
        "array_size(geom) AS n_polygons",
    )


def elevation_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum elevation within each elevation request's polygon."""
    return _serve_routes(spark, folder, ["elevation"]).select(
        "request_id", "status", "min_elevation", "max_elevation"
    )


def flood_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flooded fraction of each percentages request's polygon at every requested flood level."""
    return _serve_routes(spark, folder, ["percentages"]).select(
        "request_id", "status", "valid_cells", "fractions"
    )


def flood_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rendered PNG for each tile request."""
    return _serve_routes(spark, folder, ["tiles"]).selectExpr(
        "request_id", "status", "class_pixels", "response AS png"
    )


def flood_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the water depth for each point request."""
    return _serve_routes(spark, folder, ["value"]).select(
        "request_id", "status", "in_named_tile", "elevation", "flood_value"
    )


def serve_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to every logged request across all routes, each in its route's format."""
    return _serve_routes(spark, folder, ALL_ROUTES).select(
        "request_id", "route", "status", "numbers", "response"
    )


def _serve_routes(spark: SparkSession, folder: str, routes: Sequence[str]) -> DataFrame:
    data = Inputs(spark, folder)
    config = replace(Settings.from_environment(), catalog=folder)
    return process_new_requests(
        spark, data.request_log(), data.new_folder("responses"), config, routes
    )
