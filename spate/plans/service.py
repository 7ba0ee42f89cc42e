"""Batch version of the flood service: reads a request log and writes a response for each request.

Each run appends one entry to a journal in the output folder::

    entries/<run>/answers/<route or refused>/   Parquet: every request with its status and typed result
    entries/<run>/refused/                      JSON lines: rejected requests with their status
    entries/<run>/responses/<route>/            JSON lines of request_id and response
    entries/<run>/responses/tiles/<xx>/<id>.png

Requests already recorded in a committed entry are skipped, so reruns are idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import decode, format_string
from pyspark.sql.types import StructType

from spate.functions.geometry import GEOMETRY_HASH_KEY
from spate.layer import Layer
from spate.operators import answers
from spate.operators.requests import (
    ALL_ROUTES,
    REQUEST_KEY,
    accepted,
    decode_requests,
    is_accepted,
    refused,
    with_request_key,
)
from spate.operators.skew import KeyCounts, count_keys
from spate.runtime import materialize, measured, run_concurrently, write_table
from spate.sources.catalog import open_layer_source
from spate.sources.dataset import BASE_LAYER, MAP_LAYER
from spate.sources.files import Folder, write_files
from spate.sources.journal import Journal
from spate.sources.logs import read_requests, write_json_lines

RESPONSE_SCHEMA = (
    "request_id bigint, route string, status string, min_elevation double, max_elevation double,"
    " valid_cells bigint, fractions array<double>, class_pixels array<bigint>, in_named_tile boolean,"
    " elevation double, flood_value double, numbers array<double>, response binary"
)


@dataclass(frozen=True)
class Settings:
    """The catalog location and the names of the two layers the service reads."""

    catalog: str = "catalog"
    base_layer: str = BASE_LAYER
    map_layer: str = MAP_LAYER

    @classmethod
    def from_environment(cls) -> Settings:
        """Read ``SPATE_CATALOG``, ``SPATE_BASE_LAYER`` and ``SPATE_MAP_LAYER``, using defaults for any not set."""
        return cls(
            os.environ.get("SPATE_CATALOG", cls.catalog),
            os.environ.get("SPATE_BASE_LAYER", cls.base_layer),
            os.environ.get("SPATE_MAP_LAYER", cls.map_layer),
        )


class _RouteHandler(NamedTuple):
    """A route's handler function, the layer it reads, and SQL for the response body and its numeric values.

    If ``shared_by`` is set, requests with equal values in those columns share one result, and
    ``answer`` also receives the request counts per key.
    """

    answer: Callable[..., DataFrame]
    uses_map: bool
    response: str
    numbers: str
    shared_by: list[str] | None = None


def _to_json_sql(value_sql: str) -> str:
    return f"encode(to_json({value_sql}, map('ignoreNullFields', 'false')), 'UTF-8')"


_ROUTE_HANDLERS = {
    "elevation": _RouteHandler(
        answers.elevation_ranges,
        uses_map=False,
        response=_to_json_sql(
            "struct(max_elevation AS maxElevation, min_elevation AS minElevation)"
        ),
        numbers="array(max_elevation, min_elevation)",
        shared_by=GEOMETRY_HASH_KEY,
    ),
    "percentages": _RouteHandler(
        answers.flood_percentages,
        uses_map=False,
        response=_to_json_sql("fractions"),
        numbers="fractions",
    ),
    "tiles": _RouteHandler(
        answers.flood_tiles,
        uses_map=True,
        response="png",
        numbers="array(aggregate(class_pixels, 0D, (coloured, pixels) -> coloured + pixels))",
        shared_by=answers.PICTURE_KEY,
    ),
    "value": _RouteHandler(
        answers.flood_values,
        uses_map=True,
        response=_to_json_sql("struct(flood_value AS floodValue)"),
        numbers="array(flood_value)",
    ),
}


def process_new_requests(
    spark: SparkSession,
    requests_folder: str,
    output_folder: str,
    config: Settings | None = None,
    routes: Sequence[str] = ALL_ROUTES,
) -> DataFrame:
    """Process new requests for ``routes`` from a folder of JSON lines and return all responses to date."""
    config = config or Settings.from_environment()
    journal = Journal(spark, output_folder)
    raw_requests = read_requests(spark, requests_folder)
    if journal.entries():
        raw_requests, processed = with_request_key(raw_requests), journal.read(
            "answers", "request_id bigint, unnamed string"
        )
        raw_requests = raw_requests.join(
            processed,
            [raw_requests[name].eqNullSafe(processed[name]) for name in REQUEST_KEY],
            "left_anti",
        )
    with journal.entry() as entry:
        process_request_batch(raw_requests, entry, config, routes)
    return journal.read("answers", RESPONSE_SCHEMA)


def process_request_batch(
    raw_requests: DataFrame,
    entry: Folder,
    config: Settings,
    routes: Sequence[str] = ALL_ROUTES,
) -> None:
    """Process raw requests against the latest layer versions and write the results to an open journal entry.

    Each route runs as a separate job, so a slow route does not block the others.
    """
    spark = raw_requests.sparkSession
    handled_routes = [route for route in routes if route in _ROUTE_HANDLERS]
    (requests, key_counts), layers = run_concurrently(
        spark,
        lambda: _materialize_and_count_requests(
            decode_requests(raw_requests, routes), handled_routes
        ),
        lambda: _load_route_layers(spark, config, handled_routes),
    )

    def process_route(route: str) -> None:
        responses = _compute_responses(
            accepted(requests, route), route, layers[route], key_counts.get(route)
        )
        table = write_table(
            responses.to(StructType.fromDDL(RESPONSE_SCHEMA)),
            (entry / f"answers/{route}").uri,
        )
        _write_responses(table, route, entry / f"responses/{route}")

    def write_rejected_requests() -> None:
        statuses = with_request_key(refused(requests)).select(
            *REQUEST_KEY, "route", "status"
        )
        statuses.write.parquet((entry / "answers/refused").uri)
        write_json_lines(refused(requests), (entry / "refused").uri)

    run_concurrently(
        spark,
        write_rejected_requests,
        *(partial(process_route, route) for route in layers),
    )


def partition_requests_by_route(
    spark: SparkSession, requests_folder: str, output_folder: str
) -> DataFrame:
    """Write valid decoded requests to ``typed/route=<route>`` and the rest to ``refused``, and return all requests."""
    requests = materialize(decode_requests(read_requests(spark, requests_folder)))
    valid_requests = requests.where("status = 'ok'").drop(
        "status", "url_path", "body_json"
    )
    valid_requests.write.partitionBy("route").parquet(f"{output_folder}/typed")
    write_json_lines(refused(requests), f"{output_folder}/refused")
    return requests


def _materialize_and_count_requests(
    requests: DataFrame, routes: list[str]
) -> tuple[DataFrame, dict[str, KeyCounts]]:
    """Materialize decoded requests and count the requests per key for each route that shares results."""
    route_keys = {
        route: _ROUTE_HANDLERS[route].shared_by
        for route in routes
        if _ROUTE_HANDLERS[route].shared_by
    }
    materialized, *counts = measured(
        requests,
        *(
            count_keys(requests, route_keys[route], is_accepted(route))
            for route in route_keys
        ),
    )
    return materialized, dict(zip(route_keys, counts))


def _load_route_layers(
    spark: SparkSession, config: Settings, routes: list[str]
) -> dict[str, Layer]:
    """Load the layer each route reads. Layers that none of the routes use need not exist."""
    source = open_layer_source(spark, config.catalog)
    layers = {
        uses_map: (
            source.pyramid(config.map_layer)
            if uses_map
            else source.layer(config.base_layer)
        ).measured()
        for uses_map in {_ROUTE_HANDLERS[route].uses_map for route in routes}
    }
    return {route: layers[_ROUTE_HANDLERS[route].uses_map] for route in routes}


def _compute_responses(
    requests: DataFrame, route: str, layer: Layer, key_counts: KeyCounts | None
) -> DataFrame:
    handler = _ROUTE_HANDLERS[route]
    results = (
        handler.answer(requests, layer, key_counts)
        if key_counts
        else handler.answer(requests, layer)
    )
    return results.selectExpr(
        "*",
        f"'{route}' AS route",
        "'ok' AS status",
        f"{handler.numbers} AS numbers",
        f"{handler.response} AS response",
    )


def _write_responses(responses: DataFrame, route: str, folder: Folder) -> None:
    if route == "tiles":
        path_sql = (
            "format_string('%02x/%d.png', request_id & 255, request_id) AS file_path"
        )
        write_files(responses.selectExpr(path_sql, "response AS file_bytes"), folder)
    else:
        json_line = format_string(
            '{"request_id":%d,"response":%s}', "request_id", decode("response", "UTF-8")
        )
        responses.select(json_line).write.text(folder.uri)
