"""Queries that replay archived tables through the streaming jobs as out-of-order micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from spate.grid import CELL_KEY
from spate.operators.cells import explode_masked_cells
from spate.operators.mosaic import unstitch
from spate.plans.service import Settings
from spate.queries.ingest import NATIVE_FILES_PREFIX
from spate.queries.inputs import Inputs
from spate.sources.dataset import BASE_LAYER
from spate.sources.logs import Landing
from spate.sources.replay import REPLAY_BATCHES, write_replay_files
from spate.streaming import answers, layers


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest the EPSG:4269 files into a base layer and return each cell with its source file."""
    data = Inputs(spark, folder)
    landing_dir, num_files = data.unpacked_files(NATIVE_FILES_PREFIX)
    landing = Landing(
        landing_dir, files_per_batch=math.ceil(max(num_files, 1) / REPLAY_BATCHES)
    )
    state_dir = data.new_folder("stream")
    manifest = data.file_manifest(NATIVE_FILES_PREFIX)
    layer = layers.ingest_files(
        landing,
        data.new_catalog(),
        BASE_LAYER,
        data.grid(),
        state_dir,
        manifest=manifest,
    )
    path = concat(lit(NATIVE_FILES_PREFIX), "source.file_path").alias("file_path")
    return explode_masked_cells(unstitch(layer.blocks)).select(
        *CELL_KEY, "elevation", path
    )


def stream_elevation_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each zone's elevation range as survey sheets arrive."""
    data = Inputs(spark, folder)
    landing = write_replay_files(
        data.table("survey_sheets"), data.new_folder("landing")
    )
    return layers.track_ranges(
        landing,
        data.zones,
        data.new_catalog(BASE_LAYER),
        BASE_LAYER,
        data.new_folder("stream"),
    )


def stream_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log and return the responses across all routes, each in its route's format."""
    data = Inputs(spark, folder)
    landing = write_replay_files(
        data.table("api_requests"), data.new_folder("landing"), "json"
    )
    responses = answers.serve_requests(
        spark, landing, Settings(catalog=folder), data.new_folder("stream")
    )
    return responses.select("request_id", "route", "status", "numbers", "response")


def stream_flood_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log and compute the flooded fraction for each percentages request and flood level."""
    data = Inputs(spark, folder)
    landing = write_replay_files(
        data.table("api_requests"), data.new_folder("landing"), "json"
    )
    return answers.serve_percentages(
        spark, landing, data.base, data.new_folder("stream")
    )


def stream_flood_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the probes and compute the water depth at each valid probe."""
    data = Inputs(spark, folder)
    landing = write_replay_files(data.table("point_probes"), data.new_folder("landing"))
    return answers.serve_probes(
        spark, landing, data.pyramid(), data.new_folder("stream")
    )


def stream_wet_probe_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate flooded probe counts and water depths per zone and hour."""
    data = Inputs(spark, folder)
    landing = write_replay_files(data.table("point_probes"), data.new_folder("landing"))
    return answers.monitor_probes(
        spark, landing, data.pyramid(), data.new_folder("stream")
    )


def stream_tile_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the tile views and cache each distinct tile image they request."""
    data = Inputs(spark, folder)
    landing = write_replay_files(data.table("tile_views"), data.new_folder("landing"))
    return answers.cache_tiles(
        spark, landing, data.zones, data.pyramid(), data.new_folder("stream")
    )
