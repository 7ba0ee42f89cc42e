"""Ingest folders of GeoTIFF files into the base layer and the map pyramid.

Where files overlap, each cell takes the first valid elevation in file path order.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_xor, col, count, lit, struct, xxhash64

from spate.functions.projection import GEOGRAPHIC_EPSG, MERCATOR_EPSG
from spate.grid import Grid
from spate.layer import Layer
from spate.operators import pyramid
from spate.operators.cells import summarize_tiles
from spate.operators.columns import named_aggregates, create_local_df
from spate.operators.layout import compute_layouts
from spate.operators.mosaic import count_source_contributions, stitch
from spate.operators.resample import warp
from spate.runtime import observe, run_concurrently, generate_unique_name
from spate.sources.attributes import ZoomLevel
from spate.sources.catalog import Catalog, write_partition_key
from spate.sources.dataset import BASE_LAYER, MAP_LAYER
from spate.sources.files import Folder, list_files
from spate.sources.geotiff import ValidatedFiles, validate_files

_log = logging.getLogger(__name__)

_ZOOM_SUMMARY_SCHEMA = (
    "zoom int, tiles bigint, valid_cells bigint, min_elevation double, max_elevation double,"
    " mean_elevation double"
)
_VERDICT_SQL = """
    CASE WHEN problem IS NOT NULL THEN 'refused'
         WHEN offered_cells = 0 THEN 'no_data'
         WHEN used_cells = 0 THEN 'hidden'
         WHEN used_cells < offered_cells THEN 'partly_used'
         ELSE 'used'
    END AS verdict
"""


class IngestResult(NamedTuple):
    """The zoom levels published by an ingest run and the folder listing its rejected files.

    ``zooms`` is empty if no file was accepted. ``refused_folder`` is None if the run resumed an
    earlier one that had already read the files.
    """

    zooms: list[int]
    refused_folder: str | None


def ingest_base_layer(
    input_folder: str, catalog: Catalog, name: str = BASE_LAYER
) -> IngestResult:
    """Ingest a folder's EPSG:4269 files as a single layer at zoom 0, using the finest input resolution."""
    folder = Folder.at(catalog.spark, input_folder)
    levels, rejected_folder = _stage_files(
        list_files(catalog.spark, folder), folder, GEOGRAPHIC_EPSG, catalog, name
    )
    if levels:
        catalog.publish(name, levels)
    return IngestResult([level.zoom for level in levels], rejected_folder)


def ingest_pyramid(
    input_folder: str,
    catalog: Catalog,
    name: str = MAP_LAYER,
    method: str = pyramid.NEAREST,
    resume: bool = False,
) -> IngestResult:
    """Ingest a folder's Web Mercator files at their maximum zoom and every coarser level down to 0.

    Each completed zoom level is checkpointed in a draft, and readers see the old pyramid until the
    new one is complete. With ``resume``, the job continues from an earlier run's draft if the method
    and the file paths, sizes and modification times all match. Otherwise it starts from scratch.
    """
    folder = Folder.at(catalog.spark, input_folder)
    listing = list_files(catalog.spark, folder)
    file_hash = xxhash64(lit(folder.uri), *listing.columns)
    file_count, digest = observe(listing, struct(count("*"), F.hex(bit_xor(file_hash))))
    fingerprint = f"{method}-{file_count}-{digest}"
    staged_levels = list(catalog.draft(name, fingerprint).values()) if resume else []
    rejected_folder = None
    if not staged_levels:
        staged_levels, rejected_folder = _stage_files(
            listing, folder, MERCATOR_EPSG, catalog, name
        )
        if not staged_levels:
            return IngestResult([], rejected_folder)
        catalog.record(name, fingerprint, staged_levels)
    return IngestResult(
        _build_and_publish_pyramid(catalog, name, fingerprint, staged_levels, method),
        rejected_folder,
    )


def preview_ingest(spark: SparkSession, input_folder: str, epsg: int) -> DataFrame:
    """Dry-run an ingest in the CRS ``epsg`` and report the outcome for each file in the folder.

    ``offered_cells`` counts the cells where a file has a valid elevation, and ``used_cells`` counts
    those the layer would take from it. ``verdict`` is ``used``, ``partly_used``, ``hidden`` (fully
    covered by higher-priority files), ``no_data``, or ``refused`` (with the reason in ``problem``).
    """
    folder = Folder.at(spark, input_folder)
    listing = list_files(spark, folder)
    validated_files = validate_files(listing, folder, epsg)
    _, grid = compute_layouts(validated_files.bands).get(epsg, (0, None))
    if grid is None:
        counts = create_local_df(
            spark, [], "source string, offered_cells bigint, used_cells bigint"
        )
    else:
        counts = count_source_contributions(
            _build_file_patches(validated_files, grid), [asc("source")]
        )
    return (
        listing.join(validated_files.refused, "file_path", "left")
        .join(
            counts.withColumnRenamed("source", "file_path").hint("merge"),
            "file_path",
            "left",
        )
        .fillna(0, ["offered_cells", "used_cells"])
        .selectExpr("file_path", _VERDICT_SQL, "offered_cells", "used_cells", "problem")
    )


def warp_to_pyramid(
    base_layer: Layer,
    catalog: Catalog,
    zoom: int,
    name: str = MAP_LAYER,
    method: str = pyramid.NEAREST,
) -> list[int]:
    """Build the map pyramid from a base layer when there are no Web Mercator files, and return its zoom levels."""
    grid = Grid.map(zoom)
    staged_levels = _stage_patches(
        warp(base_layer, grid).withColumn("source", lit(0)), catalog, name, zoom, grid
    )
    return _build_and_publish_pyramid(
        catalog, name, generate_unique_name(), staged_levels, method
    )


def rebuild_pyramid(catalog: Catalog, name: str, zoom: int, method: str) -> list[int]:
    """Rebuild a pyramid from its stored ``zoom``, which becomes the finest level, and return its zoom levels."""
    return _build_and_publish_pyramid(
        catalog, name, generate_unique_name(), [catalog.level(name, zoom)], method
    )


def summarize_zooms(catalog: Catalog, name: str = MAP_LAYER) -> DataFrame:
    """Compute the tile count and valid-cell statistics of each completed zoom level from its stored data."""
    if not catalog.levels(name):
        return create_local_df(catalog.spark, [], _ZOOM_SUMMARY_SCHEMA)
    zoom_stats = (
        summarize_tiles(catalog.pyramid(name))
        .groupBy("zoom")
        .agg(
            *named_aggregates(
                tiles="count(*)",
                valid_cells="sum(valid_cells)",
                min_elevation="min(min_elevation)",
                max_elevation="max(max_elevation)",
                mean_elevation="sum(mean_elevation * valid_cells) / sum(valid_cells)",
            )
        )
    )
    zooms = catalog.attributes().where(col("layer_name") == name).select("zoom")
    return zooms.join(zoom_stats, "zoom", "left").fillna(0, ["tiles", "valid_cells"])


def _build_and_publish_pyramid(
    catalog: Catalog,
    name: str,
    fingerprint: str,
    initial_levels: list[ZoomLevel],
    method: str,
) -> list[int]:
    """Stage and checkpoint every zoom coarser than ``initial_levels``, then publish all levels at once.

    Downsampled blocks are assembled in the write tasks, so each pass shuffles their cells only once.
    Returns the published zoom levels.
    """
    levels = {level.zoom: level for level in initial_levels}
    for start_zoom, steps in pyramid.plan_downsample_passes(min(levels)):
        downsampled = pyramid.downsample_blocks(
            catalog.read([levels[start_zoom]]).drop("zoom"),
            start_zoom,
            steps,
            method,
            together=write_partition_key(),
        )
        grids = {
            zoom: Grid.map(zoom)
            for zoom in range(start_zoom - 1, start_zoom - steps - 1, -1)
        }
        for level in catalog.stage(name, grids, downsampled, in_runs=True):
            levels[level.zoom] = level
            catalog.record(name, fingerprint, levels.values())
    catalog.publish(name, levels.values(), keep_others=False)
    return sorted(levels, reverse=True)


def _stage_files(
    listing: DataFrame, folder: Folder, epsg: int, catalog: Catalog, name: str
) -> tuple[list[ZoomLevel], str]:
    """Stage any valid files as one zoom level. Return the staged levels and the folder listing rejected files."""
    validated_files = validate_files(listing, folder, epsg)
    rejected_folder = (catalog.folder / f"refused/{name}/{generate_unique_name()}").uri
    _, layouts = run_concurrently(
        catalog.spark,
        lambda: validated_files.refused.write.json(rejected_folder),
        lambda: compute_layouts(validated_files.bands),
    )
    _log.info("Refused files, if any, are listed in %s", rejected_folder)
    if not layouts:
        _log.warning("No file in %s is a readable GeoTIFF in EPSG:%d", folder.uri, epsg)
        return [], rejected_folder
    zoom, grid = layouts[epsg]
    return (
        _stage_patches(
            _build_file_patches(validated_files, grid), catalog, name, zoom, grid
        ),
        rejected_folder,
    )


def _stage_patches(
    patches: DataFrame, catalog: Catalog, name: str, zoom: int, grid: Grid
) -> list[ZoomLevel]:
    """Mosaic and stage patches within the write tasks, so that cells are shuffled only once."""
    blocks = stitch(patches, [asc("source")], together=write_partition_key()).drop(
        "sources"
    )
    return catalog.stage(
        name, {zoom: grid}, blocks.withColumn("zoom", lit(zoom)), in_runs=True
    )


def _build_file_patches(validated_files: ValidatedFiles, grid: Grid) -> DataFrame:
    return (
        validated_files.patches(grid)
        .withColumnRenamed("file_path", "source")
        .drop("modified_micros")
    )
