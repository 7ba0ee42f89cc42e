"""Streaming ingestion of elevation data: GeoTIFF files and survey sheets, merged into a stored analysis layer.

The layer records the source of every cell, so merges are order-independent and idempotent. These
streams therefore need no state besides the layer, and batches are safe to retry.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros

from spate.grid import TILE_KEY, Grid
from spate.layer import Layer
from spate.operators.cells import explode_masked_cells
from spate.operators.columns import named_aggregates, create_local_df
from spate.operators.cover import ShapeCoverage
from spate.operators.mosaic import dated_source, unstitch
from spate.operators.skew import spread
from spate.operators.tasks import map_rows
from spate.operators.tiles import zones_by_tile
from spate.plans.updates import merge_patches, merge_sheets
from spate.runtime import materialize
from spate.sources import schemas
from spate.sources.catalog import Catalog
from spate.sources.files import LISTING_SCHEMA, Folder, list_files
from spate.sources.geotiff import validate_files
from spate.sources.journal import Journal, KeyedTable
from spate.sources.logs import Landing
from spate.streaming.runner import run_micro_batches

REJECTED_FILES_SCHEMA = "file_path string, problem string"

_ZONE_TILE_KEY = ["zone_id", *TILE_KEY]
_MANIFEST_SCHEMA = "file_path string, modified_at timestamp"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark's file source skips empty files and paths that look hidden or partially copied.
_IGNORED_FILES_FILTER = r"size = 0 OR file_path RLIKE '(^|/)[._]|[.]_COPYING_$'"


def ingest_files(
    landing: Landing,
    catalog: Catalog,
    layer_name: str,
    grid: Grid,
    output_path: str,
    trigger_interval: str | None = None,
    manifest: str | None = None,
) -> Layer:
    """Merge incoming GeoTIFF files into a layer on ``grid``. The latest file wins; ties go to the first by path.

    Files are ordered by modification time, which on most cluster storage is the upload time.
    To override it, the producer lists ``file_path`` and ``modified_at`` in the Parquet table
    ``manifest`` before a file arrives.

    The layer is created if it is not in the catalog. Files that Spark's file source would skip
    are ingested once at the start of each run. Returns the layer as of the end of the stream.
    """
    spark = catalog.spark
    landing_folder = Folder.at(catalog.spark, landing.folder)
    if not catalog.levels(layer_name):
        catalog.write_layer(
            layer_name, Layer(grid, create_local_df(spark, [], schemas.BLOCKS))
        )
    if catalog.level(layer_name).grid != grid:
        raise ValueError(f"Layer {layer_name!r} is on another grid.")

    def merge_files(listing_df: DataFrame, entry: Folder) -> None:
        if manifest is not None:
            manifest_df = listing_df.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
                manifest
            )
            manifest_df = manifest_df.groupBy("file_path").agg(
                unix_micros(F.max("modified_at")).alias("stated")
            )
            listing_df = listing_df.join(manifest_df, "file_path", "left")
            listing_df = spread(
                listing_df.withColumn(
                    "modified_micros", coalesce("stated", "modified_micros")
                ),
                "file_path",
            )
        validated_files = validate_files(listing_df, landing_folder, grid.epsg)
        validated_files.refused.write.parquet((entry / "refused").uri)
        source_col = dated_source("modified_micros", file_path="file_path")
        merge_patches(
            catalog,
            layer_name,
            validated_files.patches(grid).withColumn("source", source_col),
        )

    def describe_file(uri: str) -> Iterator[tuple]:
        yield landing_folder.describe(uri.partition(f"{landing_folder.root}/")[2])

    def process_batch(files_df: DataFrame, entry: Folder, batch_id: int) -> None:
        merge_files(
            map_rows(spread(files_df, "path"), describe_file, ["path"], LISTING_SCHEMA),
            entry,
        )

    ignored_journal = Journal(spark, f"{output_path}/unwatched")
    ignored_df = materialize(
        list_files(spark, landing_folder)
        .where(_IGNORED_FILES_FILTER)
        .subtract(ignored_journal.read("files", LISTING_SCHEMA))
    )
    if not ignored_df.isEmpty():
        with ignored_journal.entry() as entry:
            ignored_df.write.parquet((entry / "files").uri)
            merge_files(ignored_df, entry)
    stream_df = (
        landing._replace(format="binaryFile")
        .stream(spark, _BINARY_FILE_SCHEMA)
        .select("path")
    )
    run_micro_batches(
        stream_df, Journal(spark, output_path), process_batch, trigger_interval
    )
    return catalog.layer(layer_name)


def read_rejected_files(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the files that :func:`ingest_files` has rejected so far, with the reason."""
    streamed_df, ignored_df = (
        Journal(spark, path).read("refused", REJECTED_FILES_SCHEMA)
        for path in (output_path, f"{output_path}/unwatched")
    )
    return streamed_df.union(ignored_df).distinct()


def read_current_ranges(spark: SparkSession, output_path: str) -> DataFrame:
    """Return each zone's elevation range as last committed by :func:`track_ranges`, which may still be running."""
    return (
        _open_tile_ranges_table(spark, output_path)
        .read()
        .groupBy("zone_id")
        .agg(
            *named_aggregates(
                valid_cells="sum(valid_cells)",
                patched_cells="sum(patched_cells)",
                min_elevation="min(min_elevation)",
                max_elevation="max(max_elevation)",
            )
        )
    )


def track_ranges(
    landing: Landing,
    zones_df: DataFrame,
    catalog: Catalog,
    layer_name: str,
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Merge incoming sheets into a stored layer, and keep the elevation range of each parsed zone up to date.

    An overwritten elevation may have been the minimum or maximum, so ranges cannot just be widened. They are
    stored per zone and tile: after one full computation, a batch recomputes a zone only in the tiles
    where it touched a block within the zone's bounding box, regardless of the zone's size.

    A long-running stream may sit idle waiting for sheets, so it does the full computation on first start.
    An ``availableNow`` run defers it until after its first batch, which would make earlier ranges stale.
    """
    spark = catalog.spark
    table = _open_tile_ranges_table(catalog.spark, output_path)

    def upsert_ranges(ranges_df: DataFrame) -> None:
        entry_number = table.journal.next_number()
        with table.journal.entry(entry_number) as entry:
            table.upsert(ranges_df, entry, entry_number)

    def is_initialized() -> bool:
        return table.journal.next_number() > 0

    def initialize_ranges() -> None:
        ranges_df = _compute_tile_ranges(
            ShapeCoverage.of_zones(zones_df, catalog.layer(layer_name)).with_tiles()
        )
        upsert_ranges(
            zones_df.select("zone_id")
            .join(ranges_df, "zone_id", "left")
            .fillna(0, ["valid_cells", "patched_cells"])
        )

    def refresh_ranges(affected_blocks_df: DataFrame) -> None:
        layer = catalog.layer(layer_name)
        tile_extent = layer.grid.tile_extent(*map(col, TILE_KEY))
        upsert_ranges(
            _compute_tile_ranges(
                ShapeCoverage.of(
                    zones_by_tile(zones_df, Layer(layer.grid, affected_blocks_df)),
                    _ZONE_TILE_KEY,
                    layer,
                    tile_extent,
                )
            )
        )

    def process_batch(sheets_df: DataFrame, entry: Folder, batch_id: int) -> None:
        affected_blocks_df = merge_sheets(
            catalog, layer_name, sheets_df, (entry / "refused").uri
        )
        if is_initialized():
            refresh_ranges(affected_blocks_df)
        else:
            initialize_ranges()

    if trigger_interval and not is_initialized():
        initialize_ranges()
    run_micro_batches(
        landing.stream(spark, schemas.SHEETS),
        Journal(spark, output_path),
        process_batch,
        trigger_interval,
    )
    if not is_initialized():
        initialize_ranges()
    return read_current_ranges(spark, output_path)


def _open_tile_ranges_table(spark: SparkSession, output_path: str) -> KeyedTable:
    value_cols = ("valid_cells", "patched_cells", "min_elevation", "max_elevation")
    return KeyedTable(
        Journal(spark, f"{output_path}/ranges"),
        "zone_id bigint, tile_col int, tile_row int, valid_cells bigint, patched_cells bigint,"
        " min_elevation double, max_elevation double",
        keys=_ZONE_TILE_KEY,
        combine={name: f"max_by({name}, version)" for name in value_cols},
    )


def _compute_tile_ranges(coverage: ShapeCoverage) -> DataFrame:
    return (
        explode_masked_cells(unstitch(coverage.pieces()))
        .groupBy(*_ZONE_TILE_KEY)
        .agg(
            *named_aggregates(
                valid_cells="count(*)",
                patched_cells="count(source)",
                min_elevation="min(elevation)",
                max_elevation="max(elevation)",
            )
        )
    )
