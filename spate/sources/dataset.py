"""A dataset: a folder with one Parquet table for each kind of input.

==================  ====================================================================
``layer_grids``     the grid of each stored layer and zoom level
``<name>_blocks``   blocks of layer ``name``; ``base`` for analysis, ``map`` for display
``<name>_buckets``  optional bucketed copy of that layer, used unless it is stale
``dem_files``       an archive of GeoTIFF files, under ``native/`` and ``mercator/``
``survey_sheets``   newer elevation grids, as delivered
``zones``           saved areas of interest, as GeoJSON text
``scenarios``       saved flood scenarios for zones
``tile_views``      map tile requests for zones
``point_probes``    water depth queries at clicked points
``api_requests``    raw requests to the flood service
==================  ====================================================================

Schemas are defined in :mod:`spate.sources.schemas`. Only the tables that a job reads need to exist.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spate.functions.projection import MERCATOR_EPSG
from spate.grid import Grid
from spate.layer import Layer
from spate.runtime import observe
from spate.sources import schemas
from spate.sources.files import exists

BASE_LAYER = "base"
MAP_LAYER = "map"

_TABLE_SCHEMAS = {
    "layer_grids": schemas.LAYER_GRIDS,
    "base_blocks": schemas.BLOCKS,
    "dem_files": schemas.DEM_FILES,
    "survey_sheets": schemas.SHEETS,
    "zones": schemas.ZONES,
    "scenarios": schemas.SCENARIOS,
    "tile_views": schemas.VIEWS,
    "point_probes": schemas.PROBES,
    "api_requests": schemas.REQUESTS,
}


class Dataset:
    """Reads a dataset folder. For layer access, it can be used in place of a read-only catalog."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table, including any duplicate or invalid rows."""
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def grids(self) -> dict[str, dict[int, Grid]]:
        """The grid of every layer, keyed by layer name and zoom level."""
        grids: dict[str, dict[int, Grid]] = {}
        for row in self.table("layer_grids").collect():
            grid = Grid(
                row.epsg,
                row.origin_x,
                row.origin_y,
                row.cell_w,
                row.cell_h,
                row.tile_size,
            )
            grids.setdefault(row.layer_name, {})[row.zoom] = grid
        return grids

    def grid(self, name: str = BASE_LAYER, zoom: int = 0) -> Grid:
        """Return the grid of a layer at one zoom level."""
        if zoom not in self.grids.get(name, {}):
            raise LookupError(f"No layer {name!r} at zoom {zoom} in {self.folder}.")
        return self.grids[name][zoom]

    def blocks(self, name: str) -> DataFrame:
        """Read a layer's blocks at all zoom levels, with a ``zoom`` column."""
        zoom, grid = next(iter(self.grids[name].items()))
        if grid.epsg == MERCATOR_EPSG:
            return self.pyramid(name).blocks
        blocks = self.spark.read.schema(schemas.BLOCKS).parquet(
            self.path(f"{name}_blocks")
        )
        return blocks.select(lit(zoom).alias("zoom"), "*")

    def stamp(self, name: str) -> str | None:
        """Return a fingerprint of a layer's block and grid files, or None if the layer has no table.

        It hashes file names, sizes and modification times without opening any file, so it changes when
        a file is added, removed or rewritten, but not when the dataset is moved.
        """
        if not exists(self.spark, blocks_path := self.path(f"{name}_blocks")):
            return None
        paths = (
            [blocks_path, grids_path]
            if exists(self.spark, grids_path := self.path("layer_grids"))
            else [blocks_path]
        )
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        hashes_df = files_df.selectExpr(
            "xxhash64(substring_index(path, '/', -1), length, modificationTime) AS hash"
        )
        return str(observe(hashes_df, F.sum(col("hash").cast("decimal(20)"))))

    def layer(self, name: str = BASE_LAYER, zoom: int = 0) -> Layer:
        """Open one zoom level of a layer."""
        return Layer(
            self.grid(name, zoom),
            self.blocks(name).where(f"zoom = {zoom:d}").drop("zoom"),
        )

    def pyramid(self, name: str = MAP_LAYER) -> Layer:
        """Open all zoom levels of a layer on the map grid."""
        return Layer.pyramid(
            self.spark.read.schema(schemas.ZOOMED_BLOCKS).parquet(
                self.path(f"{name}_blocks")
            )
        )
