"""Layer attributes: the metadata needed to read a layer, stored as one JSON line per zoom level."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import FloatType, StructType

from spate.functions.summary import with_summary
from spate.functions.zorder import z_key
from spate.grid import BLOCK_SIZE, CELLS_PER_BLOCK, REGION_BITS, Grid
from spate.layer import DERIVED_COLUMNS
from spate.operators.columns import named_aggregates
from spate.pruning import BlockBounds
from spate.sources.files import Folder

TILE_BOUNDS = ("min_tile_col", "min_tile_row", "max_tile_col", "max_tile_row")

_SCHEMA = (
    "layer_name string, zoom int, epsg int, origin_x double, origin_y double, cell_w double,"
    " cell_h double, tile_size int, cell_type string, data_path string, valid_cells bigint,"
    " min_tile_col int, min_tile_row int, max_tile_col int, max_tile_row int, xmin double, ymin double,"
    " xmax double, ymax double, min_elevation double, max_elevation double"
)


@dataclass(frozen=True)
class Region:
    """Metadata for one region partition: path, block count, and the count, bounds and value range of valid cells."""

    key: int
    path: str
    blocks: int
    valid_cells: int
    min_col: int
    min_row: int
    max_col: int
    max_row: int
    min_elevation: float
    max_elevation: float


@dataclass(frozen=True)
class ZoomLevel:
    """Metadata for one zoom level. ``schema`` describes its blocks, which are all stored under ``data_path``.

    If ``is_indexed`` is true, each block also has ``z_key`` and ``summary`` columns.
    """

    layer_name: str
    zoom: int
    grid: Grid
    schema: StructType
    data_path: str
    regions: tuple[Region, ...]
    is_indexed: bool

    @property
    def block_bounds(self) -> list[BlockBounds]:
        """The bounding box of the blocks with valid cells; empty if there are none."""
        if not self.regions:
            return []
        block_count = sum(region.blocks for region in self.regions)
        return [
            BlockBounds(
                self.zoom,
                block_count,
                *(index // BLOCK_SIZE for index in self._cell_bounds()),
            )
        ]

    def to_json(self) -> str:
        """Serialize the level as one JSON line, including summary statistics for users and external tools."""
        record = {
            "layer_name": self.layer_name,
            "zoom": self.zoom,
            **asdict(self.grid),
            "cell_type": (
                "float32"
                if self.schema["cells"].dataType.elementType == FloatType()
                else "float64"
            ),
            "data_path": self.data_path,
            "valid_cells": sum(region.valid_cells for region in self.regions),
            **(self._summary() if self.regions else {}),
            "schema": self.schema.jsonValue(),
            "is_indexed": self.is_indexed,
            "regions": [asdict(region) for region in self.regions],
        }
        return json.dumps(record)

    @classmethod
    def from_json(cls, line: str) -> ZoomLevel:
        """Deserialize a level written by :meth:`to_json`."""
        record = json.loads(line)
        return cls(
            record["layer_name"],
            record["zoom"],
            Grid(*(record[field.name] for field in fields(Grid))),
            StructType.fromJson(record["schema"]),
            record["data_path"],
            tuple(Region(**region) for region in record["regions"]),
            record.get("is_indexed", False),
        )

    def _cell_bounds(self) -> tuple[int, int, int, int]:
        return (
            min(region.min_col for region in self.regions),
            min(region.min_row for region in self.regions),
            max(region.max_col for region in self.regions),
            max(region.max_row for region in self.regions),
        )

    def _summary(self) -> dict:
        left, top, right, bottom = bounds = self._cell_bounds()
        return {
            **{
                name: index // self.grid.tile_size
                for name, index in zip(TILE_BOUNDS, bounds)
            },
            "xmin": self.grid.edge_x(left),
            "ymin": self.grid.edge_y(bottom + 1),
            "xmax": self.grid.edge_x(right + 1),
            "ymax": self.grid.edge_y(top),
            "min_elevation": min(region.min_elevation for region in self.regions),
            "max_elevation": max(region.max_elevation for region in self.regions),
        }


def square_z_key(bits: int = REGION_BITS) -> Column:
    """Return the Z-order key of a block's enclosing square, ``2 ** bits`` blocks wide (by default its region)."""
    return z_key(f"block_col >> {bits}", f"block_row >> {bits}")


def describe(
    name: str, grids: dict[int, Grid], blocks: DataFrame, path: str
) -> list[ZoomLevel]:
    """Compute level metadata for blocks that have a ``zoom`` column and are partitioned under ``path``.

    Collects one row per region to the driver. A block without NoData uses its summary instead of its
    cells, with the minimum and maximum assigned to opposite corners so that the bounds cover the block.
    """
    is_indexed = "summary" in blocks.columns
    summarized_df = blocks if is_indexed else with_summary(blocks)
    is_full = f"summary.cells = {CELLS_PER_BLOCK}"
    valid_filter = "FILTER (WHERE elevation IS NOT NULL)"
    samples_expr = f"if({is_full}, array(summary.low, summary.high), cells)"
    region_stats_df = (
        summarized_df.withColumn("region", square_z_key())
        .selectExpr("* EXCEPT (cells)", f"posexplode({samples_expr}) AS (place, z)")
        .selectExpr(
            "*",
            "if(abs(z) < double('inf'), z, NULL) AS elevation",
            f"block_col * {BLOCK_SIZE} + if({is_full}, place * {BLOCK_SIZE - 1}, place % {BLOCK_SIZE}) AS cell_col",
            f"block_row * {BLOCK_SIZE} + if({is_full}, place * {BLOCK_SIZE - 1}, place DIV {BLOCK_SIZE}) AS cell_row",
        )
        .groupBy("zoom", "region")
        .agg(
            *named_aggregates(
                blocks="count_if(place = 0)",
                valid_cells="sum(if(place = 0, summary.cells, 0))",
                min_col=f"min(cell_col) {valid_filter}",
                min_row=f"min(cell_row) {valid_filter}",
                max_col=f"max(cell_col) {valid_filter}",
                max_row=f"max(cell_row) {valid_filter}",
                min_elevation="min(elevation)",
                max_elevation="max(elevation)",
            )
        )
        .where("valid_cells > 0")
    )
    regions_by_zoom: dict[int, list[Region]] = {zoom: [] for zoom in grids}
    for zoom, key, *stats in sorted(region_stats_df.collect()):
        regions_by_zoom[zoom].append(
            Region(key, f"{path}/zoom={zoom}/region={key}", *stats)
        )
    schema = blocks.drop("zoom", "region", *DERIVED_COLUMNS).schema.toNullable()
    return [
        ZoomLevel(
            name,
            zoom,
            grids[zoom],
            schema,
            f"{path}/zoom={zoom}" if regions else path,
            tuple(regions),
            is_indexed,
        )
        for zoom, regions in regions_by_zoom.items()
    ]


def write_attributes(
    levels: Iterable[ZoomLevel], folder: Folder, file_name: str
) -> None:
    """Publish level metadata as a new JSON Lines file."""
    folder.publish(
        file_name, "".join(f"{level.to_json()}\n" for level in levels).encode()
    )


def read_attributes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the summary fields from attribute files, one row per layer and zoom level."""
    return spark.read.schema(_SCHEMA).json(paths)
