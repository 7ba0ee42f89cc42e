"""Apply a raster operation to each flood's water depths, one tile at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spate.functions import masks
from spate.grid import TILE_KEY
from spate.kernels import tiff
from spate.kernels.blocks import Raster, assemble_masked, expand_masked_cells
from spate.operators.columns import named_aggregates
from spate.operators.cover import ShapeCoverage
from spate.operators.skew import spread
from spate.operators.tasks import map_rows


def map_flood_tiles(
    floods: DataFrame,
    coverage: ShapeCoverage,
    kernel: Callable[[Raster, Raster, dict], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Call ``kernel(depths, terrain, flood)`` for each flood and each tile in which it has a wet cell.

    Both rasters are cropped to the wet cells; ``depths`` is NaN for dry cells. The results include
    the flood's columns and the tile key. A shape's terrain is sent once per tile and batch (``pack``)
    of floods, so a unit of work is one tile and one batch, regardless of the shape's size or flood count.
    """
    flood_fields = [field for field in floods.schema if field.name not in coverage.keys]
    field_names = [field.name for field in flood_fields]

    def process_tile(pieces: list[tuple], flood_rows: list[tuple]) -> Iterator[tuple]:
        terrain = assemble_masked(
            [
                (col, row, mask, expand_masked_cells(mask, cells))
                for col, row, mask, cells in pieces
            ]
        )
        for flood_row in flood_rows:
            flood = dict(zip(field_names, flood_row))
            heights = terrain.values - flood["min_elevation"]
            is_wet = heights < flood["flood_level"]
            if is_wet.any():
                depths = terrain._replace(
                    values=np.where(is_wet, flood["flood_level"] - heights, np.nan)
                )
                for result in kernel(depths.crop(is_wet), terrain.crop(is_wet), flood):
                    yield *flood_row, *result

    partition_keys = [*coverage.keys, "pack", *TILE_KEY]
    pieces = _partition_masked_pieces(floods, coverage.with_tiles(), partition_keys)
    tiles = pieces.groupBy(*partition_keys).agg(
        *named_aggregates(
            pieces="collect_list(struct(block_col, block_row, mask, cells))",
            members="first(members)",
        )
    )
    schema = f"{StructType(flood_fields).toNullable().toDDL()}, {output_schema}"
    return map_rows(
        tiles, process_tile, ["pieces", "members"], schema, [*coverage.keys, *TILE_KEY]
    )


def encode_depth_geotiffs(floods: DataFrame, coverage: ShapeCoverage) -> DataFrame:
    """Encode each flood's depths per wet tile as a 32-bit GeoTIFF in ``file_bytes``, cropped to the wet cells."""
    grid = coverage.layer.grid

    def encode_tile(depths: Raster, terrain: Raster, flood: dict) -> Iterator[tuple]:
        yield (
            tiff.encode(depths.values.astype(np.float32), grid, depths.col, depths.row),
        )

    return map_flood_tiles(floods, coverage, encode_tile, "file_bytes binary")


def _partition_masked_pieces(
    floods: DataFrame, coverage: ShapeCoverage, partition_keys: list[str]
) -> DataFrame:
    """Partition the coverage pieces for ``floods`` by ``partition_keys``, keeping only the ``cells`` in each mask.

    Many small shapes may overlap one block. Masking first avoids shuffling a full copy for each shape.
    A broadcast layer is joined after the masks are repartitioned, so its cells are not shuffled at all.
    """
    if coverage.layer.fits_broadcast:
        return coverage.pieces_for(floods, partition_keys).withColumn(
            "cells", masks.select_masked_cells("mask")
        )
    return spread(
        coverage.pieces_for(floods).withColumn(
            "cells", masks.select_masked_cells("mask")
        ),
        *partition_keys,
    )
