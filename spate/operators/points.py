"""Point operations: cell lookup, raster sampling and flood depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from spate.functions.flood import flood_depth, is_wet
from spate.functions.numeric import finite_or_null, is_finite
from spate.functions.projection import is_valid_point, project, to_mercator
from spate.grid import CELL_KEY, MAP_TILE_SIZE, TILE_KEY, Grid, has_valid_zoom
from spate.layer import Layer
from spate.operators.cells import with_block_key
from spate.operators.columns import named_aggregates, compute_once


def located(probes: DataFrame) -> DataFrame:
    """Return probes whose ``lng`` and ``lat`` are within the map bounds, deduplicated by ``probe_id``."""
    return probes.where(is_valid_point("lng", "lat")).dropDuplicates(["probe_id"])


def is_valid_probe() -> Column:
    """Check that a probe has in-bounds coordinates, a valid zoom, and a finite datum and flood level."""
    has_valid_values = (
        is_valid_point("lng", "lat")
        & is_finite("min_elevation")
        & is_finite("flood_level")
    )
    return coalesce(has_valid_values, lit(False)) & has_valid_zoom()


def get_valid_probes(probes: DataFrame) -> DataFrame:
    """Return the valid probes, deduplicated by ``probe_id``."""
    return probes.where(is_valid_probe()).dropDuplicates(["probe_id"])


def with_cell_key(points: DataFrame, grid: Grid) -> DataFrame:
    """Set ``cell_col`` and ``cell_row`` to the cell containing each point, or null if it is out of bounds."""
    x, y = project("lng", "lat", grid.epsg)
    in_bounds = is_valid_point("lng", "lat")
    key_columns = {
        "cell_col": when(in_bounds, grid.col_at(x)),
        "cell_row": when(in_bounds, grid.row_at(y)),
    }
    return compute_once(points.drop(*CELL_KEY), key_columns)


def with_map_position(points: DataFrame) -> DataFrame:
    """Add each point's Mercator ``x`` and ``y``, and its tile and pixel at its own ``zoom``."""
    grid = Grid.map(col("zoom"))
    position_columns = (
        dict(zip("xy", to_mercator("lng", "lat"))) | grid.cell_tiles() | pixel_key()
    )
    return with_cell_key(points, grid).withColumns(
        position_columns | {"in_named_tile": in_named_tile()}
    )


def pixel_key() -> dict[str, Column]:
    """Return ``pixel_col`` and ``pixel_row`` expressions for a map cell's offset within its tile."""
    return {
        f"pixel_{axis}": expr(f"int(pmod(cell_{axis}, {MAP_TILE_SIZE}))")
        for axis in ("col", "row")
    }


def in_named_tile() -> Column:
    """Check whether a row's map cell is in the tile identified by its ``tile_x`` and ``tile_y``."""
    return expr(
        f"floor(cell_col / {MAP_TILE_SIZE}) <=> tile_x AND floor(cell_row / {MAP_TILE_SIZE}) <=> tile_y"
    )


def sample(
    points: DataFrame, layer: Layer, output_column: str = "elevation"
) -> DataFrame:
    """Add each point's cell key and cell value, without interpolation. The value is null for NoData."""
    with_cells = with_cell_key(points, layer.grid)
    with_blocks = with_block_key(with_cells)
    value = finite_or_null(expr("cells[place]"))
    return layer.fetch(with_blocks, "left").select(
        *with_cells.columns, value.alias(output_column)
    )


def with_depth(sampled: DataFrame) -> DataFrame:
    """Add the flood ``depth`` for each row's datum and level; null if dry or if any input is not finite."""
    datum = finite_or_null("min_elevation")
    level = finite_or_null("flood_level")
    return sampled.withColumn("depth", flood_depth("elevation", datum, level))


def compute_layer_agreement(
    probes: DataFrame, base: Layer, pyramid: Layer
) -> DataFrame:
    """Return the two layers' wet/dry confusion matrix and elevation differences at the probes, per map tile."""
    samples = sample(
        sample(probes, base, "measured").where("measured IS NOT NULL"), pyramid, "drawn"
    )
    wet_flags = {
        f"{name}_wet": is_wet(name, "min_elevation", "flood_level")
        for name in ("measured", "drawn")
    }
    return (
        samples.where("drawn IS NOT NULL")
        .withColumns(pyramid.grid.cell_tiles() | wet_flags)
        .groupBy("zoom", *TILE_KEY)
        .agg(
            *named_aggregates(
                both_wet="count_if(measured_wet AND drawn_wet)",
                base_only_wet="count_if(measured_wet AND NOT drawn_wet)",
                map_only_wet="count_if(NOT measured_wet AND drawn_wet)",
                both_dry="count_if(NOT measured_wet AND NOT drawn_wet)",
                mean_gap="avg(abs(measured - drawn))",
                max_gap="max(abs(measured - drawn))",
            )
        )
    )
