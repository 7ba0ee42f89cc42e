"""Water bodies: the 4-connected components of a flood's wet cells.

Each tile labels its local components, called *fragments*. Two fragments are linked if they share a cell
edge on a tile border. Only these links form the global graph, so individual cells are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, greatest, least, lit

from spate.kernels.blocks import Raster, cell_id, decode_cell_ids, decode_cell_id_sql
from spate.kernels.graph import label
from spate.kernels.shore import BoundaryChains, find_boundary_edges, trace_rings
from spate.operators.columns import named_aggregates
from spate.operators.cover import ShapeCoverage
from spate.operators.flood_tiles import map_flood_tiles
from spate.operators.graph import with_component
from spate.operators.inundation import safe_fraction
from spate.operators.skew import spread
from spate.operators.tasks import map_rows
from spate.runtime import materialize

_FRAGMENT_SCHEMA = (
    "fragment bigint, wet_cells bigint, max_depth double, total_depth double, lowest double,"
    " border struct<start: array<bigint>, stop: array<bigint>>,"
    " shore struct<corners: array<bigint>, sizes: array<bigint>>"
)


def find_water_bodies(
    floods: DataFrame, coverage: ShapeCoverage, ids: list[str]
) -> DataFrame:
    """Return one row per flood and water body, with its anchor (first cell), cell count, and max and mean depth."""
    fragments = _with_body_component(_find_tile_fragments(floods, coverage), ids)
    bodies = fragments.groupBy(*ids, "component").agg(
        *named_aggregates(
            anchor="min(fragment)",
            wet_cells="sum(wet_cells)",
            max_depth="max(max_depth)",
            mean_depth="sum(total_depth) / sum(wet_cells)",
        )
    )
    col, row = decode_cell_id_sql("anchor")
    return bodies.selectExpr(
        *ids,
        f"{col} AS anchor_col",
        f"{row} AS anchor_row",
        "wet_cells",
        "max_depth",
        "mean_depth",
    )


def compute_connected_flooding(
    coverage: ShapeCoverage, levels: Sequence[float]
) -> DataFrame:
    """Count wet cells, and those connected to a zone's lowest elevation, per zone and level above that elevation."""
    ids = ["zone_id", "flood_level"]
    zones = (
        coverage.cells()
        .groupBy("zone_id")
        .agg(*named_aggregates(min_elevation="min(elevation)", valid_cells="count(*)"))
    )
    floods = materialize(zones).withColumn(
        "flood_level", explode(lit([float(level) for level in levels]))
    )
    return (
        _with_body_component(_find_tile_fragments(floods, coverage), ids)
        .groupBy(*ids, "valid_cells", "component")
        .agg(
            *named_aggregates(
                cells="sum(wet_cells)", has_source="bool_or(lowest = min_elevation)"
            )
        )
        .groupBy(*ids, "valid_cells")
        .agg(
            *named_aggregates(
                wet_cells="sum(cells)", connected_cells="sum(if(has_source, cells, 0))"
            )
        )
        .withColumn("connected_fraction", safe_fraction("connected_cells"))
    )


def trace_flood_outlines(
    floods: DataFrame, coverage: ShapeCoverage, ids: list[str]
) -> DataFrame:
    """Return a GeoJSON MultiPolygon, with one polygon per water body, for each flood that has a wet cell.

    Each tile reduces its shoreline to chains of corner vertices. Only these chains are shuffled, and they
    are stitched into rings per water body, so no group is larger than its resulting outline.
    """
    grid = coverage.layer.grid

    def trace_polygon(corners: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        rings = [
            decode_cell_ids(ring)
            for ring in trace_rings(BoundaryChains(corners, sizes))
        ]
        perimeter = sum(int(np.abs(np.diff(ring)).sum()) for ring in rings)
        yield perimeter, [
            np.column_stack([grid.edge_x(cols), grid.edge_y(rows)]).tolist()
            for cols, rows in rings
        ]

    fragments = _find_tile_fragments(floods, coverage, with_shore=True)
    interior_chains = fragments.select(
        *ids, "fragment", "wet_cells", "shore.corners", "shore.sizes"
    )
    unmatched_edges = _find_border_contacts(fragments, ids).where("a = b")
    chains = interior_chains.union(
        unmatched_edges.selectExpr(*ids, "a", "0L", "array(start, stop)", "array(2L)")
    )
    bodies = (
        spread(
            with_component(chains, "fragment", _links(fragments, ids), ids),
            *ids,
            "component",
        )
        .groupBy(*ids, "component")
        .agg(
            *named_aggregates(
                wet_cells="sum(wet_cells)",
                chains="collect_list(struct(corners, sizes))",
            )
        )
        .selectExpr(
            "*", "flatten(chains.corners) AS corners", "flatten(chains.sizes) AS sizes"
        )
    )
    output_schema = "shore_sides bigint, rings array<array<array<double>>>"
    polygons = map_rows(
        bodies,
        trace_polygon,
        ["corners", "sizes"],
        output_schema,
        [*ids, "component", "wet_cells"],
    )
    coordinates_sql = "sort_array(collect_list(struct(component, rings))).rings"
    return polygons.groupBy(*ids).agg(
        *named_aggregates(
            wet_cells="sum(wet_cells)",
            shore_sides="sum(shore_sides)",
            n_polygons="count(*)",
            geojson=f"to_json(named_struct('type', 'MultiPolygon', 'coordinates', {coordinates_sql}))",
        )
    )


def _find_tile_fragments(
    floods: DataFrame, coverage: ShapeCoverage, with_shore: bool = False
) -> DataFrame:
    """Find each tile's connected components, keyed by their first cell, with their edges on the tile ``border``."""
    tile_size = coverage.layer.grid.tile_size

    def label_fragments(
        depths: Raster, terrain: Raster, flood: dict
    ) -> Iterator[tuple]:
        labels, count = label(~np.isnan(depths.values))
        rows, cols = np.nonzero(labels >= 0)
        order = np.argsort(labels[rows, cols], kind="stable")
        rows, cols = rows[order], cols[order]
        starts = np.searchsorted(labels[rows, cols], np.arange(count))
        border, shore = find_boundary_edges(
            depths._replace(values=labels), count, tile_size, with_shore
        )
        return zip(
            cell_id(cols[starts] + depths.col, rows[starts] + depths.row).tolist(),
            np.diff(starts, append=len(rows)).tolist(),
            np.maximum.reduceat(depths.values[rows, cols], starts).tolist(),
            np.add.reduceat(depths.values[rows, cols], starts).tolist(),
            np.minimum.reduceat(terrain.values[rows, cols], starts).tolist(),
            border,
            shore,
        )

    return materialize(
        map_flood_tiles(floods, coverage, label_fragments, _FRAGMENT_SCHEMA)
    )


def _find_border_contacts(fragments: DataFrame, ids: list[str]) -> DataFrame:
    """Return the fragments ``a`` and ``b`` sharing each wet edge on a tile border; ``a = b`` if it is unshared."""
    return (
        fragments.select(*ids, "fragment", "border.start", "border.stop")
        .selectExpr(*ids, "fragment", "inline(arrays_zip(start, stop))")
        .groupBy(*ids, least("start", "stop"), greatest("start", "stop"))
        .agg(
            *named_aggregates(
                a="min(fragment)",
                b="max(fragment)",
                start="min(start)",
                stop="min(stop)",
            )
        )
    )


def _links(fragments: DataFrame, ids: list[str]) -> DataFrame:
    return (
        _find_border_contacts(fragments, ids)
        .where("a != b")
        .select(*ids, "a", "b")
        .distinct()
    )


def _with_body_component(fragments: DataFrame, ids: list[str]) -> DataFrame:
    return with_component(
        fragments.drop("border", "shore"), "fragment", _links(fragments, ids), ids
    )
