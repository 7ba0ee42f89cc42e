"""In-memory reference dataset in plain Python, with each layer stored as a dict from cell to elevation."""

from __future__ import annotations

from functools import cache, cached_property
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import rules
from tests.support.formats import read_tiff
from tests.support.rules import ReferenceGrid, finite


class World:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    @cache
    def distinct(self, table: str) -> list[dict]:
        """Deduplicate a table on its first column, keeping the last row for each key."""
        return list(
            {next(iter(row.values())): row for row in self.rows(table)}.values()
        )

    @cached_property
    def grid(self) -> ReferenceGrid:
        (row,) = [
            row for row in self.rows("layer_grids") if row["layer_name"] == "base"
        ]
        return ReferenceGrid(
            4269, row["origin_x"], row["origin_y"], row["cell_w"], row["cell_h"]
        )

    @cached_property
    def base(self) -> dict:
        return _valid_cells(self.rows("base_blocks"))

    @cache
    def map(self, zoom: int) -> dict:
        return _valid_cells(
            row for row in self.rows("map_blocks") if row["zoom"] == zoom
        )

    @cached_property
    def layers(self) -> dict[tuple[str, int], tuple[ReferenceGrid, dict]]:
        map_layers = {
            ("map", zoom): (rules.map_grid(zoom), self.map(zoom))
            for zoom in range(10, 14)
        }
        return {("base", 0): (self.grid, self.base), **map_layers}

    @cached_property
    def warped(self) -> dict:
        """The base layer reprojected to the zoom 13 map grid."""
        source = self.grid
        target = rules.map_grid(13)
        reprojected = {}
        cols, rows = zip(*self.base)
        left, top = target.holding(*source.corner(min(cols), min(rows)))
        right, bottom = target.holding(*source.corner(max(cols) + 1, max(rows) + 1))
        for cell in (
            (col, row)
            for col in range(left, right + 1)
            for row in range(top, bottom + 1)
        ):
            lng, lat = rules.move(*target.centre(*cell), 3857, 4269)
            if source.holding(lng, lat) in self.base:
                reprojected[cell] = rules.bilinear(
                    self.base.get,
                    (lng - source.x) / source.w,
                    (source.y - lat) / source.h,
                )
        return reprojected

    @cached_property
    def zones(self) -> dict:
        parsed = {
            row["zone_id"]: rules.parse_geometry(rules.load_json(row["geojson"]))
            for row in self.rows("zones")
        }
        return {zone_id: geom for zone_id, geom in parsed.items() if geom}

    @cache
    def zone_cells(self, zone_id: int) -> list:
        """Return all base grid cells inside a zone, including those with no stored data."""
        return rules.cells_inside(self.zones[zone_id], self.grid)

    @cached_property
    def ground(self) -> dict[int, dict]:
        """The valid base layer cells of each valid zone, keyed by zone ID."""
        return {
            zone_id: select_cells(self.base, self.zone_cells(zone_id))
            for zone_id in self.zones
        }

    @cached_property
    def datums(self) -> dict[int, float]:
        return {
            zone_id: min(cells.values())
            for zone_id, cells in self.ground.items()
            if cells
        }

    def ground_in(self, geom) -> dict:
        return select_cells(self.base, rules.cells_inside(geom, self.grid))

    def shown(self, geom, zoom: int, *tile: int) -> dict:
        """Return the valid map cells inside a geometry, optionally limited to one tile."""
        return select_cells(
            self.map(zoom), rules.cells_inside(geom, rules.map_grid(zoom), tile)
        )

    def map_height(self, lng: float, lat: float, zoom: int) -> float | None:
        return self.map(zoom).get(rules.map_grid(zoom).holding(lng, lat))

    @cached_property
    def scenarios(self) -> list[dict]:
        return [
            row
            for row in self.rows("scenarios")
            if row["zone_id"] in self.zones and finite(row["min_elevation"])
        ]

    @cached_property
    def level_floods(self) -> list[tuple[dict, int, float]]:
        floods = [
            (row, idx, level)
            for row in self.scenarios
            for idx, level in enumerate(row["flood_levels"] or [])
        ]
        return [flood for flood in floods if finite(flood[2])]

    @cached_property
    def top_floods(self) -> list[tuple[dict, float]]:
        scenario_levels = [
            (row, list(filter(finite, row["flood_levels"] or [])))
            for row in self.scenarios
        ]
        return [(row, max(levels)) for row, levels in scenario_levels if levels]

    @cached_property
    def top_depths(self) -> dict[int, dict]:
        return {
            row["scenario_id"]: rules.flood_depths(
                self.ground[row["zone_id"]], row["min_elevation"], level
            )
            for row, level in self.top_floods
        }

    @cached_property
    def views(self) -> list[dict]:
        views = [
            row | {"key": (row["zoom"], row["tile_x"], row["tile_y"])}
            for row in self.distinct("tile_views")
        ]
        views = [
            row
            | {
                "numbers": (
                    row["min_elevation"],
                    row["max_elevation"],
                    row["flood_level"],
                )
            }
            for row in views
        ]
        return [
            row
            for row in views
            if rules.is_valid_tile(*row["key"])
            and row["zone_id"] in self.zones
            and finite(*row["numbers"])
        ]

    @cached_property
    def located(self) -> list[dict]:
        return [
            row
            for row in self.distinct("point_probes")
            if rules.is_in_map_bounds(row["lng"], row["lat"])
        ]

    @cached_property
    def probes(self) -> list[dict]:
        return [
            row
            for row in self.located
            if row["zoom"] in range(31)
            and finite(row["min_elevation"], row["flood_level"])
        ]

    @cached_property
    def requests(self) -> list[dict]:
        return [
            row | rules.decode_request(row["url_path"], row["body_json"])
            for row in self.distinct("api_requests")
        ]

    @cached_property
    def sheets(self) -> list[dict]:
        """The valid survey sheets sorted by ID, with NoData values replaced by None."""

        def is_valid(row: dict) -> bool:
            sizes = [row[name] for name in ("cell_w", "cell_h", "n_cols", "n_rows")]
            has_valid_header = (
                row["epsg"] in (4269, 3857)
                and finite(row["xmin"], row["ymax"], *sizes)
                and min(sizes) > 0
            )
            return (
                has_valid_header
                and len(row["cells"] or []) == row["n_cols"] * row["n_rows"]
            )

        valid_sheets = sorted(
            filter(is_valid, self.distinct("survey_sheets")),
            key=lambda row: row["sheet_id"],
        )
        return [
            row
            | {
                "cells": [
                    z if finite(z) and z != row["nodata"] else None
                    for z in row["cells"]
                ]
            }
            for row in valid_sheets
        ]

    @cache
    def newest_heights(self, grid: ReferenceGrid) -> dict:
        def recency_key(sheet: dict) -> tuple:
            return (
                sheet["surveyed_at"] is not None,
                sheet["surveyed_at"] or 0,
                sheet["sheet_id"],
            )

        return rules.mosaic_first_valid(
            sorted(self.sheets, key=recency_key, reverse=True), grid
        )

    @cached_property
    def files(self) -> dict[str, dict | None]:
        return {
            row["file_path"]: read_tiff(row["file_bytes"])
            for row in self.rows("dem_files")
        }

    def accepted(self, folder: str) -> list[dict]:
        """Return the files in the "native" or "mercator" folder that pass validation, sorted by path."""
        epsg = {"native": 4269, "mercator": 3857}[folder]
        rows = sorted(self.rows("dem_files"), key=lambda row: row["file_path"].encode())
        decoded = [
            row | (self.files[row["file_path"]] or {})
            for row in rows
            if row["file_path"].startswith(folder)
        ]
        return [row for row in decoded if row.get("epsg") == epsg]

    @cache
    def ingested(self, folder: str) -> tuple[int, ReferenceGrid, dict]:
        zoom, grid = rules.infer_layout(self.accepted(folder))
        return (
            zoom,
            grid,
            {
                cell: z
                for cell, (z, _) in rules.mosaic_first_valid(
                    self.accepted(folder), grid
                ).items()
            },
        )


def select_cells(layer: dict, cells) -> dict:
    return {cell: layer[cell] for cell in cells if cell in layer}


def get_block_cell_coords(block: dict) -> list[tuple[int, int]]:
    return [
        (32 * block["block_col"] + i % 32, 32 * block["block_row"] + i // 32)
        for i in range(1024)
    ]


def _valid_cells(blocks) -> dict:
    return {
        cell: z
        for block in blocks
        for cell, z in zip(get_block_cell_coords(block), block["cells"])
        if finite(z)
    }
