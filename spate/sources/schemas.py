"""Schemas of the input tables. Readers never infer schemas, so they also work on streams and empty folders."""

LAYER_GRIDS = (
    "layer_name string, zoom int, epsg int, origin_x double, origin_y double, cell_w double,"
    " cell_h double, tile_size int, cell_type string"
)
BLOCKS = "block_col bigint, block_row bigint, cells array<float>"
ZOOMED_BLOCKS = f"zoom int, {BLOCKS}"
DEM_FILES = "file_path string, modified_at timestamp, file_bytes binary"
SHEETS = (
    "sheet_id bigint, surveyed_at timestamp, epsg int, xmin double, ymax double, cell_w double,"
    " cell_h double, n_cols int, n_rows int, cell_type string, nodata double, cells array<float>"
)
ZONES = "zone_id bigint, zone_name string, geojson string"
SCENARIOS = (
    "scenario_id bigint, zone_id bigint, min_elevation double, max_elevation double,"
    " flood_levels array<double>"
)
VIEWS = (
    "view_id bigint, zone_id bigint, asked_at timestamp, zoom int, tile_x int, tile_y int,"
    " min_elevation double, max_elevation double, flood_level double"
)
PROBES = (
    "probe_id bigint, zone_id bigint, asked_at timestamp, zoom int, tile_x int, tile_y int,"
    " lng double, lat double, min_elevation double, flood_level double"
)
REQUESTS = "request_id bigint, received_at timestamp, url_path string, body_json string"
