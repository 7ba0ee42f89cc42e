"""DuckDB reference queries for the analyses that SQL can compute exactly.

The queries run against views named after the dataset's tables and cross-check the Spark plans on small
datasets. They are deliberately brute force: ray casting from every cell, and comparing every flood level
with every cell.
"""

_IN_MAP_BOUNDS = "isfinite(lng + lat) AND abs(lng) <= 180 AND abs(lat) <= 85"
_IS_WET = "z - min_elevation < flood_level"
_DEPTH_EXPR = "flood_level - (z - min_elevation)"

_BASE_CTES = """
grid AS (SELECT origin_x, origin_y, cell_w, cell_h FROM layer_grids WHERE layer_name = 'base'),
base AS (
    SELECT block_col * 32 + n % 32 AS cell_col, block_row * 32 + n // 32 AS cell_row, z::DOUBLE AS z
    FROM (SELECT block_col, block_row, unnest(range(1024)) AS n, unnest(cells) AS z FROM base_blocks)
    WHERE isfinite(z)
)"""

_MAP_CTES = """
map_layer AS (
    SELECT zoom, block_col * 32 + n % 32 AS cell_col, block_row * 32 + n // 32 AS cell_row, z::DOUBLE AS z
    FROM (SELECT zoom, block_col, block_row, unnest(range(1024)) AS n, unnest(cells) AS z FROM map_blocks)
    WHERE isfinite(z)
)"""

_ZONE_CTES = rf"""{_BASE_CTES},
documents AS MATERIALIZED (SELECT zone_id, geojson FROM zones WHERE json_valid(geojson)),
texts AS MATERIALIZED (
    SELECT zone_id, CASE json_extract_string(geojson, '$.type')
        WHEN 'MultiPolygon' THEN json_extract(geojson, '$.coordinates')::VARCHAR
        WHEN 'Polygon' THEN '[' || json_extract(geojson, '$.coordinates')::VARCHAR || ']' END AS coordinates
    FROM documents
),
nested AS MATERIALIZED (
    SELECT * FROM texts
    WHERE regexp_full_match(coordinates, '\[(\[(\[(\[[-+.0-9eE]+(,[-+.0-9eE]+)+\],?)+\],?)+\],?)+\]')
),
rings AS (
    SELECT zone_id, polygon, CASE WHEN ring[1][1:2] = ring[-1][1:2] THEN ring ELSE ring || [ring[1]] END AS ring
    FROM (SELECT zone_id, polygon, unnest(polygon_rings) AS ring
          FROM (SELECT zone_id, unnest(range(len(geom))) AS polygon, unnest(geom) AS polygon_rings
                FROM (SELECT zone_id, coordinates::JSON::DOUBLE[][][][] AS geom FROM nested)))
),
corners AS (
    SELECT zone_id, polygon, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings
),
usable AS (
    SELECT zone_id FROM rings GROUP BY zone_id HAVING min(len(ring)) >= 4
    EXCEPT SELECT zone_id FROM corners WHERE abs(p[1]) > 180 OR abs(p[2]) > 85
),
edges AS (
    SELECT zone_id, polygon, if(p[2] < q[2], p[1], q[1]) AS x0, least(p[2], q[2]) AS y0,
           if(p[2] < q[2], q[1], p[1]) AS x1, greatest(p[2], q[2]) AS y1,
           max(p[1]) OVER (PARTITION BY zone_id, polygon) AS east
    FROM corners JOIN usable USING (zone_id)
),
ground AS (
    SELECT DISTINCT zone_id, cell_col, cell_row, z
    FROM (SELECT base.*, origin_x + (cell_col + 0.5::DOUBLE) * cell_w AS x,
                 origin_y - (cell_row + 0.5::DOUBLE) * cell_h AS y FROM base, grid)
    JOIN edges ON y0 < y AND y <= y1
    WHERE x <= east AND x0 + (y - y0) * (x1 - x0) / (y1 - y0) <= x
    GROUP BY zone_id, polygon, cell_col, cell_row, z HAVING count(*) % 2 = 1
),
ranges AS (
    SELECT zone_id, min(z) AS lowest, max(z) AS highest, count(z) AS valid_cells
    FROM usable LEFT JOIN ground USING (zone_id) GROUP BY zone_id
)"""

_FLOOD_CTES = f"""{_ZONE_CTES},
floods AS (
    SELECT * FROM (
        SELECT scenario_id, zone_id, min_elevation, max_elevation,
               unnest(range(len(flood_levels)))::INTEGER AS level_idx, unnest(flood_levels) AS flood_level
        FROM scenarios JOIN usable USING (zone_id) WHERE isfinite(min_elevation))
    WHERE isfinite(flood_level)
),
top_depths AS (
    SELECT scenario_id, cell_col, cell_row, {_DEPTH_EXPR} AS depth
    FROM (SELECT scenario_id, zone_id, min_elevation, max(flood_level) AS flood_level FROM floods GROUP BY ALL)
    JOIN ground USING (zone_id) WHERE {_IS_WET}
)"""

_PROBE_CELL_CTES = f"""
placed AS (
    SELECT * FROM (
        SELECT probes.*,
               CASE WHEN {_IN_MAP_BOUNDS} THEN floor((lng - origin_x) / cell_w) END::BIGINT AS cell_col,
               CASE WHEN {_IN_MAP_BOUNDS} THEN floor((origin_y - lat) / cell_h) END::BIGINT AS cell_row
        FROM (SELECT DISTINCT * FROM point_probes) AS probes, grid)
    LEFT JOIN base USING (cell_col, cell_row)
)"""

_PROBES_IN_ZONES_CTES = f"""{_PROBE_CELL_CTES},
enclosed AS (
    SELECT DISTINCT probe_id, edges.zone_id, placed.zone_id AS shown_zone, z
    FROM placed JOIN edges ON y0 < lat AND lat <= y1
    WHERE {_IN_MAP_BOUNDS} AND lng <= east AND x0 + (lat - y0) * (x1 - x0) / (y1 - y0) <= lng
    GROUP BY probe_id, edges.zone_id, placed.zone_id, polygon, z HAVING count(*) % 2 = 1
)"""

ZONE_CELLS_SQL = (
    f"WITH {_ZONE_CTES} SELECT zone_id, cell_col, cell_row, z AS elevation FROM ground"
)

FLOOD_STUDY_SQL = f"""
WITH {_ZONE_CTES}
SELECT *, if(valid_cells > 0, wet_cells / valid_cells, 0) AS fraction FROM (
    SELECT zone_id, flood_level::DOUBLE AS flood_level, lowest AS min_elevation, highest AS max_elevation,
           valid_cells, count(*) FILTER (z - lowest < flood_level) AS wet_cells
    FROM (SELECT *, unnest([1, 5, 10]) AS flood_level FROM ranges) LEFT JOIN ground USING (zone_id)
    GROUP BY zone_id, flood_level, lowest, highest, valid_cells)
"""

RISK_RANKING_SQL = f"""
WITH {_ZONE_CTES}
SELECT zone_id, (row_number() OVER (ORDER BY wet_cells DESC, valid_cells, zone_id))::INTEGER AS risk_rank,
       zone_name, valid_cells, wet_cells, wet_cells / valid_cells AS fraction
FROM (SELECT zone_id, valid_cells, count(*) FILTER (z - lowest < 5) AS wet_cells
      FROM ranges JOIN ground USING (zone_id) GROUP BY ALL)
JOIN zones USING (zone_id) QUALIFY risk_rank <= 100
"""

LEVEL_FOR_FRACTION_SQL = f"""
WITH {_ZONE_CTES},
reached AS (SELECT zone_id, z, count(*) OVER (PARTITION BY zone_id ORDER BY z) AS cells FROM ground)
SELECT zone_id, target_percent, min(z) AS elevation, min(z - lowest) AS flood_level, min(cells) AS cells_reached
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 100]) AS target_percent FROM ranges) JOIN reached USING (zone_id)
WHERE 100 * cells >= target_percent * valid_cells GROUP BY zone_id, target_percent
"""

ZONE_OVERLAP_SQL = f"""
WITH {_ZONE_CTES}, cells AS (SELECT *, z - lowest < 5 AS is_wet FROM ground JOIN ranges USING (zone_id))
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS shared_cells,
       count(*) / (min(a.valid_cells + b.valid_cells) - count(*)) AS jaccard,
       count(*) FILTER (a.is_wet AND b.is_wet) AS shared_wet_cells
FROM cells AS a JOIN cells AS b USING (cell_col, cell_row) WHERE a.zone_id < b.zone_id GROUP BY 1, 2
"""

FLOOD_FRACTIONS_SQL = f"""
WITH {_FLOOD_CTES}
SELECT *, if(valid_cells > 0, wet_cells / valid_cells, 0) AS fraction FROM (
    SELECT scenario_id, level_idx, zone_id, flood_level, count(z) AS valid_cells,
           count(*) FILTER ({_IS_WET}) AS wet_cells
    FROM floods LEFT JOIN ground USING (zone_id) GROUP BY ALL)
"""

TILE_FLOOD_COUNTS_SQL = f"""
WITH {_FLOOD_CTES}
SELECT scenario_id, level_idx, (cell_col // 512)::INTEGER AS tile_col, (cell_row // 512)::INTEGER AS tile_row,
       count(*) AS valid_cells, count(*) FILTER ({_IS_WET}) AS wet_cells
FROM floods JOIN ground USING (zone_id) GROUP BY ALL
"""

FLOOD_DEPTH_SQL = f"WITH {_FLOOD_CTES} SELECT * FROM top_depths"

WORST_CASE_DEPTH_SQL = f"""
WITH {_FLOOD_CTES}
SELECT cell_col, cell_row, count(*) AS wet_scenarios, max(depth) AS max_depth,
       first(scenario_id ORDER BY depth DESC, scenario_id) AS scenario_id
FROM top_depths GROUP BY cell_col, cell_row
"""

DEPTH_CLASSES_SQL = f"""
WITH {_FLOOD_CTES}
SELECT scenario_id, level_idx,
       CASE {" ".join(f"WHEN depth <= {number} * step THEN {number}" for number in range(1, 8))}
            WHEN depth <= 500 THEN 8 ELSE 0 END AS depth_class,
       count(*) AS wet_cells, min(depth) AS min_depth, max(depth) AS max_depth
FROM (SELECT scenario_id, level_idx, {_DEPTH_EXPR} AS depth, (max_elevation - min_elevation) / 7 AS step
      FROM floods JOIN ground USING (zone_id) WHERE isfinite(max_elevation) AND {_IS_WET})
GROUP BY 1, 2, 3
"""

DATUM_AUDIT_SQL = f"""
WITH {_ZONE_CTES}
SELECT scenario_id,
       CASE WHEN valid_cells IS NULL THEN 'bad_zone' WHEN valid_cells = 0 THEN 'no_data'
            WHEN datum IS NULL THEN 'no_datum' WHEN datum > lowest THEN 'too_high'
            WHEN datum < lowest THEN 'too_low' ELSE 'exact' END AS verdict,
       lowest AS true_min, highest AS true_max, datum - lowest AS datum_error,
       sum((z < datum)::INTEGER)::BIGINT AS cells_below, sum((z > ceiling)::INTEGER)::BIGINT AS cells_above
FROM (SELECT scenario_id, zone_id, if(isfinite(min_elevation), min_elevation, NULL) AS datum,
             if(isfinite(max_elevation), max_elevation, NULL) AS ceiling FROM scenarios)
LEFT JOIN ranges USING (zone_id) LEFT JOIN ground USING (zone_id)
GROUP BY scenario_id, valid_cells, datum, lowest, highest
"""

DEPTH_LEGEND_SQL = """
SELECT scenario_id, depth_class::INTEGER AS depth_class,
       if(depth_class = 8, 500, depth_class * ((max_elevation - min_elevation) / 7)) AS upper_break,
       ['B5D1E8AB', '97B6D7AB', '799AC5AB', '5B7EB4AB', '3D63A2AB', '1F4791AB', '002B7FAB', '002B7FB3'][depth_class]
           AS rgba
FROM (SELECT *, unnest(range(1, 9)) AS depth_class FROM scenarios)
WHERE isfinite(min_elevation) AND isfinite(max_elevation)
"""

POINT_SAMPLE_SQL = f"""
WITH {_BASE_CTES}, {_PROBE_CELL_CTES}
SELECT probe_id, cell_col, cell_row, z AS elevation,
       CASE WHEN isfinite(min_elevation) AND isfinite(flood_level) AND {_IS_WET} THEN {_DEPTH_EXPR} END AS depth
FROM placed
"""

POINTS_IN_ZONES_SQL = f"""
WITH {_ZONE_CTES}, {_PROBES_IN_ZONES_CTES}
SELECT probe_id, zone_id, zone_id IS NOT DISTINCT FROM shown_zone AS on_screen, lowest AS datum,
       z - lowest AS above_datum
FROM enclosed JOIN ranges USING (zone_id)
"""

POINT_EXPOSURE_SQL = f"""
WITH {_FLOOD_CTES}, {_PROBES_IN_ZONES_CTES}
SELECT scenario_id, level_idx, count(z) AS points, count(*) FILTER ({_IS_WET}) AS wet_points,
       max({_DEPTH_EXPR}) FILTER ({_IS_WET}) AS max_depth
FROM floods LEFT JOIN enclosed USING (zone_id) GROUP BY scenario_id, level_idx
"""

NEAREST_PARENTS_SQL = f"""
WITH {_MAP_CTES}
SELECT * FROM (
    SELECT zoom - 1 AS zoom, cell_col // 2 AS cell_col, cell_row // 2 AS cell_row, count(*)::INTEGER AS children,
           max(z) FILTER (cell_col % 2 = 1 AND cell_row % 2 = 1) AS elevation
    FROM map_layer GROUP BY 1, 2, 3)
WHERE elevation IS NOT NULL
"""

MEAN_PARENTS_SQL = f"""
WITH {_MAP_CTES}
SELECT zoom - 1 AS zoom, cell_col // 2 AS cell_col, cell_row // 2 AS cell_row, count(*)::INTEGER AS children,
       sum(z) / count(*) AS elevation
FROM map_layer GROUP BY 1, 2, 3
"""

BOX_TILES_SQL = f"""
WITH {_ZONE_CTES},
boxes AS (
    SELECT zone_id,
           min(floor(floor((p[1] - origin_x) / cell_w) / 512)) AS west,
           max(floor(floor((p[1] - origin_x) / cell_w) / 512)) AS east,
           min(floor(floor((origin_y - p[2]) / cell_h) / 512)) AS north,
           max(floor(floor((origin_y - p[2]) / cell_h) / 512)) AS south
    FROM corners JOIN usable USING (zone_id), grid GROUP BY zone_id
),
tiles AS (
    SELECT (cell_col // 512)::INTEGER AS tile_col, (cell_row // 512)::INTEGER AS tile_row,
           count(*) AS valid_cells, min(z) AS min_elevation, max(z) AS max_elevation
    FROM base GROUP BY ALL
)
SELECT zone_id, tiles.*,
       min(min_elevation) OVER (PARTITION BY zone_id) AS box_min,
       max(max_elevation) OVER (PARTITION BY zone_id) AS box_max
FROM boxes JOIN tiles ON tile_col BETWEEN west AND east AND tile_row BETWEEN north AND south
"""

METRE_HISTOGRAM_SQL = f"""
WITH {_ZONE_CTES},
bars AS (SELECT zone_id, floor(z)::BIGINT AS metre, count(*) AS cells FROM ground GROUP BY ALL),
histograms AS (
    SELECT zone_id, list(metre ORDER BY metre) AS metres, list(cells ORDER BY metre) AS cell_counts,
           first(metre ORDER BY cells DESC, metre) AS commonest_metre
    FROM bars GROUP BY zone_id
)
SELECT zone_id, coalesce(metres, []) AS metres, coalesce(cell_counts, []) AS cell_counts, commonest_metre
FROM usable LEFT JOIN histograms USING (zone_id)
"""

DESPIKED_BLOCKS_SQL = f"""
WITH {_BASE_CTES},
around AS (
    SELECT cell_col + n % 3 - 1 AS cell_col, cell_row + n // 3 - 1 AS cell_row,
           min(z) AS lowest, max(z) AS highest, median(z) AS middle
    FROM base, (SELECT unnest([0, 1, 2, 3, 5, 6, 7, 8]) AS n) GROUP BY 1, 2 HAVING count(*) >= 3
),
judged AS (
    SELECT *, z - highest > 1.5 AS is_spike, lowest - z > 1.5 AS is_pit
    FROM base LEFT JOIN around USING (cell_col, cell_row)
),
places AS (SELECT block_col, block_row, unnest(range(1024)) AS n FROM base_blocks)
SELECT block_col, block_row, list(if(is_spike OR is_pit, middle, z) ORDER BY n) AS cells,
       count(*) FILTER (is_spike) AS spikes, count(*) FILTER (is_pit) AS pits
FROM places LEFT JOIN judged ON cell_col = block_col * 32 + n % 32 AND cell_row = block_row * 32 + n // 32
GROUP BY block_col, block_row HAVING count(z) > 0
"""
