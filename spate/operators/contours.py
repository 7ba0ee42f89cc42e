"""Contour line extraction for a whole layer at one-metre intervals, stitched across tile boundaries.

Chains are traced independently in each square of blocks. Most end or close within their square and
are already complete. The rest form a graph linked by shared crossings, whose connected components
are the remaining lines.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from spate.grid import BLOCK_SIZE
from spate.kernels.blocks import decode_cell_ids, decode_cell_id_sql
from spate.kernels.contours import trace_contours
from spate.layer import Layer
from spate.operators.graph import with_component
from spate.operators.neighbourhoods import CellHaloSquares
from spate.operators.tasks import map_partitions, map_rows
from spate.runtime import materialize

_CHAIN_SCHEMA = "elevation bigint, a bigint, b bigint, anchor bigint, segments bigint, length_cells double, points string"


def contour_lines(layer: Layer, square_blocks: int = 16) -> DataFrame:
    """Return one row per line with its ``elevation``, anchor, ``segments``, ``closed``, ``length_cells`` and ``geojson``.

    Lines run between the centres of valid cells, with the cells below the elevation on one side; two such
    cells that touch only diagonally are treated as disconnected. The anchor is the line's first crossing in
    row-major order, given as a cell and its east or south side. Coordinates are in the layer's CRS.
    """
    squares = CellHaloSquares(square_blocks)
    side = square_blocks * BLOCK_SIZE
    grid = layer.grid

    def is_on_border(crossing: int) -> bool:
        col, row = decode_cell_ids(crossing // 2)
        return bool((col if crossing % 2 else row) % side == 0)

    def trace_chains(
        square_col: int, square_row: int, blocks: list[tuple]
    ) -> Iterator[tuple]:
        padded = squares.with_ring(square_col, square_row, blocks)
        for chain in trace_contours(
            padded._replace(
                col=padded.col + 1, row=padded.row + 1, values=padded.values[1:, 1:]
            )
        ):
            start = int(chain.crossings[0])
            end = int(chain.crossings[-1])
            coordinates = np.column_stack(
                [grid.centre_x(chain.cols), grid.centre_y(chain.rows)]
            ).tolist()
            points = json.dumps(coordinates, separators=(",", ":"))[1:-1]
            is_partial = start != end and (is_on_border(start) or is_on_border(end))
            yield chain.elevation, start, end, int(chain.crossings.min()), len(
                coordinates
            ) - 1, chain.length, points, is_partial

    grouped_blocks = squares.gather(layer.blocks)
    chains = materialize(
        map_rows(
            grouped_blocks,
            trace_chains,
            grouped_blocks.columns,
            f"{_CHAIN_SCHEMA}, goes_on boolean",
        )
    )
    complete, partial = (
        chains.where(condition).drop("goes_on")
        for condition in ("NOT goes_on", "goes_on")
    )
    line_key = ["component", "elevation"]
    parts = with_component(
        partial, "a", partial.select("elevation", "a", "b"), by=["elevation"]
    )
    sorted_parts = (
        parts.select("component", *complete.columns)
        .repartition(*line_key)
        .sortWithinPartitions(*line_key)
    )
    anchor_col, anchor_row = decode_cell_id_sql("shiftright(anchor, 1)")
    return complete.union(
        map_partitions(sorted_parts, _merge_chains, _CHAIN_SCHEMA)
    ).selectExpr(
        "elevation",
        f"{anchor_col} AS anchor_col",
        f"{anchor_row} AS anchor_row",
        "if(anchor & 1 = 1, 'south', 'east') AS anchor_side",
        "segments",
        "a = b AS closed",
        "length_cells",
        """concat('{"type":"LineString","coordinates":[', points, ']}') AS geojson""",
    )


def _merge_chains(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge the chains of each line into one. They share the same direction, so they connect end to start."""
    for (_, elevation), line_parts in groupby(parts, key=lambda part: part[:2]):
        chains_by_start = {chain_start: rest for _, _, chain_start, *rest in line_parts}
        ends, anchors, segments, lengths, _ = zip(*chains_by_start.values())
        start = current = min(chains_by_start.keys() - set(ends) or chains_by_start)
        fragments = []
        while current in chains_by_start:
            current, *_, points = chains_by_start.pop(current)
            fragments.append(points.partition("],")[2] if fragments else points)
        yield elevation, start, current, min(anchors), sum(segments), math.fsum(
            lengths
        ), ",".join(fragments)
