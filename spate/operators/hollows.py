"""Find closed depressions, where water remains after a flood, and their spill elevations.

Any valid cell adjacent to NoData is an outlet. The algorithm follows Barnes, "Parallel
priority-flood depression filling for trillion cell digital elevation models" (2016): each square of
terrain is reduced to a graph of its border cells, that graph is contracted by Spark, and each square is
then solved again using the spill elevations on its border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from spate.grid import BLOCK_SIZE, CELL_KEY
from spate.kernels.blocks import Raster, cell_id, decode_cell_ids, decode_cell_id_sql
from spate.kernels.graph import Edges, contract_graph
from spate.operators.cells import valid_cells
from spate.operators.columns import explode_range
from spate.operators.graph import compute_minimax_heights
from spate.operators.neighbourhoods import SQUARE_KEY, BlockHaloSquares
from spate.operators.tasks import map_rows

_OUTSIDE_NODE = -(2**62)


def find_depressions(blocks: DataFrame, square_blocks: int = 16) -> DataFrame:
    """Return the cells below their ``spill_elevation``, with their ``elevation`` and ``pond_depth``."""
    cells = valid_cells(with_spill_surface(blocks, square_blocks)).where(
        "surface[place] > elevation"
    )
    return cells.selectExpr(
        *CELL_KEY,
        "elevation",
        "surface[place] AS spill_elevation",
        "surface[place] - elevation AS pond_depth",
    )


def with_spill_surface(blocks: DataFrame, square_blocks: int = 16) -> DataFrame:
    """Return the blocks that have a valid cell, with each cell's spill elevation as a second band, ``surface``.

    The spill elevation is the minimum, over all 4-connected paths to an outlet, of the maximum
    elevation on the path.
    """
    squares = BlockHaloSquares(side=square_blocks, halo=1)

    def reduce_to_border(
        square_col: int, square_row: int, halo_blocks: list[tuple]
    ) -> Iterator[tuple]:
        terrain, edges = _build_drainage_graph(
            squares, square_col, square_row, halo_blocks
        )
        is_border = np.ones(terrain.values.shape, bool)
        is_border[1:-1, 1:-1] = False
        remaining_edges = contract_graph(edges, np.append(is_border, True))[2]
        yield _node_ids(terrain, remaining_edges.a), _node_ids(
            terrain, remaining_edges.b
        ), remaining_edges.weight

    def fill_depressions(
        square_col: int,
        square_row: int,
        halo_blocks: list[tuple],
        nodes: np.ndarray,
        heights: np.ndarray,
    ):
        terrain, edges = _build_drainage_graph(
            squares, square_col, square_row, halo_blocks
        )
        outside_node = terrain.values.size
        if nodes is not None:
            cols, rows = decode_cell_ids(nodes)
            border_nodes = np.ravel_multi_index(
                (rows - terrain.row, cols - terrain.col), terrain.values.shape
            )
            edges = Edges(
                *map(
                    np.append,
                    edges,
                    (border_nodes, np.full(len(border_nodes), outside_node), heights),
                )
            )
        spill_elevations = contract_graph(
            edges, np.arange(outside_node + 1) == outside_node
        )[1][:-1].reshape(terrain.values.shape)
        bands = (
            terrain._replace(values=band[:-1, :-1]).blocks()
            for band in (terrain.values, np.maximum(spill_elevations, terrain.values))
        )
        yield from ((*block, surface) for block, (_, _, surface) in zip(*bands))

    square_halos = squares.gather(blocks)
    border_edges = map_rows(
        square_halos,
        reduce_to_border,
        square_halos.columns,
        "a array<bigint>, b array<bigint>, weight array<double>",
    )
    heights = compute_minimax_heights(
        border_edges.selectExpr("inline(arrays_zip(a, b, weight))"), _OUTSIDE_NODE
    )
    with_borders = square_halos.join(
        _group_borders_by_square(heights, square_blocks * BLOCK_SIZE).hint("merge"),
        SQUARE_KEY,
        "left",
    )
    return map_rows(
        with_borders,
        fill_depressions,
        with_borders.columns,
        "block_col bigint, block_row bigint, cells array<double>, surface array<double>",
    )


def _group_borders_by_square(heights: DataFrame, side: int) -> DataFrame:
    """Group border cells by square. A square's last column and row overlap its neighbours' first."""
    nodes = heights.where(col("node") != _OUTSIDE_NODE)
    for key, coord in zip(SQUARE_KEY, decode_cell_id_sql("node")):
        nodes = nodes.withColumn(
            key,
            explode_range(f"floor(({coord} - 1) / {side})", f"floor({coord} / {side})"),
        )
    borders = nodes.groupBy(*SQUARE_KEY).agg(
        collect_list(struct("node", "height")).alias("border")
    )
    return borders.select(*SQUARE_KEY, "border.node", "border.height")


def _build_drainage_graph(
    squares: BlockHaloSquares,
    square_col: int,
    square_row: int,
    halo_blocks: list[tuple],
) -> tuple[Raster, Edges]:
    """Return a square extended by one column and row, and the edges among its cells. The last node is the exterior."""
    halo_raster = squares.assemble(square_col, square_row, halo_blocks)
    size = squares.side * BLOCK_SIZE + 1
    padded = halo_raster.values[
        BLOCK_SIZE - 1 : BLOCK_SIZE + size + 1, BLOCK_SIZE - 1 : BLOCK_SIZE + size + 1
    ]
    heights = padded[1:-1, 1:-1]
    is_nodata = np.isnan(padded)
    is_outlet = (
        is_nodata[:-2, 1:-1]
        | is_nodata[2:, 1:-1]
        | is_nodata[1:-1, :-2]
        | is_nodata[1:-1, 2:]
    )
    nodes = np.arange(size * size).reshape(size, size)
    edge_groups = (
        (nodes[:, :-1], nodes[:, 1:], np.maximum(heights[:, :-1], heights[:, 1:])),
        (nodes[:-1], nodes[1:], np.maximum(heights[:-1], heights[1:])),
        (nodes, np.full_like(nodes, nodes.size), np.where(is_outlet, heights, np.nan)),
    )
    edges = Edges(*(np.concatenate(parts, axis=None) for parts in zip(*edge_groups)))
    return Raster(
        halo_raster.col + BLOCK_SIZE, halo_raster.row + BLOCK_SIZE, heights
    ), edges.take(~np.isnan(edges.weight))


def _node_ids(terrain: Raster, nodes: np.ndarray) -> np.ndarray:
    rows, cols = np.divmod(nodes, terrain.values.shape[1])
    return np.where(
        nodes == terrain.values.size,
        _OUTSIDE_NODE,
        cell_id(cols + terrain.col, rows + terrain.row),
    )
