"""Compute the level at which water rising from a zone's lowest elevation overtops the barriers around a cell.

The basic (bathtub) flood model floods every cell below the water level. In practice, ground behind a
levee stays dry until the levee's lowest point is overtopped. One result covers all flood levels.

Each tile of a zone is contracted to a graph of its *gates*, the cell sides it shares with adjacent
tiles. That graph is solved per zone, and each tile is then solved again using the water height needed
to reach each gate. Tasks never process more than one tile of cells at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from spate.grid import TILE_KEY
from spate.kernels.blocks import assemble_masked, cell_id, decode_cell_id_sql
from spate.kernels.graph import Edges, contract_graph
from spate.operators.columns import named_aggregates, explode_range
from spate.operators.cover import ShapeCoverage
from spate.operators.graph import compute_minimax_heights
from spate.operators.tasks import map_rows
from spate.runtime import materialize

_SOURCE_NODE = -(2**62)
_ZONE_TILE_KEY = ["zone_id", *TILE_KEY]
_NEIGHBOUR_OFFSETS = ((-1, 0), (1, 0), (0, -1), (0, 1))
_EDGES_SCHEMA = "a array<bigint>, b array<bigint>, weight array<double>"
_SHELTERED_SCHEMA = "cell_col array<bigint>, cell_row array<bigint>, elevation array<double>, crest array<double>"


class _TileGraph(NamedTuple):
    """Graph of a zone's valid cells in one tile. Nodes are numbered cells first, then ``gates``, then the source."""

    cols: np.ndarray
    rows: np.ndarray
    heights: np.ndarray
    gates: np.ndarray
    edges: Edges

    @classmethod
    def of(cls, pieces: list[tuple], datum: float, tile_size: int) -> _TileGraph:
        raster = assemble_masked(pieces)
        is_valid = ~np.isnan(raster.values)
        rows, cols = np.nonzero(is_valid)
        cols = cols + raster.col
        rows = rows + raster.row
        heights = raster.values[is_valid]
        nodes = np.cumsum(is_valid).reshape(is_valid.shape) - 1
        has_east_edge = is_valid[:, :-1] & is_valid[:, 1:]
        has_south_edge = is_valid[:-1] & is_valid[1:]
        gate_cells, gates = [], []
        for dx, dy in _NEIGHBOUR_OFFSETS:
            coords, offset = (cols, dx) if dx else (rows, dy)
            border_cells = np.flatnonzero(
                (coords + offset) // tile_size != coords // tile_size
            )
            gate_cells.append(border_cells)
            # Use half-cell coordinates so that adjacent cells get the same id for their shared side.
            gates.append(
                cell_id(2 * cols[border_cells] + dx, 2 * rows[border_cells] + dy)
            )
        gates = np.concatenate(gates)
        seed_cells = np.flatnonzero(heights == datum)
        source = len(heights) + len(gates)
        a = np.concatenate(
            [
                nodes[:, :-1][has_east_edge],
                nodes[:-1][has_south_edge],
                *gate_cells,
                seed_cells,
            ]
        )
        b = np.r_[
            nodes[:, 1:][has_east_edge],
            nodes[1:][has_south_edge],
            len(heights) : source,
            np.full(len(seed_cells), source),
        ]
        node_heights = np.r_[heights, np.full(len(gates) + 1, -np.inf)]
        return cls(
            cols,
            rows,
            heights,
            gates,
            Edges(a, b, np.maximum(node_heights[a], node_heights[b])),
        )

    @property
    def source(self) -> int:
        return len(self.heights) + len(self.gates)

    def fed_at(self, gate_heights: np.ndarray) -> Edges:
        """Return the edges plus one from each gate to the source, weighted by the height at which water enters."""
        inlet_edges = (
            np.arange(len(self.heights), self.source),
            np.full(len(self.gates), self.source),
            gate_heights,
        )
        return Edges(*map(np.append, self.edges, inlet_edges))


def find_sheltered_cells(coverage: ShapeCoverage) -> DataFrame:
    """Return the cells of each zone whose overtopping level is above their own ground level.

    Water starts from every cell at the zone's minimum elevation and spreads through the zone's
    4-connected valid cells. ``ground_level`` is a cell's height above that minimum. The cell floods
    at any level above its ``overtopping_level``, which is null if the cell is unreachable.
    """
    tile_size = coverage.layer.grid.tile_size

    def contract_to_gates(pieces: list[tuple], datum: float) -> Iterator[tuple]:
        graph = _TileGraph.of(pieces, datum, tile_size)
        if len(graph.gates):
            # Infinite-weight edges give every gate a path to the source, even if it is otherwise disconnected.
            edges = graph.fed_at(np.full(len(graph.gates), np.inf))
            first_gate = len(graph.heights)
            gate_edges = contract_graph(
                edges, np.arange(graph.source + 1) >= first_gate
            )[2]
            node_ids = np.append(graph.gates, _SOURCE_NODE)
            yield node_ids[gate_edges.a - first_gate], node_ids[
                gate_edges.b - first_gate
            ], gate_edges.weight

    def find_sheltered_in_tile(
        pieces: list[tuple], datum: float, gates: np.ndarray, gate_heights: np.ndarray
    ) -> Iterator[tuple]:
        graph = _TileGraph.of(pieces, datum, tile_size)
        edges = (
            graph.fed_at(gate_heights[np.searchsorted(gates, graph.gates)])
            if len(graph.gates)
            else graph.edges
        )
        roots, minimax_heights, _ = contract_graph(
            edges, np.arange(graph.source + 1) == graph.source
        )
        crests = np.where(roots == graph.source, minimax_heights, np.inf)[
            : len(graph.heights)
        ]
        if (is_sheltered := crests > graph.heights).any():
            yield tuple(
                values[is_sheltered]
                for values in (graph.cols, graph.rows, graph.heights, crests)
            )

    tiles = materialize(
        coverage.with_tiles()
        .pieces(coverage.lowest_ground(), _ZONE_TILE_KEY)
        .groupBy(*_ZONE_TILE_KEY)
        .agg(
            *named_aggregates(
                pieces="collect_list(struct(block_col, block_row, mask, cells))",
                datum="first(datum)",
            )
        )
    )
    contracted = map_rows(
        tiles, contract_to_gates, ["pieces", "datum"], _EDGES_SCHEMA, ["zone_id"]
    )
    edges = contracted.selectExpr("zone_id", "inline(arrays_zip(a, b, weight))")
    gates = _group_gates_by_tile(
        compute_minimax_heights(edges, _SOURCE_NODE, by=["zone_id"]), tile_size
    )
    tiles_with_gates = tiles.join(gates.hint("merge"), _ZONE_TILE_KEY, "left")
    return (
        map_rows(
            tiles_with_gates,
            find_sheltered_in_tile,
            ["pieces", "datum", "node", "height"],
            _SHELTERED_SCHEMA,
            ["zone_id", "datum"],
        )
        .selectExpr(
            "zone_id",
            "datum",
            "inline(arrays_zip(cell_col, cell_row, elevation, crest))",
        )
        .selectExpr(
            "zone_id",
            "cell_col",
            "cell_row",
            "elevation - datum AS ground_level",
            "nullif(crest, double('inf')) - datum AS overtopping_level",
        )
    )


def _group_gates_by_tile(gates: DataFrame, tile_size: int) -> DataFrame:
    """Assign each gate to both adjacent tiles and collect each tile's gates into arrays sorted by gate id."""
    gates = gates.where(f"node != {_SOURCE_NODE}")
    for key, half_cell_index in zip(TILE_KEY, decode_cell_id_sql("node")):
        gates = gates.withColumn(
            key,
            explode_range(
                *(
                    f"floor(({half_cell_index} + {offset}) / {2 * tile_size})"
                    for offset in (0, 1)
                )
            ),
        )
    tile_gates = gates.groupBy(*_ZONE_TILE_KEY).agg(
        *named_aggregates(gates="sort_array(collect_list(struct(node, height)))")
    )
    return tile_gates.selectExpr(
        "zone_id", "int(tile_col)", "int(tile_row)", "gates.node", "gates.height"
    )
