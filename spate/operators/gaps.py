"""Find the bridges across a layer's NoData gaps, of any width, and determine which gaps are enclosed.

A *rim* is a valid cell at the edge of a gap, and a *bridge* is a straight line between two opposite
rims. Each square emits only its rims; sorting them along each row, column and diagonal pairs them up.
This also connects a void without scanning its interior, which may have no stored blocks: rims belong
to the same void if their gap cells are connected within a square, or if a bridge joins them. An
unpaired rim faces the unbounded exterior of the layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from spate.functions.numeric import is_finite
from spate.grid import BLOCK_SIZE, BLOCK_BITS
from spate.kernels.blocks import cell_id
from spate.kernels.bridges import ACROSS, DOWN, find_gap_edges
from spate.kernels.graph import label
from spate.operators.columns import explode_range
from spate.operators.graph import find_component_roots, with_component
from spate.operators.neighbourhoods import SQUARE_KEY, BlockHaloSquares
from spate.operators.skew import salted_join, spread
from spate.operators.tasks import map_rows
from spate.runtime import materialize

BRIDGE_COLUMNS = ["axis", "col", "row", "steps", "ends"]

_OUTSIDE_NODE = -(2**62)
_SQUARES = BlockHaloSquares(side=16, halo=1)
_RIMS_SCHEMA = (
    "axis array<bigint>, col array<bigint>, row array<bigint>, opens array<boolean>, height array<double>,"
    " slope array<double>, noise array<double>, piece array<bigint>, contact array<bigint>"
)


def find_bridges(blocks: DataFrame) -> DataFrame:
    """Return each bridge's :data:`BRIDGE_COLUMNS` and its void's size, ``void_cells`` (null if not enclosed)."""
    square_halos = _SQUARES.gather(blocks)
    rims = map_rows(square_halos, _find_square_rims, square_halos.columns, _RIMS_SCHEMA)
    rims = _with_direction(rims.select(inline(arrays_zip(*rims.columns))))
    line_window = Window.partitionBy("axis", expr("down * col - across * row")).orderBy(
        "row", "col", "opens"
    )
    endpoint = array("height", "slope", "noise")
    partner = when(F.col("opens"), lead("piece").over(line_window)).otherwise(
        lag("piece").over(line_window)
    )
    paired_rims = materialize(
        rims.select(
            *["axis", "col", "row", "opens", "piece", "contact"],
            coalesce(partner, lit(_OUTSIDE_NODE)).alias("partner"),
            greatest(
                *[
                    lead(coord).over(line_window) - F.col(coord)
                    for coord in ("row", "col")
                ]
            ).alias("steps"),
            concat(endpoint, lead(endpoint).over(line_window)).alias("ends"),
        )
    )
    bridges = paired_rims.where("opens AND steps IS NOT NULL")
    edges = paired_rims.selectExpr(
        "piece AS a", "explode(array(partner, contact)) AS b"
    ).distinct()
    pieces = bridges.groupBy("piece").agg(
        expr("sum(if(axis = 0, steps - 1, 0)) AS cells")
    )
    pieces = materialize(with_component(pieces, "piece", edges))
    void_sizes = (
        pieces.where(F.col("component") != _OUTSIDE_NODE)
        .groupBy("component")
        .agg(F.sum("cells").alias("void_cells"))
    )
    pieces = salted_join(pieces, void_sizes, ["component"], "left", by=["piece"])
    return bridges.join(pieces.hint("merge"), "piece").select(
        *BRIDGE_COLUMNS, "void_cells"
    )


def filter_connected_bridges(bridges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Keep the bridges whose two rims are connected through adjacent blocks that all have valid cells.

    The other bridges span the area between separate surveys. Adjacent blocks share a corner, so connected
    components are computed on the graph of corners, with each block identified by its north-west corner.
    """
    col, row = F.col("block_col"), F.col("block_row")
    other_corners = explode(
        array(cell_id(col + 1, row), cell_id(col, row + 1), cell_id(col + 1, row + 1))
    )
    valid_blocks = blocks.where(exists("cells", is_finite))
    roots = find_component_roots(
        valid_blocks.select(cell_id(col, row).alias("a"), other_corners.alias("b"))
    )
    labelled = _with_direction(bridges)
    for endpoint, steps in (("near", lit(0)), ("far", F.col("steps"))):
        rim_coords = (
            F.col("col") + F.col("across") * steps,
            F.col("row") + F.col("down") * steps,
        )
        labelled = labelled.withColumn(
            "node", cell_id(*(shiftright(coord, BLOCK_BITS) for coord in rim_coords))
        )
        labelled = labelled.join(roots.hint("merge"), "node", "left")
        labelled = labelled.withColumn(endpoint, coalesce("root", "node")).drop("root")
    return labelled.where("near = far").select(*bridges.columns)


def group_bridges_by_square(bridges: DataFrame, side: int) -> DataFrame:
    """Group bridges by the squares of ``side`` cells they cross, collecting each column into a flat array."""
    crossings = (
        _with_direction(bridges)
        .withColumn(
            "square_row",
            explode_range(
                f"floor((row + down) / {side})",
                f"floor((row + down * (steps - 1)) / {side})",
            ),
        )
        .selectExpr(
            "*",
            f"col + across * if(down = 0, 1, greatest(1, square_row * {side} - row)) AS entry",
            f"col + across * (if(down = 0, steps, least(steps, (square_row + 1) * {side} - row)) - 1) AS exit",
        )
        .withColumn(
            "square_col",
            explode_range(
                f"floor(least(entry, exit) / {side})",
                f"floor(greatest(entry, exit) / {side})",
            ),
        )
    )
    grouped = (
        spread(crossings, *SQUARE_KEY)
        .groupBy(*SQUARE_KEY)
        .agg(collect_list(struct(*BRIDGE_COLUMNS)).alias("bridge"))
    )
    return grouped.select(
        *SQUARE_KEY, *[f"bridge.{name}" for name in BRIDGE_COLUMNS]
    ).withColumn("ends", flatten("ends"))


def _with_direction(df: DataFrame) -> DataFrame:
    axis = F.col("axis").cast("int")
    return df.withColumns(
        {"down": lit(list(DOWN))[axis], "across": lit(list(ACROSS))[axis]}
    )


def _find_square_rims(
    square_col: int, square_row: int, seen: list[tuple]
) -> Iterator[tuple]:
    """Yield a square's rims, each with the adjacent void fragment (``piece``), identified by its first cell.

    ``contact`` is the gap cell's ID if it lies on the border shared with other squares, otherwise the fragment's.
    """
    terrain = _SQUARES.assemble(square_col, square_row, seen)
    rims = find_gap_edges(terrain, BLOCK_SIZE)
    left = terrain.col + BLOCK_SIZE - 1
    top = terrain.row + BLOCK_SIZE - 1
    labels, _ = label(
        np.isnan(
            terrain.values[
                BLOCK_SIZE - 1 : 1 - BLOCK_SIZE, BLOCK_SIZE - 1 : 1 - BLOCK_SIZE
            ]
        ),
        corners=True,
    )
    first_rows, first_cols = np.divmod(
        np.flatnonzero(np.diff(np.maximum.accumulate(labels.ravel()), prepend=-1)),
        len(labels),
    )
    sign = np.where(rims.opens, 1, -1)
    rows = rims.row + sign * np.take(DOWN, rims.axis) - top
    cols = rims.col + sign * np.take(ACROSS, rims.axis) - left
    piece_ids = cell_id(first_cols + left, first_rows + top)[labels[rows, cols]]
    is_shared = (np.minimum(rows, cols) < 2) | (
        np.maximum(rows, cols) >= len(labels) - 2
    )
    yield *rims, piece_ids, np.where(
        is_shared, cell_id(cols + left, rows + top), piece_ids
    )
