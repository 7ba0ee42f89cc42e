"""Nearest dry cell search for flooded points."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from spate.grid import BLOCK_SIZE
from spate.layer import Layer
from spate.operators.neighbourhoods import SQUARE_KEY, BlockHaloSquares
from spate.operators.points import with_cell_key
from spate.operators.skew import collect_packs, spread
from spate.operators.tasks import map_rows
from spate.runtime import materialize

_SQUARE_BLOCKS = 8
_PROBES_PER_PACK = 8192
_OFFSETS_PER_BATCH = 64
_PROBE_COLUMNS = ["probe_id", "cell_col", "cell_row", "min_elevation", "flood_level"]


def find_nearest_dry_cells(
    probes: DataFrame, layer: Layer, radius: int = 20
) -> DataFrame:
    """For each probe on a wet cell, find the nearest dry cell within ``radius`` cells.

    Wetness is evaluated with the probe's own ``min_elevation`` and ``flood_level``. Returns ``dry_col``,
    ``dry_row`` and the squared distance ``squared_cells``, all null if no dry cell is in range. Ties are
    broken by smallest row, then column. To avoid a join to candidate cells, batches of probes are joined
    to a square of elevation data and searched in order of distance, each stopping at its first dry cell.
    """
    squares = BlockHaloSquares(side=_SQUARE_BLOCKS, halo=math.ceil(radius / BLOCK_SIZE))
    offset_range = range(-radius, radius + 1)
    offsets = np.array(
        sorted(
            (dc * dc + dr * dr, dr, dc)
            for dr in offset_range
            for dc in offset_range
            if dc * dc + dr * dr <= radius**2
        )
    )

    def search_square(
        square_col: int,
        square_row: int,
        blocks: list[tuple],
        *probe_columns: np.ndarray,
    ) -> Iterator[tuple]:
        dem = squares.assemble(square_col, square_row, blocks)
        elevations = dem.values.ravel()
        width = dem.values.shape[1]
        ids, cols, rows, datums, levels = probe_columns
        flat_indices = (rows - dem.row) * width + cols - dem.col
        wet = pending = np.flatnonzero(elevations[flat_indices] - datums < levels)
        nearest = np.zeros((len(ids), 3), np.int64)
        for start in range(0, len(offsets), _OFFSETS_PER_BATCH):
            offset_batch = offsets[start : start + _OFFSETS_PER_BATCH]
            candidates = elevations[
                flat_indices[pending, None]
                + offset_batch[:, 1] * width
                + offset_batch[:, 2]
            ]
            is_dry = candidates - datums[pending, None] >= levels[pending, None]
            has_match = is_dry.any(axis=1)
            nearest[pending[has_match]] = offset_batch[is_dry[has_match].argmax(axis=1)]
            pending = pending[~has_match]
        yield ids[wet], cols[wet] + nearest[wet, 2], rows[wet] + nearest[
            wet, 1
        ], nearest[wet, 0]

    square_key_exprs = [
        f"floor(cell_{axis} / {_SQUARE_BLOCKS * BLOCK_SIZE}) AS square_{axis}"
        for axis in ("col", "row")
    ]
    keyed_probes = materialize(
        with_cell_key(probes, layer.grid).selectExpr(*_PROBE_COLUMNS, *square_key_exprs)
    )
    dem_squares = squares.gather(
        layer.near(squares.blocks_seen_by(keyed_probes)).blocks
    )
    batches = collect_packs(keyed_probes, SQUARE_KEY, _PROBES_PER_PACK).join(
        dem_squares.hint("merge"), SQUARE_KEY
    )
    batches = spread(batches, *SQUARE_KEY, "pack").select(
        *SQUARE_KEY, "blocks", *[f"members.{name}" for name in _PROBE_COLUMNS]
    )
    output_schema = ", ".join(
        f"{name} array<bigint>"
        for name in ("probe_id", "dry_col", "dry_row", "squared")
    )
    return (
        map_rows(batches, search_square, batches.columns, output_schema)
        .selectExpr("inline(arrays_zip(probe_id, dry_col, dry_row, squared))")
        .selectExpr(
            "probe_id",
            "if(squared > 0, dry_col, NULL) AS dry_col",
            "if(squared > 0, dry_row, NULL) AS dry_row",
            "int(nullif(squared, 0)) AS squared_cells",
        )
    )
