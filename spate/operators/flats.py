"""Compute the distance from cells in flats (lakes, level rivers) to the flat's edge, across any number of squares.

Each square run-length encodes the flats that cross its border, one fragment (*piece*) per water level.
Fragments with the same level are grouped into regions (the ``district`` column): the largest aligned
groups of squares that stay within a cell limit. One task searches a whole region, so a river takes one
iteration regardless of its shape, and the layer itself is read only once.

Only a flat that is too large for one region needs more iterations, in which regions exchange distances.
A distance entering a row or column that is flat across whole squares propagates through all of them in
the same iteration. Each iteration searches only the regions with updates and writes only the changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    expr,
    flatten,
    row_number,
    struct,
)

from spate.kernels.blocks import decode_cell_id_sql
from spate.kernels.flats import FlatFragment, find_border_fragments, search
from spate.kernels.flow import FlowDirections, TileIndexes
from spate.operators.columns import named_aggregates
from spate.operators.neighbourhoods import SQUARE_KEY, with_square_key
from spate.operators.skew import salted_join, spread
from spate.operators.tasks import map_rows
from spate.runtime import Metric, IntermediateTables, materialize, measured

_PIECE_KEY = [*SQUARE_KEY, "level"]
_ARRAY_COLUMNS = ["starts", "lengths", "shore", "border", "beyond"]
_PIECE_SCHEMA = f"level double, size bigint, {' array<bigint>, '.join(_ARRAY_COLUMNS)} array<bigint>, is_strait array<boolean>"

# A search uses about 70 bytes per cell. This limit fits a river 10 cells wide and 200,000 long.
_DISTRICT_CELLS = 2**21
# A region is 2 ** bits squares per side.
_REGION_BITS = (0, 1, 2, 4, 6, 8, 12)


def compute_border_distances(surfaces: DataFrame, side: int) -> DataFrame:
    """Return each candidate outflow ``node`` in a square's halo, with its distance off the flat in ``steps``.

    ``surfaces`` holds the key of each square of ``side`` cells and its water ``surface`` with a two-cell
    halo. Distances are exact for nodes on a shortest path and an upper bound for all other nodes.
    """
    pieces = active_pieces = materialize(
        _assign_regions(materialize(_pieces(surfaces, side)))
    )
    get_straits = cache(lambda: materialize(_find_straits(pieces)))
    tables = IntermediateTables.new(surfaces.sparkSession, "flats")
    known = pieces.selectExpr(*_PIECE_KEY, "0L AS node", "0D AS steps").limit(0)
    while active_pieces is not None:
        candidates, has_updates = measured(
            _searched(active_pieces, known), Metric(bool_or("is_news"), bool)
        )
        if has_updates:
            candidates = candidates.unionByName(
                _propagate_through_straits(
                    candidates.where("is_news"), get_straits(), side
                )
            )
        changes = tables.add(
            _filter_improved_distances(
                with_square_key(candidates, "beside", side), known
            )
        )
        known = known.unionByName(changes.drop("is_news"))
        active_pieces = (
            _get_active_pieces(pieces, changes.where("is_news"))
            if has_updates
            else None
        )
    return tables.replace(_aggregate_min_steps(known).drop("level"))


def _pieces(surfaces: DataFrame, side: int) -> DataFrame:
    def find_fragments(
        square_col: int, square_row: int, surface: np.ndarray
    ) -> Iterator[FlatFragment]:
        return find_border_fragments(
            FlowDirections(TileIndexes(square_col, square_row, side), surface)
        )

    return map_rows(
        surfaces, find_fragments, [*SQUARE_KEY, "surface"], _PIECE_SCHEMA, SQUARE_KEY
    )


def _assign_regions(pieces: DataFrame) -> DataFrame:
    """Add ``district``: each fragment's largest enclosing region within the cell limit, or else its own square."""
    region_structs = ", ".join(
        f"struct({bits} AS bits, level, shiftright(square_col, {bits}) AS x, shiftright(square_row, {bits}) AS y)"
        for bits in _REGION_BITS
    )
    piece_regions = pieces.selectExpr(
        *_PIECE_KEY, "size", f"explode(array({region_structs})) AS district"
    )
    region_sizes = piece_regions.groupBy("district").agg(F.sum("size").alias("cells"))
    eligible_regions = region_sizes.where(
        f"cells <= {_DISTRICT_CELLS} OR district.bits = 0"
    )
    candidates = salted_join(
        piece_regions, eligible_regions, ["district"], by=SQUARE_KEY
    )
    largest_regions = candidates.groupBy(*_PIECE_KEY).agg(
        F.max("district").alias("district")
    )
    return pieces.join(largest_regions.hint("merge"), _PIECE_KEY)


def _searched(pieces: DataFrame, known: DataFrame) -> DataFrame:
    """Search each region and return the candidate distance (``offered``) via each ``node`` for its neighbour ``beside``."""

    def search_region(*arrays: np.ndarray) -> Iterator[tuple]:
        yield search(*arrays)

    seeds = (
        _aggregate_min_steps(known)
        .groupBy(*_PIECE_KEY)
        .agg(collect_list(struct("node", "steps")).alias("told"))
    )
    regions = (
        spread(pieces.join(seeds.hint("merge"), _PIECE_KEY, "left"), "district")
        .groupBy("district")
        .agg(
            collect_list(struct(*_ARRAY_COLUMNS)).alias("pieces"),
            flatten(collect_list("told")).alias("told"),
        )
        .selectExpr(
            "district.level",
            *[f"flatten(pieces.{name}) AS {name}" for name in _ARRAY_COLUMNS],
            "told.node",
            "told.steps",
        )
    )
    output_schema = "node array<bigint>, offered array<double>, beside array<bigint>, is_news array<boolean>"
    results = map_rows(
        regions,
        search_region,
        [*_ARRAY_COLUMNS, "node", "steps"],
        output_schema,
        ["level"],
    )
    return results.selectExpr(
        "level", "inline(arrays_zip(node, offered, beside, is_news))"
    )


def _filter_improved_distances(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Return the best candidate per fragment and node, if it is new or shorter than the known distance."""
    return (
        known.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*_PIECE_KEY, "node")
        .agg(
            *named_aggregates(
                steps="min(offered)", before="min(steps)", is_news="bool_or(is_news)"
            )
        )
        .where("before IS NULL OR steps < before")
        .drop("before")
    )


def _aggregate_min_steps(known: DataFrame) -> DataFrame:
    return (
        known.repartition(*_PIECE_KEY)
        .groupBy(*_PIECE_KEY, "node")
        .agg(F.min("steps").alias("steps"))
    )


def _get_active_pieces(pieces: DataFrame, updates: DataFrame) -> DataFrame | None:
    """Return all fragments of the regions that have updates, or None if there are none."""
    updated_pieces = pieces.select(*_PIECE_KEY, "district").join(
        updates.select(*_PIECE_KEY).distinct().hint("merge"), _PIECE_KEY
    )
    regions, region_count = measured(
        updated_pieces.select("district").distinct(), Metric(count("*"), int)
    )
    return pieces.join(regions.hint("merge"), "district") if region_count else None


def _find_straits(pieces: DataFrame) -> DataFrame:
    """Find the straits (rows and columns that are flat across a whole square), once per direction.

    A strait is entered at cell ``beside`` from cell ``node``. Consecutive straits share a ``run``
    and are ordered within it by ``position``.
    """
    col, row = decode_cell_id_sql("beside")
    crossings = pieces.selectExpr(
        *_PIECE_KEY,
        "inline(arrays_zip(beyond, border, is_strait)) AS (node, beside, holds)",
    )
    straits = crossings.where("holds").selectExpr(
        "level",
        "node",
        "beside",
        f"struct(beside - node AS step, if(abs(beside - node) = 1, {row}, {col}) AS index) AS line",
        "if(abs(beside - node) = 1, square_col, square_row) * if(beside > node, 1, -1) AS position",
    )
    run_id = F.col("position") - row_number().over(
        Window.partitionBy("line").orderBy("position")
    )
    return straits.withColumn("run", struct("line", run_id.alias("breaks"))).drop(
        "line"
    )


def _propagate_through_straits(
    candidates: DataFrame, straits: DataFrame, side: int
) -> DataFrame:
    """Propagate candidate distances to the last cell of each strait from :func:`_find_straits`."""
    running_min = F.min(expr(f"offered - position * {side}")).over(
        Window.partitionBy("run").orderBy("position")
    )
    strait_candidates = straits.join(
        candidates.drop("level").hint("merge"), ["node", "beside"], "left"
    )
    return (
        strait_candidates.withColumn("shortest", running_min)
        .where("shortest IS NOT NULL")
        .selectExpr(
            "level",
            f"node + run.line.step * {side} AS node",
            f"shortest + (position + 1) * {side} AS offered",
            f"beside + run.line.step * {side} AS beside",
            "true AS is_news",
        )
    )
