"""User-defined zonal aggregations in NumPy, computed from mergeable partial states.

A zone's cells are never collected in one place. Each task that joins shapes to the layer aggregates
its blocks into one partial state per zone. Only those states are shuffled, and a second stage merges
them as a stream. Even for a zone that covers the whole layer, the final task receives only about one
state from each upstream task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spate.grid import BLOCK_SIZE, CELLS_PER_BLOCK
from spate.kernels.blocks import unpack_mask
from spate.layer import Layer
from spate.operators.cover import ShapeCoverage
from spate.operators.tasks import map_partitions

State = tuple

# Number of blocks per batch, and the number of buffered states at which a task flushes them.
_BLOCKS_PER_STEP = 1024
_MOST_OPEN_STATES = 4096


class CellBatch:
    """A batch of one zone's valid cells, with their ``elevations`` (as doubles), ``cols`` and ``rows``.

    Batches passed to a reducer are never empty.
    """

    def __init__(self, pieces: list[tuple]):
        self._block_cols, self._block_rows, masks, blocks = zip(*pieces)
        values = np.concatenate(blocks)
        self._chosen = np.flatnonzero(
            unpack_mask(np.concatenate(masks)) & np.isfinite(values)
        )
        self.elevations = values[self._chosen].astype(np.float64)

    @cached_property
    def cols(self) -> np.ndarray:
        """The ``cell_col`` of each cell in the batch."""
        return (
            np.take(self._block_cols, self._chosen // CELLS_PER_BLOCK) * BLOCK_SIZE
            + self._chosen % BLOCK_SIZE
        )

    @cached_property
    def rows(self) -> np.ndarray:
        """The ``cell_row`` of each cell in the batch."""
        return (
            np.take(self._block_rows, self._chosen // CELLS_PER_BLOCK) * BLOCK_SIZE
            + self._chosen // BLOCK_SIZE % BLOCK_SIZE
        )


@dataclass(frozen=True)
class Reducer:
    """An aggregation whose states and results are tuples matching the Spark schemas ``state`` and ``result``.

    ``zero`` returns the empty state, and ``partial`` returns the state for a :class:`CellBatch`.
    ``combine`` merges two states and may mutate the first; it must be associative and commutative.
    ``finish`` converts a zone's final state to its result. Numeric arrays are NumPy arrays.
    """

    state: str
    result: str
    zero: Callable[[], State]
    partial: Callable[[CellBatch], State]
    combine: Callable[[State, State], State]
    finish: Callable[[State], tuple]


def reduce_zones(zones: DataFrame, layer: Layer, reducer: Reducer) -> DataFrame:
    """Apply ``reducer`` to each zone's valid cells, one row per zone. Empty zones get the result for ``zero``."""

    def merge_states(rows: Iterator[tuple]) -> Iterator[tuple]:
        for zone_id, zone_rows in groupby(rows, itemgetter(0)):
            states = (tuple(state) for _, has_cells, *state in zone_rows if has_cells)
            yield zone_id, *reducer.finish(
                reduce(reducer.combine, states, reducer.zero())
            )

    partial_states = compute_partial_states(
        ShapeCoverage.of_zones(zones, layer), reducer
    ).withColumn("_has_cells", lit(True))
    all_states = zones.selectExpr("zone_id", "false AS _has_cells").unionByName(
        partial_states, allowMissingColumns=True
    )
    sorted_states = all_states.repartition("zone_id").sortWithinPartitions("zone_id")
    return map_partitions(
        sorted_states, merge_states, _prepend_zone_id_field(zones, reducer.result)
    )


def compute_partial_states(coverage: ShapeCoverage, reducer: Reducer) -> DataFrame:
    """Return rows of ``zone_id`` and partial state, roughly one per zone and task that processes its cells."""

    def aggregate_partition(pieces: Iterator[tuple]) -> Iterator[tuple]:
        states: dict[object, State] = {}
        for batch in batched(pieces, _BLOCKS_PER_STEP):
            pieces_by_zone: dict[object, list] = {}
            for zone_id, *piece in batch:
                pieces_by_zone.setdefault(zone_id, []).append(piece)
            for zone_id, zone_pieces in pieces_by_zone.items():
                if len((cells := CellBatch(zone_pieces)).elevations):
                    batch_state = reducer.partial(cells)
                    states[zone_id] = (
                        reducer.combine(states[zone_id], batch_state)
                        if zone_id in states
                        else batch_state
                    )
            if len(states) >= _MOST_OPEN_STATES:
                yield from ((zone_id, *state) for zone_id, state in states.items())
                states = {}
        yield from ((zone_id, *state) for zone_id, state in states.items())

    pieces = coverage.pieces().select(
        "zone_id", "block_col", "block_row", "mask", "cells"
    )
    return map_partitions(
        pieces, aggregate_partition, _prepend_zone_id_field(pieces, reducer.state)
    )


def metre_histogram_reducer() -> Reducer:
    """Return a reducer that computes an elevation histogram with one-metre bins and its mode (lowest bin on ties)."""

    def partial(cells: CellBatch) -> State:
        return np.unique(np.floor(cells.elevations), return_counts=True)

    def combine(left: State, right: State) -> State:
        metres, bin_indices = np.unique(
            np.concatenate([left[0], right[0]]), return_inverse=True
        )
        counts = np.zeros(len(metres), np.int64)
        np.add.at(counts, bin_indices, np.concatenate([left[1], right[1]]))
        return metres, counts

    def finish(state: State) -> tuple:
        # Clamp elevations to the bigint range, matching the behaviour of Spark's floor.
        histogram = Counter()
        for metre, count in zip(*(values.tolist() for values in state)):
            histogram[min(max(int(metre), -(2**63)), 2**63 - 1)] += count
        return (
            list(histogram),
            list(histogram.values()),
            max(histogram, key=histogram.get, default=None),
        )

    return Reducer(
        state="metres array<double>, cell_counts array<bigint>",
        result="metres array<bigint>, cell_counts array<bigint>, commonest_metre bigint",
        zero=lambda: (np.empty(0), np.empty(0, np.int64)),
        partial=partial,
        combine=combine,
        finish=finish,
    )


def _prepend_zone_id_field(zones: DataFrame, schema: str) -> StructType:
    return StructType(
        [zones.schema["zone_id"], *StructType.fromDDL(schema)]
    ).toNullable()
