"""Raster layers, each defined by a grid and a DataFrame of blocks on that grid."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    explode,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, AtomicType, FloatType

from spate.functions.summary import with_summary
from spate.grid import (
    BLOCK_SIZE,
    CELLS_PER_BLOCK,
    BLOCK_KEY,
    MAP_TILE_SIZE,
    REGION_BITS,
    TILE_KEY,
    Extent,
    Grid,
)
from spate.operators import bloom
from spate.operators.skew import count_salts, salted_join, get_sketch_size, spread
from spate.pruning import ROW_GROUP_BLOCKS, BlockBounds, build_scan_filter
from spate.runtime import (
    Metric,
    broadcast_limit,
    measured,
    observe,
    get_shuffle_partitions,
)

# A parcel is a square group of blocks the size of one map tile.
PARCEL_SIZE = MAP_TILE_SIZE // BLOCK_SIZE
PARCEL_KEY = ["parcel_col", "parcel_row"]
# Optional precomputed columns stored with a block to speed up reads. All are derived from the key and cells.
DERIVED_COLUMNS = ("z_key", "summary", *PARCEL_KEY)

_KEY_BYTES = 32
_MOST_OBSERVED_SQUARES = 2**10
_MAX_COLLECTED_SQUARES = 2**16
# If the requested keys exceed the Bloom filter's capacity, it stores coarser squares with these side lengths, in keys.
_BLOOM_SQUARE_SIZES = (1, 8, 64)


class KeyFootprint(NamedTuple):
    """Spatial footprint of a set of keys on a layer. Each key is the origin of an aligned square of ``side`` blocks.

    ``bounds`` holds the bounding box and key count per zoom, ``squares`` is a coarse cover of the keys, and
    ``distinct`` maps a side length to the approximate number of squares of that size that contain a key.
    """

    side: int
    bounds: list[BlockBounds]
    squares: list[BlockBounds]
    distinct: dict[int, int]


def can_broadcast_keys(spark: SparkSession, count: int) -> bool:
    """Return whether ``count`` block keys fit within the session's broadcast threshold."""
    return count * _KEY_BYTES <= broadcast_limit(spark)


def parcel_key() -> dict[str, Column]:
    """Return expressions that derive ``parcel_col`` and ``parcel_row`` from the block key."""
    return {
        name: expr(index_sql)
        for name, index_sql in zip(PARCEL_KEY, _square_index_sql(PARCEL_SIZE))
    }


class Layer:
    """A raster stored as rows of ``block_col``, ``block_row`` and ``cells`` (1,024 values in row-major order).

    A cell is valid if its value is finite. Nulls, NaN and missing blocks are all NoData. A *pyramid*
    is a layer with an additional ``zoom`` key column, which any DataFrame joined to it must also have.
    """

    def __init__(
        self, grid: Grid, blocks: DataFrame, bounds: list[BlockBounds] | None = None
    ):
        self.grid = grid
        self.spark = blocks.sparkSession
        self.is_pyramid = "zoom" in blocks.columns
        self.key = ["zoom", *BLOCK_KEY] if self.is_pyramid else BLOCK_KEY
        self.parcel_key = [*self.key[:-2], *PARCEL_KEY]
        self._rows = blocks
        self._bounds = bounds

    @classmethod
    def pyramid(
        cls, blocks: DataFrame, bounds: list[BlockBounds] | None = None
    ) -> Layer:
        """Create a layer that spans multiple zoom levels of the map grid."""
        return cls(Grid.map(F.col("zoom")), blocks, bounds)

    @property
    def rows(self) -> DataFrame:
        """All blocks as stored, including any :data:`DERIVED_COLUMNS`."""
        return self._rows

    @property
    def blocks(self) -> DataFrame:
        """All blocks without the derived columns, which would become stale if the cells were modified."""
        return self.rows.drop(*DERIVED_COLUMNS)

    @property
    def bounds(self) -> list[BlockBounds]:
        """Block bounds per zoom, from the catalog if available, otherwise from a one-time scan of the key columns."""
        return self.measured()._bounds

    @property
    def zooms(self) -> list[int]:
        """The sorted zoom levels that contain blocks."""
        return sorted(bbox.zoom for bbox in self.bounds)

    @property
    def extent(self) -> Extent:
        """The bounding box of all blocks, or a zero-area extent if the layer is empty."""
        xs, ys = [], []
        for bbox in self.bounds:
            grid = Grid.map(bbox.zoom) if self.is_pyramid else self.grid
            xs += [
                grid.edge_x(bbox.min_col * BLOCK_SIZE),
                grid.edge_x((bbox.max_col + 1) * BLOCK_SIZE),
            ]
            ys += [
                grid.edge_y(bbox.min_row * BLOCK_SIZE),
                grid.edge_y((bbox.max_row + 1) * BLOCK_SIZE),
            ]
        return (
            Extent(min(xs), min(ys), max(xs), max(ys))
            if xs
            else Extent(0.0, 0.0, 0.0, 0.0)
        )

    @property
    def size(self) -> int:
        """An upper bound on the uncompressed size in bytes, based on the block counts in :attr:`bounds`."""
        band_types = [
            field.dataType
            for field in self._rows.schema
            if isinstance(field.dataType, ArrayType)
        ]
        cell_bytes = sum(
            4 if band_type.elementType == FloatType() else 8 for band_type in band_types
        )
        return sum(bbox.blocks for bbox in self.bounds) * CELLS_PER_BLOCK * cell_bytes

    @property
    def fits_broadcast(self) -> bool:
        """Whether :attr:`size` is within the session's broadcast threshold."""
        return self.size <= broadcast_limit(self.spark)

    def measured(self) -> Layer:
        """Eagerly compute and cache :attr:`bounds`, then return this layer."""
        if self._bounds is None:
            bounds_agg = expr(
                "array(count(*), min(block_col), min(block_row), max(block_col), max(block_row))"
            )
            keys = self.rows.select(*self.key)
            stats = (
                keys.groupBy("zoom").agg(bounds_agg).collect()
                if self.is_pyramid
                else [(0, observe(keys, bounds_agg))]
            )
            self._bounds = [
                BlockBounds(zoom, n_blocks, *edges)
                for zoom, (n_blocks, *edges) in stats
                if n_blocks
            ]
        return self

    def at_each_zoom(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every ``zoom`` that contains blocks."""
        return df.withColumn("zoom", explode(lit(self.zooms).cast("array<int>")))

    def summaries(self) -> DataFrame:
        """Return the key and ``summary`` of each block. Cells are not read if summaries are already stored."""
        return (
            self.rows if "summary" in self._rows.columns else with_summary(self.rows)
        ).select(*self.key, "summary")

    def by_parcel(self) -> DataFrame:
        """Return the blocks partitioned by :attr:`parcel_key`, so grouping or joining on it needs no extra shuffle."""
        return spread(self.blocks.withColumns(parcel_key()), *self.parcel_key)

    def demand(self, side: int = 1) -> Metric:
        """Build a metric that computes the :class:`KeyFootprint` of keys as they are written, with bounded state."""
        max_squares = min(get_sketch_size(self.spark), _MOST_OBSERVED_SQUARES)
        sides = [bbox.side_for(max_squares, side) for bbox in self.bounds]

        def build_zoom_agg_sql(bbox: BlockBounds, square_side: int) -> str:
            overlaps = self._holds(
                bbox._replace(
                    min_col=bbox.min_col - side + 1, min_row=bbox.min_row - side + 1
                )
            )
            edges = [
                f"{agg}(if({overlaps}, {name}, NULL))"
                for agg in ("min", "max")
                for name in BLOCK_KEY
            ]
            squares = f"collect_set(if({overlaps}, struct({', '.join(_square_index_sql(square_side))}), NULL))"
            return f"struct(array(count_if({overlaps}), {', '.join(edges)}) AS ends, {squares} AS squares)"

        def parse_footprint(stats: Row) -> KeyFootprint:
            footprint = KeyFootprint(
                side,
                [],
                [],
                dict(
                    zip(
                        (side * factor for factor in _BLOOM_SQUARE_SIZES),
                        stats.distinct,
                    )
                ),
            )
            for bbox, square_side, ((n_keys, left, top, right, bottom), squares) in zip(
                self.bounds, sides, stats.zooms
            ):
                if n_keys:
                    footprint.bounds.append(
                        BlockBounds(
                            bbox.zoom,
                            n_keys,
                            left,
                            top,
                            right + side - 1,
                            bottom + side - 1,
                        )
                    )
                    footprint.squares.extend(
                        footprint.bounds[-1].square(col, row, square_side)
                        for col, row in squares
                    )
            return footprint

        zoom_aggs = expr(
            f"array({', '.join(map(build_zoom_agg_sql, self.bounds, sides))}) AS zooms"
        )
        distinct = array(
            *[
                approx_count_distinct(self._square_hash(side * factor))
                for factor in _BLOOM_SQUARE_SIZES
            ]
        )
        return Metric(struct(zoom_aggs, distinct.alias("distinct")), parse_footprint)

    def pruned(self, keys: DataFrame, footprint: KeyFootprint) -> Layer:
        """Prune this layer to the blocks referenced by the materialized ``keys``. Some extra blocks may remain.

        Z-order range predicates let Parquet skip whole row groups. If the result is still too large to
        broadcast, the scanned blocks are filtered against the keys before any shuffle: with an exact
        semi join if the keys can be broadcast, and with a Bloom filter otherwise.
        """
        squares = self._fine_squares(keys, footprint)
        scan_df = self._rows_around(squares).where(
            build_scan_filter(squares, self.bounds, self._rows.columns)
        )
        block_counts = {bbox.zoom: bbox.blocks for bbox in self.bounds}
        scan_bounds = [
            bbox._replace(
                blocks=min(
                    block_counts[bbox.zoom],
                    sum(sq.blocks for sq in squares if sq.zoom == bbox.zoom),
                )
            )
            for bbox in footprint.bounds
        ]
        layer = self._part(scan_df, scan_bounds)
        if layer.fits_broadcast or not squares:
            return layer
        if can_broadcast_keys(
            self.spark, sum(bbox.blocks for bbox in footprint.bounds)
        ):
            join_key = struct(
                *self.key[:-2], *map(expr, _square_index_sql(footprint.side))
            )
            in_bounds_keys = keys.where(
                " OR ".join(map(self._holds, footprint.bounds))
            ).select(join_key.alias("corner"))
            matched_df = scan_df.join(
                broadcast(in_bounds_keys), join_key == F.col("corner"), "left_semi"
            )
            max_blocks = {
                bbox.zoom: bbox.blocks * footprint.side**2 for bbox in footprint.bounds
            }
            return self._part(
                matched_df,
                [
                    bbox._replace(blocks=min(bbox.blocks, max_blocks[bbox.zoom]))
                    for bbox in scan_bounds
                ],
            )
        candidate_sides = (
            side
            for side, count in footprint.distinct.items()
            if count <= bloom.get_filter_capacity(self.spark)
        )
        side = min(candidate_sides, default=max(footprint.distinct))
        return self._part(
            bloom.apply_bloom_filter(
                scan_df, self._square_hash(side), keys, footprint.distinct[side]
            ),
            scan_bounds,
        )

    def near(self, keys_df: DataFrame) -> Layer:
        """Return this layer :meth:`pruned` to the block keys in ``keys_df``."""
        return self.pruned(
            *measured(keys_df.select(*self.key).distinct(), self.demand())
        )

    def in_tiles(self, tiles_df: DataFrame) -> Layer:
        """Like :meth:`near`, but keep all blocks of the tiles (``tile_col``, ``tile_row``) in ``tiles_df``."""
        side = self.grid.tile_size // BLOCK_SIZE
        origin_exprs = [
            f"{tile} * {side}L AS {block}" for tile, block in zip(TILE_KEY, BLOCK_KEY)
        ]
        return self.pruned(
            *measured(
                tiles_df.selectExpr(*self.key[:-2], *origin_exprs).distinct(),
                self.demand(side),
            )
        )

    def fetch(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Prune this layer to the keys in ``df`` (as in :meth:`near`), then join it with :meth:`attach`.

        A single pass over ``df`` drives both pruning and skew detection. It is skipped if the layer can be broadcast.
        """
        if self.fits_broadcast:
            return self.attach(df, how)
        n_partitions = get_shuffle_partitions(self.spark)
        skew_metric = Metric(expr(f"max(count) > sum(count) / {n_partitions}"), bool)
        counts, footprint, is_skewed = measured(
            df.groupBy(*self.key).count(), self.demand(), skew_metric
        )
        return self.pruned(counts, footprint).attach(
            df, how, counts=counts, salts=None if is_skewed else lit(1)
        )

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        unit: list[str] | None = None,
        *,
        counts: DataFrame | None = None,
        salts: Column | None = None,
        keep_summary: bool = False,
    ) -> DataFrame:
        """Join ``df`` to this layer on the block key. Rows with the same ``unit`` values end up in one partition.

        Uses a broadcast join if the layer :attr:`fits_broadcast`, and otherwise a sort-merge join that
        salts hot keys. ``df`` is never broadcast: it is usually exploded from a small table, which
        Spark's size estimates do not account for. Pass ``salts``, or ``counts`` with the row ``count``
        per key, to avoid an extra pass over ``df``. ``keep_summary`` includes the stored ``summary``, if any.
        """

        def repartition_by_unit(input_df: DataFrame) -> DataFrame:
            return spread(input_df, *unit) if unit else input_df

        columns = [
            name
            for name in self._rows.columns
            if name not in DERIVED_COLUMNS or keep_summary and name == "summary"
        ]
        if self.fits_broadcast:
            return repartition_by_unit(df).join(
                broadcast(self.rows.select(*columns)), self.key, how
            )
        return repartition_by_unit(self._merge(df, columns, how, counts, salts))

    def _merge(
        self,
        df: DataFrame,
        columns: list[str],
        how: str,
        counts: DataFrame | None,
        salts: Column | None,
    ) -> DataFrame:
        """Join ``df`` to ``columns`` of a layer that is too large to broadcast, using a salted sort-merge join."""
        if salts is None:
            salts = count_salts(
                df, self.key, counts, "1" if counts is None else "count"
            )
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        return salted_join(
            df,
            self.rows.select(*columns).hint("merge"),
            self.key,
            how,
            by=atomic_columns,
            salts=salts,
        )

    def _part(self, df: DataFrame, bounds: list[BlockBounds]) -> Layer:
        """Create a layer from a subset of :attr:`rows` that was filtered without a shuffle."""
        return Layer(self.grid, df, bounds)

    def _rows_around(self, squares: list[BlockBounds]) -> DataFrame:
        """Return a superset of the :attr:`rows` in ``squares``. File-backed layers can skip unrelated files."""
        return self.rows

    def _fine_squares(
        self, keys: DataFrame, footprint: KeyFootprint
    ) -> list[BlockBounds]:
        """Return the footprint's squares, refined by a pass over ``keys`` if any spans too many row groups."""
        block_counts = {bbox.zoom: bbox.blocks for bbox in self.bounds}
        if all(
            min(square.blocks, block_counts[square.zoom]) <= 4 * ROW_GROUP_BLOCKS
            for square in footprint.squares
        ):
            return footprint.squares
        min_side = footprint.side * max(PARCEL_SIZE // footprint.side, 1)
        max_side = footprint.side * max(2**REGION_BITS // footprint.side, 1)
        by_zoom = {
            bbox.zoom: (
                bbox,
                min(bbox.side_for(_MAX_COLLECTED_SQUARES, min_side), max_side),
            )
            for bbox in footprint.bounds
        }
        when_clauses = " ".join(
            f"WHEN {self._holds(bbox)} THEN struct({zoom}, {', '.join(_square_index_sql(side))})"
            for zoom, (bbox, side) in by_zoom.items()
        )
        squares_df = (
            keys.selectExpr(f"CASE {when_clauses} END AS square")
            .dropna()
            .select("square.*")
            .distinct()
        )
        return [
            by_zoom[zoom][0].square(col, row, by_zoom[zoom][1])
            for zoom, col, row in squares_df.collect()
        ]

    def _holds(self, bbox: BlockBounds) -> str:
        """Return a SQL predicate that checks whether a row's key is within ``bbox``."""
        return bbox.holds_block() + (
            f" AND zoom = {bbox.zoom}" if self.is_pyramid else ""
        )

    def _square_hash(self, side: int) -> Column:
        return expr(
            f"xxhash64({'int(zoom), ' * self.is_pyramid}{', '.join(_square_index_sql(side))})"
        )


def _square_index_sql(side: int) -> list[str]:
    """Return SQL for the column and row index of the aligned ``side`` x ``side`` square containing each block."""
    return [f"floor({name} / {side})" for name in BLOCK_KEY]
