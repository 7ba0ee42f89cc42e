"""The spatial join between shapes and a layer."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spate.grid import BLOCK_SIZE, BLOCK_KEY, TILE_KEY, Extent
from spate.layer import Layer
from spate.operators.cells import explode_masked_cells, explode_weighted_elevations
from spate.operators.rasterize import rasterize
from spate.operators.skew import (
    KeyCounts,
    count_keys,
    replicate_per_pack,
    join_packed_rows,
)
from spate.runtime import measured

# Number of queries on one shape that are batched against a block as a single unit of work.
QUERIES_PER_PACK = 32

_MASKS_PER_UNIT = 256


@dataclass(frozen=True)
class ShapeCoverage:
    """Shapes rasterized to masks on a layer's grid, together with that layer.

    Shapes are equi-joined to the layer on the block key. Shape attributes are joined to the masks,
    which are small, and never to the exploded cells. The statistics used to plan these joins are
    collected while the masks are materialized: their locations and their counts
    ``per_shape`` and ``per_block``.
    """

    masks: DataFrame
    keys: list[str]
    layer: Layer
    per_shape: KeyCounts
    per_block: KeyCounts

    @classmethod
    def of(
        cls,
        shapes: DataFrame,
        keys: list[str],
        layer: Layer,
        extent: Extent | None = None,
    ) -> ShapeCoverage:
        """Rasterize the ``geom`` of each distinct ``keys``, clipped to ``extent`` (by default, the layer's extent)."""
        masks = rasterize(shapes, keys, layer.grid, extent or layer.extent)
        masks, demand, *counts = measured(
            masks, layer.demand(), count_keys(masks, keys), count_keys(masks, layer.key)
        )
        return cls(masks, keys, layer.pruned(masks, demand), *counts)

    @classmethod
    def of_zones(
        cls, zones: DataFrame, layer: Layer, queries: DataFrame | None = None
    ) -> ShapeCoverage:
        """Build the coverage of all zones, or only those in ``queries``. Pyramids are covered at every stored zoom."""
        if queries is not None:
            zones = zones.join(
                queries.select("zone_id").distinct().hint("merge"),
                "zone_id",
                "left_semi",
            )
        if not layer.is_pyramid:
            return cls.of(zones, ["zone_id"], layer)
        return cls.of(layer.at_each_zoom(zones), ["zone_id", "zoom"], layer)

    @classmethod
    def of_map_tiles(
        cls, shapes: DataFrame, keys: list[str], pyramid: Layer
    ) -> ShapeCoverage:
        """Build the coverage of each shape, clipped to the map tile identified in its ``keys``."""
        return cls.of(
            shapes,
            keys,
            pyramid,
            pyramid.grid.tile_extent(col("tile_x"), col("tile_y")),
        )

    def with_tiles(self) -> ShapeCoverage:
        """Return a copy with ``tile_col`` and ``tile_row`` added to every mask."""
        return replace(
            self, masks=self.masks.withColumns(self.layer.grid.block_tiles())
        )

    def by_tile(self) -> ShapeCoverage:
        """Return a copy keyed by shape and tile, so that each tile's part of a shape is a separate shape."""
        per_shape = KeyCounts.at_most((self.layer.grid.tile_size // BLOCK_SIZE) ** 2)
        return replace(
            self.with_tiles(), keys=[*self.keys, *TILE_KEY], per_shape=per_shape
        )

    def pieces(
        self,
        attributes: DataFrame | None = None,
        group_keys: list[str] | None = None,
        packs: KeyCounts | None = None,
        keep_summary: bool = False,
    ) -> DataFrame:
        """Return one row per shape and stored block, with ``mask`` and ``cells``.

        If given, ``attributes`` is joined on the shape keys. It has either one row per shape, or any number
        with a ``pack`` each. Pass the pack counts per shape as ``packs`` to avoid recounting them.
        Rows with the same ``group_keys`` are co-located in one partition, ready for grouping.
        """
        masks = self.masks
        if attributes is None or "pack" not in attributes.columns:
            packs = KeyCounts.at_most(1)
        if attributes is not None:
            attributes = (
                attributes
                if "pack" in attributes.columns
                else attributes.withColumn("pack", lit(0))
            )
            counts = self.per_shape, packs
            masks = replicate_per_pack(
                masks,
                attributes,
                self.keys,
                _MASKS_PER_UNIT,
                by=BLOCK_KEY,
                counts=counts,
            )
        salts = packs and self.per_block.salts(self.layer.spark, copies=packs.most)
        return self.layer.attach(
            masks, unit=group_keys, salts=salts, keep_summary=keep_summary
        )

    def pieces_for(
        self, queries: DataFrame, group_keys: list[str] | None = None
    ) -> DataFrame:
        """Return :meth:`pieces` with each shape's queries packed into ``members``. A shape may have any number of queries."""
        queries, counts = measured(queries, count_keys(queries, self.keys))
        pack_sizes = _MASKS_PER_UNIT, QUERIES_PER_PACK
        masks = join_packed_rows(
            self.masks,
            queries,
            self.keys,
            pack_sizes,
            by=BLOCK_KEY,
            counts=(self.per_shape, counts),
        )
        salts = self.per_block.salts(
            self.layer.spark, copies=counts.in_packs(QUERIES_PER_PACK).most
        )
        return self.layer.attach(masks, unit=group_keys, salts=salts)

    def cells(self, attributes: DataFrame | None = None) -> DataFrame:
        """Return one row per shape and valid cell inside it, with ``cell_col``, ``cell_row`` and ``elevation``."""
        return explode_masked_cells(self.pieces(attributes))

    def ground(
        self,
        collapse_condition: str,
        attributes: DataFrame | None = None,
        packs: KeyCounts | None = None,
    ) -> DataFrame:
        """Like :meth:`cells`, but collapse whole blocks matching ``collapse_condition`` to two rows; see :func:`explode_weighted_elevations`."""
        return explode_weighted_elevations(
            self.pieces(attributes, packs=packs, keep_summary=True), collapse_condition
        )

    def extremes(self) -> DataFrame:
        """Return ``min_elevation`` and ``max_elevation`` per shape with a valid cell. Only boundary blocks are scanned."""
        aggregates = F.min("elevation").alias("min_elevation"), F.max(
            "elevation"
        ).alias("max_elevation")
        return self.ground("true").groupBy(*self.keys).agg(*aggregates)

    def lowest_ground(self) -> DataFrame:
        """Return the minimum elevation of each shape that has a valid cell, as ``datum``."""
        return self.extremes().select(*self.keys, col("min_elevation").alias("datum"))

    def cells_with_datum(self) -> DataFrame:
        """Like :meth:`cells`, with the shape's minimum elevation as ``datum``."""
        return self.cells(self.lowest_ground())


def explode_member_cells(pieces: DataFrame) -> DataFrame:
    """Explode the output of :meth:`ShapeCoverage.pieces_for` to one row per query and valid cell of its shape."""
    return explode_masked_cells(
        pieces.selectExpr("* EXCEPT (members)", "inline(members)")
    )
