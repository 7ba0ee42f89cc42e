"""Catalog of named layers stored as Parquet, with JSON attributes describing how to read them.

::

    attributes/<layer>/<version>.json                  one line per zoom level
    drafts/<layer>/<number>-<input>.json               zoom levels completed by an in-progress ingest
    layers/<layer>/<write>/zoom=<z>/region=<r>/*.parquet

Each block is stored with its cells, its ``summary`` and its ``z_key``, which readers use to skip row groups.

Data is always written to a new folder and becomes visible only when a new version of the attributes
references it. Readers therefore never see partial writes, a failed job cannot corrupt a layer, and
nothing is deleted or overwritten. Paths in the attributes are relative, so a catalog can be moved or
copied. Earlier versions remain readable and can be compared or restored. Concurrent writes to the
same layer are not supported.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections.abc import Container, Iterable
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from spate.functions.summary import SUMMARY_FIELD_DDL, with_summary
from spate.functions.zorder import z_key_scalar
from spate.grid import BLOCK_KEY, REGION_BITS, Grid
from spate.layer import DERIVED_COLUMNS, Layer, can_broadcast_keys
from spate.pruning import BlockBounds
from spate.runtime import generate_unique_name
from spate.sources.attributes import (
    ZoomLevel,
    describe,
    read_attributes,
    square_z_key,
    write_attributes,
)
from spate.sources.dataset import Dataset
from spate.sources.files import Folder, copy_files, list_files

# Regions are written in partitions of 64 x 64 blocks, each a contiguous Z-order range. Row groups
# are kept small so that a spatially filtered read can skip most of a file.
_WRITE_PARTITION_BITS = 6
_ROW_GROUP_BYTES = 8 * 2**20

_LAYER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")


def write_partition_key() -> Column:
    """Return the key of a block's Z-order range. Each range is written by a single task."""
    return square_z_key(_WRITE_PARTITION_BITS)


class StoredLayer(Layer):
    """A layer backed by catalog zoom levels. Spatial queries list and read only the matching regions."""

    def __init__(self, catalog: Catalog, levels: list[ZoomLevel], as_pyramid: bool):
        self._catalog = catalog
        self._levels = levels
        self._as_pyramid = as_pyramid
        grid = Grid.map(F.col("zoom")) if as_pyramid else levels[0].grid
        empty_df = self._read(replace(level, regions=()) for level in levels)
        super().__init__(
            grid, empty_df, [box for level in levels for box in level.block_bounds]
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All blocks in their stored form."""
        return self._read(self._levels)

    def _rows_around(self, squares: list[BlockBounds]) -> DataFrame:
        def get_region_key(zoom: int, col: int, row: int) -> tuple[int, int]:
            return zoom, z_key_scalar(col >> REGION_BITS, row >> REGION_BITS)

        # In Z-order, all region keys of a square fall between those of its minimum and maximum corners.
        stored = sorted(
            (level.zoom, region.key)
            for level in self._levels
            for region in level.regions
        )
        key_ranges = {
            (get_region_key(box.zoom, *box[2:4]), get_region_key(box.zoom, *box[4:]))
            for box in squares
        }
        region_keys = {
            key
            for lo, hi in key_ranges
            for key in stored[bisect_left(stored, lo) : bisect(stored, hi)]
        }
        return self._read(
            _split_by_regions(level, region_keys)[0] for level in self._levels
        )

    def _read(self, levels: Iterable[ZoomLevel]) -> DataFrame:
        df = self._catalog.read(
            levels, with_index=all(level.is_indexed for level in self._levels)
        )
        extra_bands = set(df.columns) - {"zoom", *BLOCK_KEY, "cells", *DERIVED_COLUMNS}
        return df.drop(*extra_bands) if self._as_pyramid else df.drop("zoom")


class Catalog:
    """Reads and writes the catalog in a folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder.at(spark, folder)

    def names(self) -> list[str]:
        """Return the sorted names of the published layers."""
        layer_names = (
            entry.base_name for entry in (self.folder / "attributes").entries()
        )
        return sorted(name for name in layer_names if self.version(name))

    def version(self, name: str) -> int:
        """Return a layer's latest version number (1-based), or 0 if the layer does not exist."""
        entries = (self.folder / f"attributes/{_validate_layer_name(name)}").entries()
        return max(
            (
                int(entry.base_name[:-5])
                for entry in entries
                if entry.extension == "json"
            ),
            default=0,
        )

    def levels(self, name: str, version: int | None = None) -> dict[int, ZoomLevel]:
        """Return a layer's zoom levels at ``version`` (default: latest), or an empty dict if it does not exist."""
        latest_version = self.version(name)
        if version is None:
            version = latest_version
        elif not 1 <= version <= latest_version:
            raise LookupError(
                f"No version {version} of layer {name!r} in {self.folder.uri}."
            )
        return (
            self._read_levels(self._attributes_path(name, version)) if version else {}
        )

    def draft(self, name: str, input_id: str) -> dict[int, ZoomLevel]:
        """Return the zoom levels of the latest draft if it matches ``input_id`` and its data still exists."""
        latest = max(self._drafts(name), default="")
        levels = (
            self._read_levels(f"drafts/{name}/{latest}")
            if latest.endswith(f"-{input_id}.json")
            else {}
        )
        return (
            levels
            if _get_write_names(levels.values()) <= set(self._writes(name))
            else {}
        )

    def record(self, name: str, input_id: str, levels: Iterable[ZoomLevel]) -> None:
        """Checkpoint staged zoom levels in a new draft, hidden from readers, so a restarted job can resume."""
        write_attributes(
            levels,
            self.folder,
            f"drafts/{name}/{len(self._drafts(name)):08d}-{input_id}.json",
        )

    def attributes(self) -> DataFrame:
        """Return one row per published layer and zoom, with ``data_path`` resolved against the catalog folder."""
        paths = [
            (self.folder / self._attributes_path(name, self.version(name))).uri
            for name in self.names()
        ]
        location = self.folder.uri.removeprefix("file:")
        return read_attributes(self.spark, paths).withColumn(
            "data_path", concat(lit(f"{location}/"), "data_path")
        )

    def level(self, name: str, zoom: int = 0, version: int | None = None) -> ZoomLevel:
        """Return the attributes of one zoom level of a layer."""
        level = self.levels(name, version).get(zoom)
        if level is None:
            raise LookupError(f"No layer {name!r} at zoom {zoom} in {self.folder.uri}.")
        return level

    def layer(self, name: str, zoom: int = 0) -> Layer:
        """Load one zoom level of a layer."""
        return StoredLayer(self, [self.level(name, zoom)], as_pyramid=False)

    def pyramid(self, name: str) -> Layer:
        """Load all zoom levels of a layer on the map grid."""
        return StoredLayer(self, self._all_levels(name), as_pyramid=True)

    def blocks(self, name: str) -> DataFrame:
        """Read a layer's blocks across all zoom levels, with a ``zoom`` column."""
        return self.read(self._all_levels(name))

    def read(self, levels: Iterable[ZoomLevel], with_index: bool = False) -> DataFrame:
        """Read the blocks of ``levels``, with a ``zoom`` column, using one scan per distinct schema."""
        paths: dict[StructType, list[str]] = {}
        index_fields = (
            StructType.fromDDL(f"z_key bigint, {SUMMARY_FIELD_DDL}")
            if with_index
            else []
        )
        for level in levels:
            schema = StructType([*level.schema, *index_fields])
            paths.setdefault(schema, []).extend(
                (self.folder / region.path).uri for region in level.regions
            )
        # Regions from different writes share no base path, so Spark's partition discovery cannot be used.
        zoom_expr = "int(substring_index(substring_index(_metadata.file_path, '/zoom=', -1), '/', 1)) AS zoom"
        scans = [
            self.spark.read.schema(schema)
            .parquet(*paths[schema])
            .selectExpr(zoom_expr, "*")
            for schema in paths
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
        )

    def write(self, name: str, grids: dict[int, Grid], blocks: DataFrame) -> None:
        """Write and publish ``blocks`` as the zoom levels in ``grids``, leaving other levels unchanged."""
        self.publish(name, self.stage(name, grids, blocks))

    def write_layer(self, name: str, layer: Layer, zoom: int = 0) -> None:
        """Write and publish one zoom level of a layer."""
        self.write(name, {zoom: layer.grid}, layer.blocks.withColumn("zoom", lit(zoom)))

    def stage(
        self,
        name: str,
        grids: dict[int, Grid],
        blocks: DataFrame,
        in_runs: bool = False,
    ) -> list[ZoomLevel]:
        """Write blocks with a ``zoom`` column in Z-order, hidden from readers until :meth:`publish`.

        Tiles are aligned squares of blocks, so sorting the blocks also sorts the tiles.
        Hash partitioning by Z-order range avoids the sampling pass that range partitioning needs. Set
        ``in_runs`` to skip the shuffle if the blocks are already partitioned by :func:`write_partition_key`.
        """
        path = f"layers/{_validate_layer_name(name)}/{generate_unique_name()}"
        target_uri = (self.folder / path).uri
        partitioned_df = (
            blocks if in_runs else blocks.repartition("zoom", write_partition_key())
        )
        indexed_df = with_summary(partitioned_df.withColumn("z_key", square_z_key(0)))
        (
            indexed_df.withColumn("region", square_z_key())
            .sortWithinPartitions("zoom", "region", "z_key")
            .write.partitionBy("zoom", "region")
            .option("parquet.block.size", _ROW_GROUP_BYTES)
            .parquet(target_uri)
        )
        return describe(
            name,
            grids,
            self.spark.read.schema(indexed_df.schema).parquet(target_uri),
            path,
        )

    def publish(
        self, name: str, levels: Iterable[ZoomLevel], keep_others: bool = True
    ) -> None:
        """Atomically publish staged zoom levels, retaining the layer's other levels if ``keep_others`` is set."""
        levels_by_zoom = self.levels(name) if keep_others else {}
        levels_by_zoom |= {level.zoom: level for level in levels}
        next_version_path = self._attributes_path(name, self.version(name) + 1)
        write_attributes(
            (levels_by_zoom[zoom] for zoom in sorted(levels_by_zoom)),
            self.folder,
            next_version_path,
        )

    def merge(self, name: str, blocks: DataFrame) -> None:
        """Upsert ``blocks``, which must have a ``zoom`` column, rewriting only the affected regions.

        ``blocks`` is read more than once, so it should be materialized.
        """
        block_counts = _count_blocks_per_region(blocks)
        if not block_counts:
            return
        zooms = sorted({zoom for zoom, _ in block_counts})
        affected, unaffected = zip(
            *(_split_by_regions(self.level(name, zoom), block_counts) for zoom in zooms)
        )
        join_keys = ["zoom", *BLOCK_KEY]
        join_hint = (
            "broadcast"
            if can_broadcast_keys(self.spark, sum(block_counts.values()))
            else "merge"
        )
        unchanged_df = self.read(affected).join(
            blocks.select(*join_keys).hint(join_hint), join_keys, "left_anti"
        )
        grids = {level.zoom: level.grid for level in affected}
        staged_levels = self.stage(
            name, grids, blocks.unionByName(unchanged_df, allowMissingColumns=True)
        )
        merged_levels = [
            replace(
                new,
                data_path=f"layers/{name}",
                regions=new.regions + old.regions,
                is_indexed=old.is_indexed,
            )
            for new, old in zip(staged_levels, unaffected)
        ]
        self.publish(name, merged_levels)

    def rewritten_since(
        self, name: str, version: int, zoom: int = 0
    ) -> tuple[Layer, Layer]:
        """Return a layer at ``version`` and at its latest version, excluding the regions they share.

        Shared regions are identified from the attributes, so a diff reads only the rewritten regions.
        """
        old = self.level(name, zoom, version)
        new = self.level(name, zoom)
        if old.grid != new.grid:
            raise ValueError(
                f"Layer {name!r} has moved to another grid since version {version}."
            )
        common = {(zoom, region.key) for region in set(old.regions) & set(new.regions)}
        return tuple(
            StoredLayer(self, [_split_by_regions(level, common)[1]], as_pyramid=False)
            for level in (old, new)
        )

    def restore(self, name: str, version: int) -> None:
        """Roll back a bad load by republishing an earlier version as the latest. No data is copied."""
        levels = self.levels(name, version).values()
        if not _get_write_names(levels) <= set(self._writes(name)):
            raise FileNotFoundError(
                f"The data of version {version} of layer {name!r} has been cleared."
            )
        self.publish(name, levels, keep_others=False)

    def copy_to(self, folder: str) -> Catalog:
        """Copy and publish the latest version of every layer to an empty folder. Files are copied on executors."""
        target_catalog = Catalog(self.spark, folder)
        target_catalog.folder.require_empty()
        layers = {name: self.levels(name).values() for name in self.names()}
        region_paths = [
            region.path
            for levels in layers.values()
            for level in levels
            for region in level.regions
        ]
        if region_paths:
            copy_files(
                list_files(self.spark, self.folder, region_paths),
                self.folder,
                target_catalog.folder,
            )
        for name, levels in layers.items():
            target_catalog.publish(name, levels)
        return target_catalog

    def unused_folders(self, name: str) -> list[str]:
        """List write folders not referenced by the latest version. Delete them only while no job uses the layer."""
        active_writes = _get_write_names(self.levels(name).values())
        return sorted(
            folder.uri
            for write_name, folder in self._writes(name).items()
            if write_name not in active_writes
        )

    def _read_levels(self, path: str) -> dict[int, ZoomLevel]:
        return {
            level.zoom: level
            for level in map(
                ZoomLevel.from_json, self.folder.read(path).decode().splitlines()
            )
        }

    def _drafts(self, name: str) -> list[str]:
        entries = (self.folder / f"drafts/{_validate_layer_name(name)}").entries()
        return [entry.base_name for entry in entries if entry.extension == "json"]

    def _writes(self, name: str) -> dict[str, Folder]:
        layer_folder = self.folder / f"layers/{_validate_layer_name(name)}"
        return {
            entry.base_name: layer_folder / entry.base_name
            for entry in layer_folder.entries()
        }

    def _all_levels(self, name: str) -> list[ZoomLevel]:
        levels = list(self.levels(name).values())
        if not levels:
            raise LookupError(f"No layer {name!r} in {self.folder.uri}.")
        return levels

    @staticmethod
    def _attributes_path(name: str, version: int) -> str:
        return f"attributes/{name}/{version:08d}.json"


def open_layer_source(spark: SparkSession, folder: str) -> Catalog | Dataset:
    """Open ``folder`` as a dataset of plain tables if it contains ``layer_grids``, otherwise as a catalog."""
    dataset = Dataset(spark, folder)
    return (
        dataset
        if Folder.at(spark, dataset.path("layer_grids")).exists()
        else Catalog(spark, folder)
    )


def _count_blocks_per_region(keys: DataFrame) -> dict[tuple[int, int], int]:
    """Count block keys by zoom and region."""
    return {
        (zoom, region): count
        for zoom, region, count in keys.groupBy("zoom", square_z_key())
        .count()
        .collect()
    }


def _get_write_names(levels: Iterable[ZoomLevel]) -> set[str]:
    """Return the names of the write folders that contain the regions of ``levels``."""
    return {region.path.split("/")[2] for level in levels for region in level.regions}


def _split_by_regions(
    level: ZoomLevel, region_keys: Container[tuple[int, int]]
) -> tuple[ZoomLevel, ZoomLevel]:
    """Split a level into one with the regions in ``region_keys`` and one with the remaining regions."""
    matched = tuple(
        region for region in level.regions if (level.zoom, region.key) in region_keys
    )
    unmatched = tuple(
        region
        for region in level.regions
        if (level.zoom, region.key) not in region_keys
    )
    return replace(level, regions=matched), replace(level, regions=unmatched)


def _validate_layer_name(name: str) -> str:
    if not _LAYER_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a layer name: use letters, digits, '_', '-' and '.'."
        )
    return name
