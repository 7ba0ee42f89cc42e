"""Mosaic patches from overlapping sources. Values are never blended, and NoData never overwrites valid data."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lit,
)

from spate.functions import masks
from spate.functions.numeric import zero_if_below
from spate.grid import CELLS_PER_BLOCK, BLOCK_KEY, CELL_KEY
from spate.kernels.blocks import pack_mask, unpack_mask
from spate.operators.cells import explode_mask_positions, valid_cells
from spate.operators.columns import named_aggregates
from spate.operators.skew import join_many_to_many, spread
from spate.operators.tasks import map_partitions
from spate.runtime import materialize

_PATCHES_PER_PACK = 32
_MIN_ELEVATION_DIFF = 1e-6
_DATED_SOURCE_TYPE = "struct<micros: bigint, sheet_id: bigint, file_path: string>"


def dated_source(
    micros: str, sheet_id: str = "NULL", file_path: str = "NULL"
) -> Column:
    """Build the ``source`` struct of stored layers from SQL expressions: a timestamp and a sheet id or file path."""
    return expr(
        f"cast(struct({micros}, {sheet_id}, {file_path}) AS {_DATED_SOURCE_TYPE})"
    )


def latest_first_order() -> list[Column]:
    """Return the sort order for dated sources: latest first (nulls last), then sheet id descending, then path."""
    return [
        desc_nulls_last("source.micros"),
        desc("source.sheet_id"),
        asc("source.file_path"),
    ]


def stitch(
    patches: DataFrame, priority: list[Column], together: Column | None = None
) -> DataFrame:
    """Merge patches into one block per block key, taking each cell from the highest-priority patch with data.

    Patches have a ``source`` column of any type, and ``priority`` orders them by it; null sources
    sort last. Each block lists its ``sources`` with a mask of the cells they contributed, so it can
    be split by :func:`unstitch` and merged with later patches, in any order, with the same result.
    This also allows a map-side merge before the shuffle, after which a block has at most 1,024
    patches per task, regardless of how many sources overlap it.

    Blocks with the same value of ``together``, an expression over the block key, share a partition.
    """
    sources_type = _sources_type(patches.schema["source"].dataType.simpleString())
    schema = f"block_col bigint, block_row bigint, cells array<double>, sources {sources_type}"

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*BLOCK_KEY, isnull("source"), *priority)
        return map_partitions(
            sorted_df.select(*BLOCK_KEY, "source", "mask", "cells"),
            _merge_ranked_patches,
            schema,
        )

    return merge_within_partitions(
        spread(
            unstitch(merge_within_partitions(patches)),
            *(BLOCK_KEY if together is None else [together]),
        )
    )


def unstitch(blocks: DataFrame) -> DataFrame:
    """Split blocks into one patch per source, clipped to the block's ``mask`` if that column exists.

    A block that was never stitched yields a single patch with a null :func:`dated_source`.
    """
    if "sources" not in blocks.columns:
        blocks = blocks.withColumn(
            "sources", lit(None).cast(_sources_type(_DATED_SOURCE_TYPE))
        )
    patches = blocks.selectExpr(
        "* EXCEPT (sources)", "inline_outer(sources) AS (source, won)"
    )
    patches = patches.withColumn("won", coalesce("won", masks.full_mask()))
    mask = masks.intersection("won", "mask") if "mask" in blocks.columns else col("won")
    return patches.withColumn("mask", mask).drop("won")


def compute_cell_provenance(patches: DataFrame, source_column: str) -> DataFrame:
    """Return each cell's count of ``sources`` with data, its minimum source, and that source's ``elevation``.

    Patches are merged into blocks map-side and again after the shuffle, and only then exploded into cell rows.
    """
    schema = f"block_col bigint, block_row bigint, sources array<bigint>, {source_column} array<bigint>, elevation array<double>"

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        return map_partitions(
            df.sortWithinPartitions(*BLOCK_KEY), _merge_provenance, schema
        )

    blocks = merge_within_partitions(
        spread(
            merge_within_partitions(
                patches.select(*BLOCK_KEY, lit(1), source_column, "cells")
            ),
            *BLOCK_KEY,
        )
    )
    cells = valid_cells(blocks.withColumnRenamed("elevation", "cells"))
    return cells.selectExpr(
        *CELL_KEY,
        *[f"{band}[place] AS {band}" for band in ("sources", source_column)],
        "elevation",
    )


def resolve_mask_overlaps(
    masks_df: DataFrame, keys: list[str], priority: list[Column]
) -> DataFrame:
    """Remove from each row's ``mask`` the cells covered by higher-priority rows with the same ``keys``.

    Rows left with an empty mask are dropped. This runs map-side first, so heavily overlapped blocks stay cheap.
    """
    masks_df = masks_df.select(*keys, *masks_df.drop(*keys, "mask").columns, "mask")

    def subtract_covered_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, ranked_rows in groupby(rows, key=lambda row: row[: len(keys)]):
            covered_mask = 0
            for *row, mask in ranked_rows:
                if (remaining_mask := mask & ~covered_mask).any():
                    covered_mask = covered_mask | mask
                    yield *row, remaining_mask

    def resolve_within_partitions(df: DataFrame) -> DataFrame:
        return map_partitions(
            df.sortWithinPartitions(*keys, *priority),
            subtract_covered_cells,
            df.schema.toNullable(),
        )

    return resolve_within_partitions(spread(resolve_within_partitions(masks_df), *keys))


def count_source_contributions(patches: DataFrame, priority: list[Column]) -> DataFrame:
    """Count each source's valid cells (``offered_cells``) and those used in the mosaic (``used_cells``).

    Counts come from the bitmasks, which avoids exploding cells into rows.
    """
    patches = materialize(patches)
    offered_df = patches.selectExpr(
        "source", "explode(mask) AS bits", "false AS is_won"
    )
    used_df = unstitch(stitch(patches, priority)).selectExpr(
        "source", "explode(mask) AS bits", "true AS is_won"
    )
    count_sql = masks.bit_count_sql("bits")
    counts = named_aggregates(
        offered_cells=f"sum(if(is_won, 0, {count_sql}))",
        used_cells=f"sum(if(is_won, {count_sql}, 0))",
    )
    return offered_df.union(used_df).groupBy("source").agg(*counts)


def compare_overlapping_sources(patches: DataFrame, source_column: str) -> DataFrame:
    """Return each overlapping source pair's shared cell count, and its means and maximum difference over those cells.

    Patches are joined on the block key, so only sources that share a block are compared.
    """
    patches = materialize(patches)
    left, right = (
        patches.selectExpr(
            *BLOCK_KEY,
            f"{source_column} AS source_{side}",
            f"mask AS mask_{side}",
            f"cells AS cells_{side}",
        )
        for side in "ab"
    )
    pairs = join_many_to_many(
        left,
        right,
        BLOCK_KEY,
        _PATCHES_PER_PACK,
        left_by=["source_a"],
        right_by=["source_b"],
    )
    overlaps = pairs.where("source_a < source_b").withColumn(
        "mask", masks.intersection("mask_a", "mask_b")
    )
    return (
        explode_mask_positions(overlaps)
        .groupBy("source_a", "source_b")
        .agg(
            *named_aggregates(
                shared_cells="count(*)",
                mean_a="avg(cells_a[place])",
                mean_b="avg(cells_b[place])",
                max_gap="max(abs(cells_a[place] - cells_b[place]))",
            )
        )
        .withColumn("max_gap", zero_if_below("max_gap", _MIN_ELEVATION_DIFF))
    )


def _sources_type(source_type: str) -> str:
    return f"array<struct<source: {source_type}, mask: array<int>>>"


def _merge_ranked_patches(patches: Iterator[tuple]) -> Iterator[tuple]:
    for block_key, ranked_patches in groupby(patches, key=lambda patch: patch[:2]):
        merged = np.full(CELLS_PER_BLOCK, np.nan)
        sources = []
        for *_, source, mask, cells in ranked_patches:
            fill_mask = unpack_mask(mask) & np.isnan(merged) & np.isfinite(cells)
            if fill_mask.any():
                np.copyto(merged, cells, where=fill_mask)
                sources.append((source, pack_mask(fill_mask)))
        if sources:
            yield *block_key, merged, sources


def _merge_provenance(patches: Iterator[tuple]) -> Iterator[tuple]:
    """Merge (block key, count, source, elevations) rows by block; count and source may be scalars or per cell."""
    for block_key, block_patches in groupby(patches, key=lambda patch: patch[:2]):
        counts = np.zeros(CELLS_PER_BLOCK, np.int64)
        min_sources = np.zeros(CELLS_PER_BLOCK, np.int64)
        elevations = np.full(CELLS_PER_BLOCK, np.nan)
        for *_, count, source, cells in block_patches:
            has_elevation = ~np.isnan(cells)
            update_mask = has_elevation & ((counts == 0) | (source < min_sources))
            np.copyto(min_sources, source, where=update_mask)
            np.copyto(elevations, cells, where=update_mask)
            counts += has_elevation * count
        yield *block_key, counts, min_sources, elevations
