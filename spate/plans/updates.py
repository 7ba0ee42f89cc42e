"""Incrementally merge new surveys into stored layers, rewriting only the affected regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spate.grid import BLOCK_KEY
from spate.operators import pyramid
from spate.operators.mosaic import latest_first_order, stitch, unstitch
from spate.operators.sheets import resample_sheets, get_invalid_sheets, get_valid_sheets
from spate.runtime import materialize
from spate.sources.catalog import Catalog


def merge_patches(
    catalog: Catalog, name: str, patches: DataFrame, zoom: int = 0
) -> DataFrame:
    """Upsert patches from dated sources into a stored layer and return the keys of the affected blocks.

    The layer tracks the source of each cell, so a late-arriving source overwrites only cells from
    lower-priority sources, and the merge is idempotent.
    """
    patches = materialize(patches.select(*BLOCK_KEY, "source", "mask", "cells"))
    block_keys = patches.select(*BLOCK_KEY).distinct()
    existing_blocks = catalog.layer(name, zoom).fetch(block_keys)
    stitched = stitch(
        patches.unionByName(unstitch(existing_blocks)), latest_first_order()
    )
    merged = materialize(stitched.withColumn("zoom", lit(zoom)))
    catalog.merge(name, merged)
    return merged.select(*BLOCK_KEY)


def merge_sheets(
    catalog: Catalog, name: str, sheets: DataFrame, rejected_folder: str
) -> DataFrame:
    """Merge sheets into a base layer, taking each cell's elevation from the latest sheet with a value for it.

    Invalid sheets are written to ``rejected_folder``. Returns the keys of the affected blocks.
    """
    grid = catalog.level(name).grid
    get_invalid_sheets(sheets, grid).write.parquet(rejected_folder)
    return merge_patches(catalog, name, resample_sheets(get_valid_sheets(sheets), grid))


def refresh_pyramid(
    catalog: Catalog, name: str, sheets: DataFrame, rejected_folder: str, method: str
) -> DataFrame:
    """Overlay sheets on the finest zoom of a pyramid built with ``method`` and propagate the changes to zoom 0.

    The latest sheet in this batch takes precedence, even over data from an earlier refresh. Invalid
    sheets are written to ``rejected_folder``. Returns the changed blocks, as described in
    :func:`spate.operators.pyramid.refresh_pyramid`.
    """
    existing_pyramid = catalog.pyramid(name)
    finest_level = catalog.level(name, max(catalog.levels(name)))
    get_invalid_sheets(sheets, finest_level.grid).write.parquet(rejected_folder)
    patch = stitch(
        resample_sheets(get_valid_sheets(sheets), finest_level.grid),
        latest_first_order(),
    )
    changes = pyramid.refresh_pyramid(
        existing_pyramid, patch, finest_level.zoom, method
    )
    catalog.merge(name, changes.select("zoom", *BLOCK_KEY, "cells"))
    return changes
