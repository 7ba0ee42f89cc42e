"""Tests for writing, reading, merging and copying catalogs."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from spate.grid import BLOCK_KEY, REGION_BITS
from spate.layer import Layer
from spate.operators.columns import create_local_df
from spate.operators.differences import find_changed_tiles
from spate.sources import schemas
from spate.sources.catalog import Catalog
from tests.support.frames import GRID, make_layer

REGION_SIZE = 2**REGION_BITS


def make_flat_blocks(spark, heights: dict, zoom: int = 0):
    rows = [(zoom, *block_key, [float(z)] * 1024) for block_key, z in heights.items()]
    return create_local_df(spark, rows, schemas.ZOOMED_BLOCKS)


def collect_block_heights(layer: Layer) -> dict:
    return {
        (row.block_col, row.block_row): row.cells[0] for row in layer.blocks.collect()
    }


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "a catalog"))


def test_overwriting_one_zoom_preserves_other_levels(spark, catalog):
    catalog.write(
        "map",
        {1: GRID, 2: GRID},
        make_flat_blocks(spark, {(0, 0): 1}, 1).union(
            make_flat_blocks(spark, {(0, 0): 2}, 2)
        ),
    )
    catalog.write("base", {0: GRID}, make_flat_blocks(spark, {(-3, 4): 3}))
    other_levels = catalog.level("map", 1), catalog.level("base")
    catalog.write("map", {2: GRID}, make_flat_blocks(spark, {(5, 5): 9}, 2))
    assert (catalog.level("map", 1), catalog.level("base")) == other_levels
    assert collect_block_heights(catalog.layer("map", 2)) == {(5, 5): 9}
    assert (
        collect_block_heights(catalog.layer("base")) == {(-3, 4): 3}
        and catalog.layer("base").grid == GRID
    )


def test_blocks_are_stored_in_z_order(spark, catalog):
    catalog.write_layer("base", make_layer(spark, np.ones((128, 128))))
    (file,) = Path(catalog.folder.root).rglob("*.parquet")
    stored_keys = [
        tuple(row.values()) for row in pq.ParquetFile(file).read(BLOCK_KEY).to_pylist()
    ]
    assert stored_keys == [
        (n & 1 | n >> 1 & 2, n >> 1 & 1 | n >> 2 & 2) for n in range(16)
    ]


def test_staged_data_is_invisible_until_published(spark, catalog):
    staged_levels = catalog.stage(
        "base", {0: GRID}, make_flat_blocks(spark, {(0, 0): 1})
    )
    assert (
        catalog.names() == []
        and catalog.attributes().count() == 0
        and len(catalog.unused_folders("base")) == 1
    )
    with pytest.raises(LookupError):
        catalog.layer("base")
    catalog.publish("base", staged_levels)
    assert (
        collect_block_heights(catalog.layer("base")) == {(0, 0): 1}
        and catalog.unused_folders("base") == []
    )


def test_merge_rewrites_only_affected_regions(spark, catalog):
    catalog.write(
        "base",
        {0: GRID},
        make_flat_blocks(spark, {(0, 0): 1, (1, 0): 2, (REGION_SIZE, 0): 3}),
    )
    old_regions = catalog.level("base").regions
    old_snapshot = catalog.layer("base")
    updates_df = make_flat_blocks(spark, {(0, 0): 7, (0, REGION_SIZE): 8}).withColumn(
        "cells", col("cells").cast("array<double>")
    )
    catalog.merge("base", updates_df)
    assert collect_block_heights(catalog.layer("base")) == {
        (0, 0): 7,
        (1, 0): 2,
        (REGION_SIZE, 0): 3,
        (0, REGION_SIZE): 8,
    }
    assert set(old_regions) & set(catalog.level("base").regions) == {old_regions[1]}
    assert collect_block_heights(old_snapshot) == {
        (0, 0): 1,
        (1, 0): 2,
        (REGION_SIZE, 0): 3,
    }
    summary = catalog.attributes().first()
    assert (summary.valid_cells, summary.min_elevation, summary.max_elevation) == (
        4096,
        2,
        8,
    )


def test_version_diff_skips_unchanged_regions(spark, catalog):
    catalog.write(
        "base",
        {0: GRID},
        make_flat_blocks(spark, {(0, 0): 1, (2, 0): 2, (REGION_SIZE, 0): 3}),
    )
    catalog.merge("base", make_flat_blocks(spark, {(0, 0): 0.5, (0, REGION_SIZE): 8}))
    old_layer, new_layer = catalog.rewritten_since("base", 1)
    assert (REGION_SIZE, 0) not in collect_block_heights(
        old_layer
    ) | collect_block_heights(new_layer)
    assert sorted(find_changed_tiles(old_layer, new_layer).collect()) == [
        (0, 0, 1024, 0, 0, 0, 1024, -0.5, 0.5),
        (0, REGION_SIZE // 2, 0, 1024, 0, 0, 0, None, None),
    ]
    assert find_changed_tiles(*catalog.rewritten_since("base", 2)).isEmpty()


def test_restore_rolls_back_merge(spark, catalog):
    catalog.write("base", {0: GRID}, make_flat_blocks(spark, {(0, 0): 1}))
    catalog.merge("base", make_flat_blocks(spark, {(0, 0): 7, (1, 0): 8}))
    catalog.restore("base", 1)
    assert (
        collect_block_heights(catalog.layer("base")) == {(0, 0): 1}
        and catalog.version("base") == 3
    )
    with pytest.raises(LookupError, match="No version 9"):
        catalog.restore("base", 9)


def test_restore_fails_when_data_files_are_missing(spark, catalog, tmp_path):
    catalog.write("base", {0: GRID}, make_flat_blocks(spark, {(0, 0): 1}))
    metadata_only_catalog = Catalog(spark, str(tmp_path / "attributes only"))
    metadata_only_catalog.publish("base", catalog.levels("base").values())
    with pytest.raises(FileNotFoundError, match="cleared"):
        metadata_only_catalog.restore("base", 1)


def test_sparse_lookups_prune_unmatched_regions(spark, settings, catalog):
    catalog.write(
        "base",
        {0: GRID},
        make_flat_blocks(spark, {(n * REGION_SIZE, 0): n for n in range(5)}),
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "1kb")
    pruned_layer = catalog.layer("base").near(
        make_flat_blocks(spark, {(0, 0): 0, (4 * REGION_SIZE, 0): 0})
    )
    assert (
        collect_block_heights(pruned_layer) == {(0, 0): 0, (4 * REGION_SIZE, 0): 4}
        and len(pruned_layer.blocks.inputFiles()) == 2
    )


def test_copied_catalog_does_not_read_source_files(spark, catalog, tmp_path):
    for height in (1, 2):
        catalog.write(
            "base",
            {0: GRID, 1: GRID},
            make_flat_blocks(spark, {(0, 0): height, (REGION_SIZE, 0): 5}),
        )
    copy = catalog.copy_to(str(tmp_path / "copy"))
    assert (
        collect_block_heights(copy.layer("base")) == {(0, 0): 2, (REGION_SIZE, 0): 5}
        and collect_block_heights(copy.layer("base", 1)) == {}
    )
    assert all("/copy/" in file for file in copy.layer("base").blocks.inputFiles())
    assert copy.unused_folders("base") == []
    with pytest.raises(FileExistsError):
        catalog.copy_to(str(tmp_path / "copy"))


def test_rejects_path_traversal_in_layer_name(spark, catalog):
    with pytest.raises(ValueError, match="not a layer name"):
        catalog.write("../elsewhere", {0: GRID}, make_flat_blocks(spark, {}))
