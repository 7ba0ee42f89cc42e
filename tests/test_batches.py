"""Tests that Python worker memory stays bounded regardless of the number of rows in a task."""

import tracemalloc
import weakref

import numpy as np
import pytest
from pyspark.sql.functions import asc, expr, lit

from spate.functions import masks
from spate.kernels import tiff
from spate.layer import Layer
from spate.operators.cells import valid_cells
from spate.operators.columns import create_local_df
from spate.operators.differences import find_changed_tiles
from spate.operators.hollows import with_spill_surface
from spate.operators.mosaic import (
    compute_cell_provenance,
    dated_source,
    latest_first_order,
    stitch,
)
from spate.operators.sheets import resample_sheets
from spate.operators.tasks import map_partitions, map_rows
from spate.plans.updates import merge_patches, merge_sheets
from spate.sources import schemas
from spate.sources.catalog import Catalog
from spate.sources.files import Folder, list_files, write_files
from spate.sources.geotiff import decode_files, validate_files
from spate.sources.journal import Journal
from spate.sources.logs import Landing
from spate.sources.replay import unpack_files
from spate.streaming.runner import run_micro_batches
from tests.support.frames import GRID

BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 3 * 2**20


@pytest.fixture
def session(spark, monkeypatch):
    """Create a session with one shuffle partition, where mapInArrow fails on oversized input or output batches."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if len(batch) > 1 and batch[:-1].nbytes > MAX_BATCH_BYTES:
                raise ValueError(f"A batch has {batch.nbytes} bytes.")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", checked_map_in_arrow)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def make_flat_blocks(session, count: int, elevation: float):
    columns = (
        "id AS block_col",
        "0L AS block_row",
        f"array_repeat({elevation}D, 1024) AS cells",
    )
    return session.range(count, numPartitions=1).selectExpr(*columns)


def make_flat_sheets(session, count: int, elevation: float):
    """Create adjacent constant-elevation sheets that each cover one block."""
    return session.range(count, numPartitions=1).selectExpr(
        f"""inline(array(cast(struct(
            id, NULL, 4269, id / 2, 0, 1 / 16, 1 / 16, 8, 8, 'float32', NULL, array_repeat({elevation}, 64)
        ) AS struct<{schemas.SHEETS}>)))"""
    )


def test_stitches_patches_in_bounded_batches(session):
    patches = make_flat_blocks(session, 700, 2.0).union(
        make_flat_blocks(session, 700, 1.0)
    )
    patches = patches.withColumns(
        {"source": expr("cells[0]"), "mask": masks.full_mask()}
    )
    blocks = stitch(patches, [asc("source")]).selectExpr(
        "block_col", "array_distinct(cells)", "sources.source"
    )
    assert sorted(blocks.collect()) == [(col, [1.0], [1.0]) for col in range(700)]


def test_buffered_results_do_not_retain_source_rasters(session):
    def slice_rasters(_):
        raster_refs = []
        for elevation in range(50):
            raster = np.full((512, 512), float(elevation))
            raster_refs.append(weakref.ref(raster))
            yield raster[0, :2], sum(ref() is not None for ref in raster_refs)

    rows = map_rows(
        session.range(1, numPartitions=1),
        slice_rasters,
        ["id"],
        "cells array<double>, held int",
    ).collect()
    # The previous result is still referenced while the next one is computed.
    assert rows == [
        ([elevation, elevation], min(elevation + 1, 2)) for elevation in range(50)
    ]


def test_preserves_lower_batch_limit_and_passes_oversized_rows_intact(session):
    session.conf.set(BATCH_LIMIT_KEY, "1k")
    sizes = map_rows(
        make_flat_blocks(session, 3, 1.0),
        lambda cells: [(len(cells),)],
        ["cells"],
        "size int",
    )
    assert sizes.collect() == [(1024,)] * 3
    assert session.conf.get(BATCH_LIMIT_KEY) == "1k"


def test_stitches_streamed_sheets_in_bounded_batches(session, tmp_path):
    landing = Landing(str(tmp_path / "in"))
    stitched = []
    make_flat_sheets(session, 700, 5.0).write.parquet(landing.folder)

    def process_batch(sheets, entry, batch_id):
        blocks = stitch(resample_sheets(sheets, GRID), latest_first_order())
        stitched.extend(
            blocks.selectExpr("block_col", "array_distinct(cells)").collect()
        )

    run_micro_batches(
        landing.stream(session, schemas.SHEETS),
        Journal(session, str(tmp_path / "out")),
        process_batch,
        None,
    )
    assert sorted(stitched) == [(col, [5.0]) for col in range(700)]


def test_block_sources_count_towards_batch_size(session):
    patches = session.range(120 * 32, numPartitions=1).selectExpr(
        "id DIV 32 AS block_col",
        "0L AS block_row",
        "lpad(string(id), 1000, '0') AS file_path",
        "transform(sequence(0, 31), line -> if(line = id % 32, -1, 0)) AS mask",
        "array_repeat(1D, 1024) AS cells",
    )
    blocks = stitch(
        patches.withColumn("source", dated_source("0", file_path="file_path")),
        latest_first_order(),
    )
    assert blocks.selectExpr("size(sources)").collect() == [(32,)] * 120


def test_lists_large_folder_lazily(session, tmp_path, monkeypatch):
    def traced_map_rows(df, kernel, *args):
        def traced_kernel(path):
            tracemalloc.start()
            entries = iter(kernel(path))
            first = next(entries)
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            if peak_bytes > 50_000:
                raise ValueError(f"A listing holds {peak_bytes} bytes.")
            yield from (first, *entries)

        return map_rows(df, traced_kernel, *args)

    sizes = {f"{i}.tif": i % 3 for i in range(3000)} | {".hidden": 1, "_east/a.tif": 2}
    folder = Folder.at(session, str(tmp_path))
    for name, size in sizes.items():
        folder.write(name, bytes(size))
    (tmp_path / "link.tif").symlink_to("2.tif")
    (tmp_path / "dangling.tif").symlink_to("lost.tif")
    monkeypatch.setattr("spate.sources.files.map_rows", traced_map_rows)
    listed_files = list_files(session, folder).select("file_path", "size").collect()
    assert sorted(listed_files) == sorted([*sizes.items(), ("link.tif", 2)])


def test_resamples_large_file_in_bounded_batches(session, tmp_path):
    folder = Folder.at(session, str(tmp_path))
    folder.write(
        "plain.tif", tiff.encode(np.full((1024, 1024), 7, np.float32), GRID, 0, 0)
    )
    patches = validate_files(list_files(session, folder), folder, GRID.epsg).patches(
        GRID
    )
    assert valid_cells(patches).where("elevation = 7").count() == 1024 * 1024


def test_resamples_wide_file_without_copying_row_bands(session, tmp_path, monkeypatch):
    def traced_map_partitions(df, kernel, schema):
        def traced_kernel(work_units):
            tracemalloc.start()
            for patch in kernel(work_units):
                yield patch[0], int(np.count_nonzero(patch[-1] == 7))
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            yield "held", peak_bytes

        return map_partitions(df, traced_kernel, "name string, amount bigint")

    folder = Folder.at(session, str(tmp_path))
    samples = np.full((600, 16384), 7, np.float32)
    folder.write("wide.tif", tiff.encode(samples, GRID, -8192, 0))
    monkeypatch.setattr("spate.sources.geotiff.map_partitions", traced_map_partitions)
    metrics = validate_files(list_files(session, folder), folder, GRID.epsg).patches(
        GRID
    )
    totals = dict(metrics.groupBy("name").sum("amount").collect())
    assert totals["wide.tif"] == samples.size
    assert totals["held"] < 3 * samples[:257].nbytes


def test_unpacks_large_archived_file_in_chunks(session, tmp_path, monkeypatch):
    df_class, input_dfs = type(session.range(0)), []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: input_dfs.append(df) or map_in_arrow(df, *args),
    )
    sizes = 0, 1, 2**20 - 1, 2**20, 2**20 + 1, 9 * 2**20 + 5
    files = {
        f"deep/{size}.tif": np.random.default_rng(size).bytes(size) for size in sizes
    }
    archive = create_local_df(
        session, sorted([*files.items()] * 2), "file_path string, file_bytes binary"
    )
    assert unpack_files(archive, str(tmp_path)) == 2 * len(files)
    assert all(
        (tmp_path / path).read_bytes() == content for path, content in files.items()
    )
    assert (
        max(df.selectExpr("max(length(file_bytes))").first()[0] for df in input_dfs)
        <= MAX_BATCH_BYTES
    )


def test_merges_stored_blocks_in_bounded_batches(session, tmp_path):
    catalog = Catalog(session, str(tmp_path))
    catalog.write_layer("base", Layer(GRID, make_flat_blocks(session, 500, 1.0)))
    patches = make_flat_blocks(session, 400, 2.0).withColumns(
        {"source": dated_source("0", "1"), "mask": masks.full_mask()}
    )
    merge_patches(catalog, "base", patches)
    merged = catalog.layer("base").blocks.selectExpr(
        "block_col", "array_distinct(cells)"
    )
    assert sorted(merged.collect()) == [
        (col, [2.0 if col < 400 else 1.0]) for col in range(500)
    ]


def test_computes_large_survey_changes_in_bounded_batches(session, tmp_path):
    catalog = Catalog(session, str(tmp_path / "catalog"))
    catalog.write_layer("base", Layer(GRID, make_flat_blocks(session, 100, 1.0)))
    previous_version = catalog.version("base")
    merge_sheets(
        catalog, "base", make_flat_sheets(session, 500, 2.0), str(tmp_path / "refused")
    )
    changes = find_changed_tiles(*catalog.rewritten_since("base", previous_version))
    assert changes.selectExpr("sum(raised_cells)", "sum(added_cells)").first() == (
        100 * 1024,
        400 * 1024,
    )


def test_fills_depressions_in_bounded_batches(session):
    filled = with_spill_surface(make_flat_blocks(session, 300, 3.0), square_blocks=2)
    assert filled.selectExpr("array_distinct(surface)").collect() == [([3.0],)] * 300


def test_computes_provenance_in_bounded_batches(session):
    patches = make_flat_blocks(session, 300, 4.0).withColumn(
        "sheet_id", expr("explode(array(9L, 8L, 7L))")
    )
    cell_counts = (
        compute_cell_provenance(patches, "sheet_id")
        .groupBy("sources", "sheet_id", "elevation")
        .count()
    )
    assert cell_counts.collect() == [(3, 7, 4.0, 300 * 1024)]


def test_writes_and_decodes_files_in_bounded_batches(session, tmp_path):
    content = tiff.encode(
        np.random.default_rng(0).random((128, 128), np.float32), GRID, 0, 0
    )
    files = session.range(100, numPartitions=1).selectExpr(
        "concat(id, '.tif') AS file_path"
    )
    folder = Folder.at(session, str(tmp_path))
    decoded = decode_files(
        write_files(files.withColumn("file_bytes", lit(content)), folder),
        folder,
        with_bytes=True,
    )
    assert (
        decoded.select("valid_cells", "file_bytes").collect()
        == [(128 * 128, content)] * 100
    )
