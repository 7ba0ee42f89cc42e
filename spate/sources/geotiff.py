"""Read folders of GeoTIFF files into DataFrames, and encode layers as GeoTIFF files.

A file that cannot be decoded produces a row with the error in ``problem`` and never fails the job.
Storage errors are not caught, so Spark retries the task.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from spate.grid import BLOCK_SIZE, BLOCK_KEY, TILE_KEY, Grid
from spate.kernels import tiff
from spate.kernels.blocks import Raster, assemble
from spate.layer import Layer
from spate.operators.resample import (
    HEADER_SCHEMA,
    PATCH_SCHEMA,
    TARGET_KEY,
    WINDOW_SIDE,
    resample_window,
    with_targets,
)
from spate.operators.skew import spread
from spate.operators.tasks import map_partitions, map_rows
from spate.runtime import Metric, broadcast_limit, measured, get_shuffle_partitions
from spate.sources.files import Folder

_FILE_KEY = ["file_path", "modified_micros"]
# Maximum columns and rows per decoder. The row limit applies only to files that allow seeking to any row.
_PART_COLS = 2**15
_BAND_ROWS = 2048
# When upsampling a much coarser file, add one decoder for every this many output cells per source sample.
_CELLS_PER_DECODED_SAMPLE = 16
# Upper bound on the magnitude of any coordinate on Earth, in degrees or in metres.
_MAX_ABS_COORDINATE = 1e9
# Per-row overhead of a broadcast row, excluding its string data.
_ROW_BYTES = 64


class ValidatedFiles(NamedTuple):
    """Validation result: ``bands`` has the valid files' headers and row ranges, ``refused`` the rejected files' errors."""

    folder: Folder
    bands: DataFrame
    refused: DataFrame

    def patches(self, grid: Grid) -> DataFrame:
        """Resample the valid files onto ``grid``. Each task decodes its own input, so no raster samples are shuffled.

        A decoder reads each band top to bottom and yields one row of windows at a time, so run time is
        linear in the band's height and memory use is independent of it.
        """
        folder = self.folder
        num_partitions = get_shuffle_partitions(self.bands.sparkSession)

        def resample_partition(work_items: Iterator[tuple]) -> Iterator[tuple]:
            for (path, top, stop, left, right), part_items in groupby(
                work_items, itemgetter(0)
            ):
                with folder.open(path) as stream:
                    reader = tiff.TiffReader(stream, stream.size())
                    decoded_rows = reader.bands(top, stop, WINDOW_SIDE, left, right)
                    for window_row, row_items in groupby(part_items, itemgetter(1)):
                        samples = next(
                            row_samples
                            for row, row_samples in decoded_rows
                            if row == window_row
                        )
                        for (
                            _,
                            _,
                            window_col,
                            header,
                            target,
                            modified_micros,
                        ) in row_items:
                            window = reader.heights(
                                samples[:, window_col - left :][:, : WINDOW_SIDE + 1]
                            )
                            for patch in resample_window(
                                grid,
                                header,
                                Raster(window_col, window_row, window),
                                target,
                            ):
                                yield path, modified_micros, *patch

        windows_df = (
            self.bands.selectExpr(
                "*", f"explode(sequence(top, stop - 1, {WINDOW_SIDE})) AS window_row"
            )
            .selectExpr(
                "*", f"explode(sequence(0, n_cols - 1, {WINDOW_SIDE})) AS window_col"
            )
            .selectExpr("*", f"window_col - window_col % {_PART_COLS} AS left")
            .selectExpr(
                "*",
                f"struct(file_path, top, stop, left, least(left + {_PART_COLS + 1}L, n_cols)) AS part",
            )
        )
        cells_per_sample = col("cell_w") / grid.cell_w * col("cell_h") / grid.cell_h
        num_decoders = (
            floor(
                least(
                    cells_per_sample / _CELLS_PER_DECODED_SAMPLE,
                    lit(num_partitions - 1),
                )
            )
            + 1
        )
        work_items_df = spread(
            with_targets(windows_df, grid),
            "part",
            pmod(xxhash64(*TARGET_KEY), num_decoders),
        )
        input_cols = [
            "part",
            "window_row",
            "window_col",
            "header",
            "target",
            "modified_micros",
        ]
        sorted_df = work_items_df.sortWithinPartitions("part", "window_row").select(
            *input_cols
        )
        return map_partitions(
            sorted_df,
            resample_partition,
            f"file_path string, modified_micros bigint, {PATCH_SCHEMA}",
        )


def decode_files(
    listing_df: DataFrame, folder: Folder, with_bytes: bool = False
) -> DataFrame:
    """Decode each listed file, adding its header, ``cell_type``, ``valid_cells`` and ``cells``, or a ``problem``.

    Each file is decoded fully in memory, which suits inspection. Ingestion uses :func:`validate_files`.
    """
    content_schema = f"{HEADER_SCHEMA}, cell_type string, valid_cells bigint, cells array<double>, file_bytes binary"

    def decode_file(path: str) -> Iterator[tuple]:
        data = folder.read(path)
        try:
            reader = tiff.TiffReader(io.BytesIO(data), len(data))
            cells = reader.rows(0, reader.n_rows).ravel()
        except tiff.TiffError as error:
            yield str(error), *[None for _ in content_schema.split(",")]
        else:
            valid_cells = int(np.count_nonzero(~np.isnan(cells)))
            yield None, *_get_header(reader), reader.dtype.name, valid_cells, cells, (
                data if with_bytes else None
            )

    return map_rows(
        listing_df,
        decode_file,
        ["file_path"],
        f"problem string, {content_schema}",
        listing_df.columns,
    )


def ingest_status(expected_epsg: Column) -> Column:
    """Classify a decoded file as ``accepted``, ``wrong_system`` (CRS mismatch) or ``unreadable``."""
    return (
        when(isnotnull("problem"), "unreadable")
        .when(col("epsg") == expected_epsg, "accepted")
        .otherwise("wrong_system")
    )


def validate_files(listing_df: DataFrame, folder: Folder, epsg: int) -> ValidatedFiles:
    """Validate the listed files, accepting those that are intact and in the CRS ``epsg``.

    Headers are read first, then each file is split into bands of rows that are verified in parallel.
    A band is at least as tall as a compressed strip, because a strip can only be read from its start.
    One corrupt band rejects the whole file. Only the headers are retained, not the raster data.
    """

    def plan_bands(path: str) -> Iterator[tuple]:
        try:
            with folder.open(path) as stream:
                reader = tiff.TiffReader(stream, stream.size())
            _validate_extent(reader, epsg)
        except tiff.TiffError as error:
            yield None, 0, 0, str(error)
        else:
            band_height = math.ceil(reader.segment_height / WINDOW_SIDE) * WINDOW_SIDE
            band_height = (
                band_height if reader.is_compressed else min(band_height, _BAND_ROWS)
            )
            for top in range(0, reader.n_rows, band_height):
                yield _get_header(reader), top, min(
                    top + band_height, reader.n_rows
                ), None

    def verify_band(
        path: str, top: int, stop: int, problem: str | None
    ) -> Iterator[tuple]:
        try:
            if problem is None:
                with folder.open(path) as stream:
                    tiff.TiffReader(stream, stream.size()).verify(top, stop)
        except tiff.TiffError as error:
            problem = str(error)
        yield (problem,)

    planned_df = map_rows(
        listing_df,
        plan_bands,
        ["file_path"],
        f"header struct<{HEADER_SCHEMA}>, top int, stop int, problem string",
        _FILE_KEY,
    )
    input_cols = ["file_path", "top", "stop", "problem"]
    band_cols = [*_FILE_KEY, "header", "top", "stop"]
    verified_df = map_rows(
        spread(planned_df, "file_path", "top"),
        verify_band,
        input_cols,
        "problem string",
        band_cols,
    )
    path_bytes = F.sum(
        when(isnotnull("problem"), octet_length("file_path") + _ROW_BYTES)
    )
    bands_df, rejected_bytes = measured(
        verified_df, Metric(coalesce(path_bytes, lit(0)), int)
    )
    invalid_df = bands_df.where("problem IS NOT NULL")
    valid_df = bands_df.where("problem IS NULL")
    if rejected_bytes:
        join_hint = (
            "broadcast"
            if rejected_bytes <= broadcast_limit(listing_df.sparkSession)
            else "merge"
        )
        valid_df = valid_df.join(
            invalid_df.select("file_path").hint(join_hint), "file_path", "left_anti"
        )
    rejected_df = invalid_df.groupBy("file_path").agg(F.min("problem").alias("problem"))
    return ValidatedFiles(
        folder, valid_df.select(*_FILE_KEY, "header.*", "top", "stop"), rejected_df
    )


def encode_tile_files(layer: Layer) -> DataFrame:
    """Encode each tile with at least one block as a full-tile GeoTIFF, returning ``file_path`` and ``file_bytes``."""
    grid = layer.grid
    blocks_per_side = grid.tile_size // BLOCK_SIZE

    def encode_tile(
        tile_col: int, tile_row: int, blocks: list[tuple]
    ) -> Iterator[tuple]:
        tile = assemble(
            blocks,
            tile_col * blocks_per_side,
            tile_row * blocks_per_side,
            blocks_per_side,
            blocks_per_side,
        )
        yield f"{tile_row}/{tile_col}.tif", tiff.encode(
            tile.values, grid, tile.col, tile.row
        )

    tiles_df = (
        spread(layer.blocks.withColumns(grid.block_tiles()), *TILE_KEY)
        .groupBy(*TILE_KEY)
        .agg(collect_list(struct(*BLOCK_KEY, "cells")).alias("blocks"))
    )
    return map_rows(
        tiles_df, encode_tile, tiles_df.columns, "file_path string, file_bytes binary"
    )


def _validate_extent(reader: tiff.TiffReader, epsg: int) -> None:
    grid = reader.grid
    if grid.epsg != epsg:
        raise tiff.TiffError(f"in EPSG:{grid.epsg}, not EPSG:{epsg}")
    if (
        max(
            map(
                abs,
                (
                    grid.origin_x,
                    grid.origin_y,
                    grid.edge_x(reader.n_cols),
                    grid.edge_y(reader.n_rows),
                ),
            )
        )
        > _MAX_ABS_COORDINATE
    ):
        raise tiff.TiffError("too far off the map")


def _get_header(reader: tiff.TiffReader) -> tuple:
    grid = reader.grid
    return (
        grid.epsg,
        grid.origin_x,
        grid.origin_y,
        grid.cell_w,
        grid.cell_h,
        reader.n_cols,
        reader.n_rows,
    )
