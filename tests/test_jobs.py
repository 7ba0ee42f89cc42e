"""End-to-end tests for the batch jobs, run through the CLI on synthetic files and requests."""

import io
import json
import os
from pathlib import Path

import numpy as np
import pytest

from spate import cli
from spate.grid import Grid
from spate.operators.cells import valid_cells
from spate.operators.columns import create_local_df
from spate.plans import exports, ingest
from spate.plans.service import (
    Settings,
    process_new_requests,
    partition_requests_by_route,
)
from spate.queries.inputs import Inputs
from spate.sources import geotiff, schemas
from spate.sources.catalog import Catalog
from spate.sources.files import Folder, list_files
from spate.sources.replay import unpack_files
from tests.support import rules
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.formats import coloured_pixels, make_tiff
from tests.support.world import get_block_cell_coords


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def files(spark, awkward, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    unpack_files(Inputs(spark, awkward.folder).table("dem_files"), str(folder))
    return folder


def read_json_lines(folder: Path, pattern: str) -> list[dict]:
    return [
        json.loads(line)
        for file in folder.glob(pattern)
        for line in file.read_text().splitlines()
    ]


def read_stored_cells(catalog: Catalog, layer_name: str) -> list[dict]:
    return collect_rows(
        valid_cells(catalog.blocks(layer_name)).select(
            "zoom", "cell_col", "cell_row", "elevation"
        )
    )


def expected_pyramid_rows(cells: dict, max_zoom: int) -> list[tuple]:
    return [
        (zoom, *cell, z)
        for zoom, zoom_cells in rules.nearest_pyramid(cells, max_zoom).items()
        for cell, z in zoom_cells.items()
    ]


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_missing_arguments_print_usage(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-")])
    assert "usage: spate" in capsys.readouterr().err


def test_ingest_reports_rejected_files_and_is_idempotent(
    spark, command, files, tmp_path
):
    catalog = Catalog(spark, str(tmp_path))
    assert command("ingest-base", files / "native", tmp_path) == 0
    first_run_rows = read_stored_cells(catalog, "base")
    assert {
        row["file_path"]: row["problem"]
        for row in read_json_lines(tmp_path, "refused/base/*/part-*")
    } == {
        "empty.tif": "empty file",
        "a/0.tif.aux.xml": "not a classic TIFF file",
        "cut.tif": "file is cut short",
        "damaged.tif": "damaged Deflate data",
        "colour.tif": "more than one band",
        "nowhere.tif": "no georeference",
    }
    catalog.write_layer("other", catalog.layer("base"))
    other_level = catalog.level("other")
    assert command("ingest-base", files / "native", tmp_path) == 0
    assert_rows_equal(
        read_stored_cells(catalog, "base"),
        [tuple(row.values()) for row in first_run_rows],
        3,
    )
    assert catalog.level("other") == other_level
    assert command(
        "ingest-zoomed", files / "native", tmp_path
    ) == 1 and catalog.names() == ["base", "other"]


def run_interrupted_ingest(
    spark, source_dir: Path, catalog_dir: Path, num_zooms: int
) -> dict:
    """Interrupt a pyramid ingest after `num_zooms` zoom levels, or at publish, and return the recorded levels."""
    recorded_levels = {}

    class InterruptingCatalog(Catalog):
        def record(self, name, made_from, levels):
            if len(recorded_levels) == num_zooms:
                raise InterruptedError
            super().record(name, made_from, levels)
            recorded_levels.update(self.draft(name, made_from))

        def publish(self, name, levels, keep_others=True):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        ingest.ingest_pyramid(
            str(source_dir), InterruptingCatalog(spark, str(catalog_dir))
        )
    return recorded_levels


@pytest.mark.parametrize("finished", [2, 6, 99])
def test_interrupted_pyramid_ingest_resumes_from_recorded_levels(
    spark, command, awkward, files, tmp_path, finished
):
    catalog, (max_zoom, _, cells) = Catalog(spark, str(tmp_path)), awkward.ingested(
        "mercator"
    )
    recorded_levels = run_interrupted_ingest(
        spark, files / "mercator", tmp_path, finished
    )
    assert (
        sorted(recorded_levels) == list(range(max_zoom + 1))[-finished:]
        and catalog.levels("map") == {}
    )
    assert command("ingest-zoomed", files / "mercator", tmp_path, "--resume") == 0
    assert (
        sorted(catalog.levels("map")) == list(range(max_zoom + 1))
        and recorded_levels.items() <= catalog.levels("map").items()
    )
    assert_rows_equal(
        read_stored_cells(catalog, "map"),
        expected_pyramid_rows(cells, max_zoom),
        3,
        1e-12,
    )


@pytest.mark.parametrize("finished", [0, 2])
def test_readers_see_old_pyramid_and_resume_discards_stale_draft(
    spark, command, tmp_path, finished
):
    def write_source_file(elevation):
        cell_size = rules.map_grid(3).w
        content = make_tiff(
            np.full((16, 16), elevation, "f4"), 3857, (0.0, 0.0), (cell_size, cell_size)
        )
        (tmp_path / "files/ground.tif").write_bytes(content)

    def read_elevations():
        return {
            (row["zoom"], row["elevation"])
            for row in read_stored_cells(Catalog(spark, str(tmp_path / "out")), "map")
        }

    (tmp_path / "files").mkdir()
    write_source_file(128)
    command("ingest-zoomed", tmp_path / "files", tmp_path / "out")
    write_source_file(256)
    run_interrupted_ingest(spark, tmp_path / "files", tmp_path / "out", finished)
    assert read_elevations() == {(zoom, 128) for zoom in range(4)}
    write_source_file(512)
    command("ingest-zoomed", tmp_path / "files", tmp_path / "out", "--resume")
    assert read_elevations() == {(zoom, 512) for zoom in range(4)}


def test_out_of_bounds_sources_are_rejected_without_failing_job(
    spark, command, tmp_path
):
    (tmp_path / "files").mkdir()
    for name, west in (("near.tif", 0.0), ("far.tif", 3.4e38)):
        (tmp_path / "files" / name).write_bytes(
            make_tiff(np.ones((1, 2), "f4"), 4269, (west, 0.0), (0.5, 0.5))
        )
    assert command("ingest-base", tmp_path / "files", tmp_path / "out") == 0
    assert [
        row["problem"] for row in read_json_lines(tmp_path, "out/refused/base/*/part-*")
    ] == ["too far off the map"]

    georefs = [
        (4269, 0.0, 0.0, 0.5),
        (4269, 3.4e38, 0.0, 0.5),
        (3857, -1e300, 0.0, 0.5),
        (4269, 0.0, 0.0, 1e308),
    ]
    sheets = [
        (sheet_id, None, *georef, 0.5, 1, 1, None, None, [7.0])
        for sheet_id, georef in enumerate(georefs)
    ]
    create_local_df(spark, sheets, schemas.SHEETS).write.parquet(
        str(tmp_path / "sheets")
    )
    command("merge-sheets", tmp_path / "sheets", tmp_path / "out", tmp_path / "refused")
    assert sorted(
        row["elevation"]
        for row in read_stored_cells(Catalog(spark, str(tmp_path / "out")), "base")
    ) == [1, 7]
    rejected_df = spark.read.parquet(str(tmp_path / "refused")).select(
        "sheet_id", "problem"
    )
    assert sorted(rejected_df.collect()) == [
        (sheet_id, "too far off the map") for sheet_id in (1, 2, 3)
    ]


@pytest.mark.parametrize("compression", [1, 8])
def test_chunked_decoding_leaves_no_seams(
    spark, command, tmp_path, monkeypatch, compression
):
    monkeypatch.setattr(geotiff, "_PART_COLS", 256)
    monkeypatch.setattr(geotiff, "_BAND_ROWS", 256)
    (tmp_path / "files/deep/er").mkdir(parents=True)
    plane = np.add.outer(np.arange(300), 2 * np.arange(300)).astype("f4")
    (tmp_path / "files/deep/er/large.tif").write_bytes(
        make_tiff(
            plane,
            4269,
            (1 / 128, -1 / 128),
            (1 / 64, 1 / 64),
            compression=compression,
            strip=300,
        )
    )
    (tmp_path / "files/origin.tif").write_bytes(
        make_tiff(plane[:1, :1], 4269, (0.0, 0.0), (1 / 64, 1 / 64))
    )
    command("ingest-base", tmp_path / "files", tmp_path / "out")
    interior_cells = [
        row
        for row in read_stored_cells(Catalog(spark, str(tmp_path / "out")), "base")
        if row["cell_col"] * row["cell_row"]
    ]
    assert_rows_equal(
        interior_cells,
        [
            (0, col, row, 2 * col + row - 1.5)
            for col in range(1, 300)
            for row in range(1, 300)
        ],
        3,
    )


def test_tall_single_strip_is_read_once_each_for_validation_and_resampling(
    spark, tmp_path
):
    bytes_read = spark.sparkContext.accumulator(0)

    class ByteCountingFile(io.FileIO):
        def size(self):
            return os.path.getsize(self.name)

        def read(self, size):
            bytes_read.add(size)
            return io.FileIO.read(self, size)

    class ByteCountingFolder(Folder):
        def open(self, name):
            return ByteCountingFile(f"{self.root}/{name}")

    samples = np.random.default_rng(0).integers(0, 999, (40_000, 8)).astype("i2")
    content = make_tiff(
        samples, 4269, (0.0, 0.0), (2**-10, 2**-10), compression=8, strip=len(samples)
    )
    (tmp_path / "tall.tif").write_bytes(content)
    folder = ByteCountingFolder.at(spark, str(tmp_path))
    validated_files = geotiff.validate_files(list_files(spark, folder), folder, 4269)
    patches_df = validated_files.patches(Grid.floating(0.0, 0.0, 2**-10, 2**-10))
    actual = (
        valid_cells(patches_df)
        .selectExpr("count(*)", "sum(elevation * cell_row)")
        .first()
    )
    assert actual == (samples.size, (samples * np.arange(len(samples))[:, None]).sum())
    assert bytes_read.value < 2.1 * len(content)


def test_prepared_tiles_are_accepted_by_ingest(spark, command, awkward, tmp_path):
    table_paths = [
        f"{awkward.folder}/{name}.parquet" for name in ("survey_sheets", "zones")
    ]
    command("prepare-dem", *table_paths, awkward.folder, tmp_path / "dem")
    assert command("ingest-base", tmp_path / "dem/tiles", tmp_path / "catalog") == 0
    assert read_json_lines(tmp_path, "catalog/refused/*/*/part-*") == []
    assert spark.read.parquet(str(tmp_path / "dem/refused_zones")).count() == len(
        awkward.rows("zones")
    ) - len(awkward.zones)
    assert (
        spark.read.parquet(str(tmp_path / "dem/refused_sheets"))
        .where("problem IS NOT NULL")
        .count()
        == 10
    )


def test_merge_sheets_is_order_independent_and_idempotent(
    spark, command, awkward, tmp_path
):
    inputs = Inputs(spark, awkward.folder)
    catalog = inputs.new_catalog("base")
    for batch_id, predicate in enumerate(("sheet_id >= 9", "sheet_id < 12")):
        inputs.table("survey_sheets").where(predicate).write.parquet(
            str(tmp_path / f"sheets{batch_id}")
        )
        command(
            "merge-sheets",
            tmp_path / f"sheets{batch_id}",
            catalog.folder.uri,
            tmp_path / f"refused{batch_id}",
        )
    merged = awkward.base | {
        cell: z for cell, (z, _) in awkward.newest_heights(awkward.grid).items()
    }
    assert_rows_equal(
        read_stored_cells(catalog, "base"),
        [(0, *cell, z) for cell, z in merged.items()],
        3,
        1e-9,
    )
    assert catalog.attributes().first().valid_cells == len(merged)


def test_pyramid_refresh_matches_full_rebuild(spark, command, awkward, tmp_path):
    catalog = Inputs(spark, awkward.folder).new_catalog("base")
    command("warp", catalog.folder.uri, 13)
    command(
        "refresh-pyramid",
        f"{awkward.folder}/survey_sheets.parquet",
        catalog.folder.uri,
        tmp_path / "refused",
    )
    patched = awkward.warped | {
        cell: z for cell, (z, _) in awkward.newest_heights(rules.map_grid(13)).items()
    }
    assert_rows_equal(
        read_stored_cells(catalog, "map"), expected_pyramid_rows(patched, 13), 3, 1e-9
    )


def test_repair_fills_missing_block_and_preserves_valid_cells(spark, command, awkward):
    catalog = Inputs(spark, awkward.folder).new_catalog("base")
    command("repair", catalog.folder.uri, "whole", "--inpaint")
    repaired = {
        (row["cell_col"], row["cell_row"]): row["elevation"]
        for row in read_stored_cells(catalog, "whole")
    }
    assert awkward.base.items() < repaired.items()
    assert (
        set(get_block_cell_coords({"block_col": 15, "block_row": 16}))
        < repaired.keys() - awkward.base.keys()
    )


def test_service_uses_newly_ingested_layers_and_processes_each_request_once(
    spark, command, tmp_path, monkeypatch
):
    for name in ("files", "log"):
        (tmp_path / name).mkdir()
    slope = np.tile(np.arange(293, 303, dtype="f4"), (10, 1))
    (tmp_path / "files/slope.tif").write_bytes(
        make_tiff(slope, 4269, (-95.9375, 41.28125), (1 / 1024, 1 / 1024))
    )
    for name, value in {
        "CATALOG": tmp_path / "catalog",
        "BASE_LAYER": "ten-metres",
        "MAP_LAYER": "xyz",
    }.items():
        monkeypatch.setenv(f"SPATE_{name}", str(value))
    command("ingest-base", tmp_path / "files", tmp_path / "catalog")
    command("warp", tmp_path / "catalog", 12)

    polygon = {
        "type": "Polygon",
        "coordinates": [[[-96, 41], [-95, 41], [-95, 42], [-96, 42]]],
    }
    body = {
        "multiPolygon": polygon,
        "minElevation": 293,
        "maxElevation": 314,
        "floodLevel": 5,
        "floodLevels": [5, 1],
    }
    paths = [
        "/elevation",
        "/flood-percentages",
        "/flood-tiles/12/956/1531.png",
        "/flood-value/12/0/0",
        "/ping",
    ]
    lines = [
        json.dumps(
            {
                "request_id": request_id,
                "url_path": path,
                "body_json": json.dumps(body | {"lng": 0, "lat": 0}),
            }
        )
        for request_id, path in enumerate(paths)
    ]
    (tmp_path / "log/first.json").write_text("\n".join(lines[:2]))
    command("serve", tmp_path / "log", tmp_path / "out", "--routes", "elevation")
    (tmp_path / "log/second.json").write_text("\n".join(lines))
    processed_df = process_new_requests(
        spark, str(tmp_path / "log"), str(tmp_path / "out"), Settings.from_environment()
    )

    assert sorted(row.request_id for row in processed_df.collect()) == [0, 1, 2, 3, 4]
    responses = [
        tuple(line.values())
        for line in read_json_lines(tmp_path, "out/entries/*/responses/*/part-*")
    ]
    assert sorted(responses) == [
        (0, {"maxElevation": 302, "minElevation": 293}),
        (1, [0.5, 0.1]),
        (3, {"floodValue": None}),
    ]
    (tile_path,) = tmp_path.glob("out/entries/*/responses/tiles/*/2.png")
    assert set(coloured_pixels(tile_path.read_bytes()).values()) == set(
        rules.COLOURS[:2]
    )
    assert [
        line["status"]
        for line in read_json_lines(tmp_path, "out/entries/*/refused/part-*")
    ] == ["unknown_route"]


def test_malformed_log_lines_are_rejected_with_raw_text(spark, tmp_path):
    malformed_lines = [
        '{"request_id": 1, "url_path": "/elevation", "body_js',
        "not JSON",
    ]
    (tmp_path / "log.json").write_text(
        "\n".join(
            [*malformed_lines, '{"url_path": "/elevation", "body_json": "no id"}']
        )
    )
    partition_requests_by_route(
        spark, str(tmp_path / "log.json"), str(tmp_path / "out")
    )
    assert {
        line["body_json"] for line in read_json_lines(tmp_path, "out/refused/part-*")
    } == {*malformed_lines, "no id"}


def test_rerun_does_not_duplicate_rejected_lines(spark, awkward, tmp_path):
    (tmp_path / "log").mkdir()
    for name in ("first", "second"):
        (tmp_path / "log" / f"{name}.json").write_text(f"{name} line that is not JSON")
        processed_df = process_new_requests(
            spark,
            str(tmp_path / "log"),
            str(tmp_path / "out"),
            Settings(awkward.folder),
            ["other"],
        )
    assert (
        processed_df.count()
        == len(read_json_lines(tmp_path, "out/entries/*/refused/part-*"))
        == 2
    )


def test_study_does_not_overwrite_existing_output(spark, command, awkward, tmp_path):
    args = (
        "study",
        f"{awkward.folder}/zones.parquet",
        awkward.folder,
        tmp_path,
        "--levels",
        2.5,
    )
    command(*args)
    assert spark.read.parquet(str(tmp_path / "results")).where(
        "flood_level = 2.5"
    ).count() == len(awkward.zones)
    with pytest.raises(Exception, match="already exists"):
        command(*args)


def test_remaining_commands_run_on_published_catalog(
    spark, command, awkward, tmp_path, capsys
):
    catalog_dir = tmp_path / "published"
    empty_dir = tmp_path / "nothing"
    zones_path = f"{awkward.folder}/zones.parquet"
    empty_dir.mkdir()
    command(
        "publish",
        Inputs(spark, awkward.folder).new_catalog("base", "map").folder.uri,
        catalog_dir,
    )
    command("attributes", catalog_dir)
    assert capsys.readouterr().out.count(f"{catalog_dir}/layers/") == 5
    for job in ("files", "percentages", "values", "hours"):
        assert command(f"stream-{job}", empty_dir, catalog_dir, tmp_path / job) == 0
    for job in ("sheets", "tiles"):
        assert (
            command(f"stream-{job}", empty_dir, zones_path, catalog_dir, tmp_path / job)
            == 0
        )
    assert (
        command(
            "stream-requests",
            empty_dir,
            tmp_path / "requests",
            "--catalog",
            catalog_dir,
        )
        == 0
    )
    command("restore", catalog_dir, "base", 1)
    command("changes", catalog_dir, 1, tmp_path / "changes")
    command("review", empty_dir, tmp_path / "review")
    command("audit-pyramid", catalog_dir, tmp_path / "audit")
    reports = [
        spark.read.parquet(str(tmp_path / name))
        for name in ("changes", "review", "audit")
    ]
    assert [report.isEmpty() for report in reports] == [True, True, False]


def test_analyse_writes_query_result_to_parquet(spark, command, awkward, tmp_path):
    command("analyse", "layer_scan", awkward.folder, tmp_path / "cells")
    assert spark.read.parquet(str(tmp_path / "cells")).count() == len(awkward.map(12))


def test_rendered_tiles_can_be_read_by_key(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward.folder)
    output_dir = str(tmp_path / "maps")
    floods_df = inputs.top_floods.where("max_elevation < 400")
    *key, _, png = exports.render_maps(
        floods_df, inputs.zones, inputs.pyramid(), output_dir
    ).first()
    assert exports.read_flood_tile(spark, output_dir, *key) == png
    assert (
        coloured_pixels(exports.read_flood_tile(spark, output_dir, key[0], 3, 0, 0))
        == {}
    )
