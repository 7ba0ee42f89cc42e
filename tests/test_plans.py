"""Tests for the physical plan properties that the library relies on at scale."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from spate import runtime
from spate.operators import tasks
from spate.operators.cover import ShapeCoverage
from spate.operators.pyramid import build_pyramid
from spate.operators.resample import WINDOW_SIDE
from spate.operators.sheets import split_sheets_into_windows
from spate.queries import (
    ingest,
    layers,
    maps,
    probes,
    scenarios,
    service,
    sheets,
    studies,
    terrain,
)
from spate.queries.inputs import Inputs
from spate.sources.catalog import Catalog
from tests.support.executed import count_jobs
from tests.support.frames import make_layer, make_rectangle, make_zones


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [scenarios.flood_fractions, probes.points_in_zones])
def test_spatial_joins_are_equi_joins_without_python_udfs(
    spark, awkward, plan_of, query
):
    plan = plan_of(query(spark, awkward.folder))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_zoom_filter_is_pushed_down_to_scan(spark, awkward, plan_of):
    assert "EqualTo(zoom,12)" in plan_of(layers.layer_scan(spark, awkward.folder))


@pytest.mark.parametrize("query", [layers.map_cells, layers.pyramid_up_mean])
def test_local_operations_do_not_shuffle(spark, awkward, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, awkward.folder))


def test_large_layer_is_pruned_to_shape_bounds(spark, settings, tmp_path, plan_of):
    catalog = Catalog(spark, str(tmp_path))
    catalog.write_layer("base", make_layer(spark, np.ones((256, 256))))
    settings("spark.sql.autoBroadcastJoinThreshold", "1kb")
    cells_df = ShapeCoverage.of_zones(
        make_zones(spark, [[[make_rectangle(70, 100, 100, 110)]]]),
        catalog.layer("base"),
    ).cells()
    plan = plan_of(cells_df)
    assert (
        "GreaterThanOrEqual(block_col,2)" in plan
        and "LessThanOrEqual(block_row,3)" in plan
    )
    assert "SortMergeJoin Inner" in plan and "BroadcastHashJoin LeftSemi" in plan
    assert cells_df.count() == 300


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_coverage_is_planned_in_same_pass_as_mask_write(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    zones_df = runtime.materialize(
        make_zones(spark, [[[make_rectangle(70, 100, 100, 110)]]])
    )
    layer = make_layer(spark, np.ones((256, 256))).measured()
    assert (
        count_jobs(
            spark, lambda: ShapeCoverage.of_zones(zones_df, layer).cells_with_datum()
        )
        == 2
    )


@pytest.mark.parametrize(
    ("query", "most_jobs"),
    [
        (studies.flood_study, 18),
        (service.elevation_range, 18),
        (service.flood_percentages, 26),
        (service.flood_tiles, 23),
        (scenarios.flood_fractions, 20),
        (probes.point_sample, 6),
        (ingest.ingest_zoomed, 36),
    ],
)
def test_main_queries_stay_within_job_count_limit(spark, awkward, query, most_jobs):
    assert (
        count_jobs(spark, lambda: query(spark, awkward.folder).collect()) <= most_jobs
    )


@pytest.fixture
def all_plans(spark, awkward, monkeypatch, plan_of):
    """Return a function that captures the plans of a query and its intermediate checkpoints and Parquet writes."""

    def capture_plans(query) -> str:
        plans = []
        df_cls = type(spark.range(0))
        writer_cls = type(spark.range(0).write)
        checkpoint = df_cls.checkpoint
        parquet = writer_cls.parquet
        monkeypatch.setattr(
            df_cls, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
        )
        monkeypatch.setattr(
            writer_cls,
            "parquet",
            lambda writer, path: plans.append(plan_of(writer._df))
            or parquet(writer, path),
        )
        return "\n".join([plan_of(query(spark, awkward.folder)), *plans])

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [scenarios.flood_fractions_auto, maps.blank_tiles, scenarios.resurvey_flood_change],
)
def test_block_range_filter_is_pushed_down_to_elevation_scans(all_plans, query):
    pushed_filters = re.findall(
        r"(.*)\nReadSchema: .*block_row:bigint,cells:", all_plans(query)
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(block_col" in scan_filters
        for scan_filters in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [sheets.mosaic, maps.stale_tiles, terrain.void_fill, terrain.survey_gaps]
)
def test_individual_cells_are_not_shuffled(all_plans, query):
    assert not re.search(r"partitioning\(.*cell_col", all_plans(query))


def test_ingest_shuffles_elevations_once(all_plans):
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:cells|samples)#",
                all_plans(ingest.ingest_base),
            )
        )
        == 1
    )


def test_stale_tiles_shuffles_samples_once_for_all_zooms(all_plans):
    assert (
        len(re.findall(r"\) Exchange\nInput .*\bsamples#", all_plans(maps.stale_tiles)))
        == 1
    )


@pytest.mark.parametrize(
    "query", [service.flood_tiles, scenarios.flood_fractions, probes.layer_agreement]
)
def test_results_do_not_depend_on_broadcasts_or_partitions(
    spark, settings, awkward, query
):
    expected = sorted(query(spark, awkward.folder).collect())
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "7")
    assert sorted(query(spark, awkward.folder).collect()) == expected


@pytest.mark.parametrize(
    "query", [ingest.ingest_base, scenarios.depth_geotiff_export, service.flood_tiles]
)
def test_tasks_that_fail_after_writing_files_can_be_retried(
    spark, monkeypatch, awkward, query
):
    expected = sorted(query(spark, awkward.folder).collect())
    original_to_arrow = tasks._to_arrow
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(results, schema):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        retries.add(1)
        return original_to_arrow(results, schema)

    monkeypatch.setattr(tasks, "_to_arrow", fail_first_attempt)
    assert (
        sorted(query(spark, awkward.folder).collect()) == expected and retries.value > 0
    )


def test_pyramid_sink_is_called_once_per_zoom_in_descending_order(spark):
    calls = []
    build_pyramid(
        make_layer(spark, np.ones((64, 64))).blocks,
        8,
        lambda blocks_df, zoom: calls.append((zoom, blocks_df.count())),
    )
    assert calls == [(8, 4), *[(zoom, 1) for zoom in range(7, 1, -1)], (1, 0), (0, 0)]


def test_large_sheets_are_split_into_bounded_resampling_windows(spark, awkward):
    sizes = (
        split_sheets_into_windows(Inputs(spark, awkward.folder).sheets)
        .selectExpr("width", "size(samples) DIV width")
        .collect()
    )
    assert max(map(max, sizes)) == WINDOW_SIDE + 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_concurrent_actions_inherit_job_group_and_finish_before_error_is_raised(spark):
    sc, counts = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "study")
    try:
        assert runtime.run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), int
        ) == ["study", 0]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
