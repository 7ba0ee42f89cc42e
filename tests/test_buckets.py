"""Tests that lookups against a bucketed layer do not shuffle its blocks."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from spate import cli
from spate.operators.cover import ShapeCoverage
from spate.queries import layers, probes
from spate.sources.buckets import (
    open_lookup_layer,
    open_bucketed_layer,
    write_bucketed_layer,
)
from spate.sources.dataset import Dataset
from spate.sources.files import Folder
from tests.support.executed import (
    collect_with_plan_metrics,
    count_jobs,
    count_exchanged_blocks,
)
from tests.support.frames import GRID, make_layer, make_rectangle, make_zones

ELEVATIONS = np.add.outer(1000 * (np.arange(320) // 32), np.arange(640) // 32)


@pytest.fixture
def no_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a layer with fewer buckets than the session has tasks, and copy it to a path no session has read."""
    root = tmp_path_factory.mktemp("buckets")
    write_bucketed_layer(
        make_layer(spark, ELEVATIONS, -10), str(root / "written"), buckets=3
    )
    return str(shutil.copytree(root / "written", root / "it's moved"))


@pytest.fixture
def tables(awkward, tmp_path):
    """Return the path to a copy of the dataset that the test can safely modify."""
    return shutil.copytree(awkward.folder, tmp_path / "tables")


def _lookup_base_rows(spark, dataset_path):
    return open_lookup_layer(Dataset(spark, str(dataset_path)), "base").rows


def _truncate_blocks_table(dataset_path, num_rows):
    pq.write_table(
        pq.read_table(dataset_path / "base_blocks.parquet")[:num_rows],
        dataset_path / "base_blocks.parquet",
    )


@pytest.mark.parametrize("query", [probes.point_sample, layers.tile_lookup])
def test_lookup_does_not_shuffle_blocks(spark, awkward, no_broadcasts, query):
    rows, plan_nodes = collect_with_plan_metrics(
        query(spark, awkward.folder).selectExpr("hash(*)")
    )
    assert (
        rows
        and "SortMergeJoin" in [node.name for node in plan_nodes]
        and count_exchanged_blocks(plan_nodes) == 0
    )


def test_bucketed_dataset_is_not_rebucketed(
    spark, awkward, no_broadcasts, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    dataset_path = str(shutil.copytree(awkward.folder, tmp_path / "dataset"))
    results = []
    jobs_before = count_jobs(
        spark,
        lambda: results.append(
            sorted(probes.point_sample(spark, dataset_path).collect())
        ),
    )
    cli.main(["bucket", dataset_path, dataset_path])
    jobs_after = count_jobs(
        spark,
        lambda: results.append(
            sorted(probes.point_sample(spark, dataset_path).collect())
        ),
    )
    assert results[0] == results[1] and jobs_after <= jobs_before - 4
    assert (
        open_bucketed_layer(spark, f"{dataset_path}/map_buckets").zooms
        == Dataset(spark, dataset_path).pyramid().zooms
    )
    with pytest.raises(FileExistsError):
        cli.main(["bucket", dataset_path, dataset_path])


def test_bucketed_copy_is_used_until_source_table_changes(
    spark, no_broadcasts, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    cli.main(["bucket", str(tables), str(tables)])
    moved_path = shutil.copytree(tables, tmp_path / "moved")
    buckets_only_path = shutil.copytree(
        tables / "base_buckets", tmp_path / "alone" / "base_buckets"
    ).parent
    for dataset_path in moved_path, buckets_only_path:
        assert (
            f"{dataset_path}/base_buckets/"
            in _lookup_base_rows(spark, dataset_path).inputFiles()[0]
        )
    _truncate_blocks_table(moved_path, 3)
    assert _lookup_base_rows(spark, moved_path).count() == 3


def test_unbucketed_table_is_rebucketed_only_when_its_files_change(
    spark, no_broadcasts, tables
):
    initial_files = sorted(_lookup_base_rows(spark, tables).inputFiles())
    assert (
        initial_files
        and sorted(_lookup_base_rows(spark, tables).inputFiles()) == initial_files
    )
    _truncate_blocks_table(tables, 3)
    assert _lookup_base_rows(spark, tables).count() == 3


def test_incomplete_bucketed_copy_is_ignored(spark, no_broadcasts, tables, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    _truncate_blocks_table(tables, 3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", raise_interrupted)
        _lookup_base_rows(spark, tables)
    assert _lookup_base_rows(spark, tables).count() == 3


def test_shape_join_does_not_shuffle_bucketed_layer(spark, no_broadcasts, folder):
    layer = open_bucketed_layer(spark, folder)
    rows, plan_nodes = collect_with_plan_metrics(
        ShapeCoverage.of_zones(
            make_zones(spark, [[[make_rectangle(-300, 40, 100, 290)]]]), layer
        ).extremes()
    )
    assert (
        layer.grid == GRID
        and rows == [(0, 1000, 9013)]
        and count_exchanged_blocks(plan_nodes) == 0
    )


def test_skewed_lookup_shuffles_only_hot_parcel_blocks(
    spark, settings, no_broadcasts, folder
):
    settings("spark.sql.shuffle.partitions", "16")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_keys_df = spark.range(30_000).selectExpr(
        "id",
        "if(id < 12000, -3, if(id < 24000, NULL, id % 23 - 10)) AS block_col",
        "if(id < 24000, 2, id % 10) AS block_row",
    )
    fetched_df = open_bucketed_layer(spark, folder).fetch(lookup_keys_df, "left")
    rows, plan_nodes = collect_with_plan_metrics(
        fetched_df.selectExpr(
            "id", "block_col", "block_row", "cells[0]", "spark_partition_id()"
        )
    )
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert all(
        z == (1000 * row + col + 10 if col in range(-10, 10) else None)
        for _, col, row, z, _ in rows
    )
    assert len({row[-1] for row in rows if row.id < 12_000}) > 3
    assert 0 < count_exchanged_blocks(plan_nodes) <= 64 + 16
