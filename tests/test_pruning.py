"""Tests that queries scan and shuffle only the parts of a layer that they need."""

import random
from itertools import product

import duckdb
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from spate import layer as layers
from spate.functions.zorder import z_key, z_key_scalar
from spate.grid import BLOCK_KEY, Grid
from spate.layer import Layer
from spate.operators import bloom
from spate.operators.columns import create_local_df
from spate.operators.cover import ShapeCoverage
from spate.pruning import BlockBounds, group_by_z_order, build_scan_filter
from spate.sources import catalog as catalogs
from tests.support.executed import collect_with_plan_metrics, count_exchanged_blocks
from tests.support.frames import GRID, make_rectangle, make_zones

BLOCKS_PER_SIDE = 96
KEY_SCHEMA = "block_col bigint, block_row bigint"
CORNER_SHAPES = [
    [[make_rectangle(3, 3, 40, 40)]],
    [
        [
            make_rectangle(
                32 * BLOCKS_PER_SIDE - 40,
                32 * BLOCKS_PER_SIDE - 40,
                32 * BLOCKS_PER_SIDE - 3,
                32 * BLOCKS_PER_SIDE - 3,
            )
        ]
    ],
]


def make_numbered_blocks(spark, side: int, offset: int = 0, cells: int = 1024):
    return spark.range(side * side, numPartitions=2).selectExpr(
        f"id % {side} + {offset} AS block_col",
        f"id DIV {side} + {offset} AS block_row",
        f"array_repeat(float(id), {cells}) AS cells",
    )


@pytest.fixture(scope="module", params=["catalog", "plain table"])
def stored(request, spark, tmp_path_factory):
    """Return a layer of about 9,000 blocks in one region, stored with the minimum Parquet row group size."""
    folder = str(tmp_path_factory.mktemp("stored") / "layer")
    if request.param == "plain table":
        make_numbered_blocks(spark, BLOCKS_PER_SIDE).write.option(
            "parquet.block.size", 1
        ).parquet(folder)
        return Layer(GRID, spark.read.parquet(folder))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(catalogs, "_ROW_GROUP_BYTES", 1)
        catalogs.Catalog(spark, folder).write_layer(
            "base", Layer(GRID, make_numbered_blocks(spark, BLOCKS_PER_SIDE))
        )
    return catalogs.Catalog(spark, folder).layer("base")


def count_scanned_rows(plan_nodes) -> int:
    return sum(node.rows for node in plan_nodes if node.name.startswith("Scan parquet"))


def test_coarse_bounds_are_refined_to_skip_row_groups(spark, stored, monkeypatch):
    monkeypatch.setattr(layers, "_MOST_OBSERVED_SQUARES", 4)
    monkeypatch.setattr(layers, "ROW_GROUP_BLOCKS", 100)
    rows, plan_nodes = collect_with_plan_metrics(
        ShapeCoverage.of_zones(make_zones(spark, CORNER_SHAPES), stored).extremes()
    )
    assert len(rows) == 2 and count_scanned_rows(plan_nodes) < BLOCKS_PER_SIDE**2 / 4


@pytest.mark.parametrize("tile_size", [32, 96])
def test_tile_filter_handles_negative_and_positive_coordinates(
    spark, settings, tmp_path, tile_size
):
    catalog = catalogs.Catalog(spark, str(tmp_path))
    rng = random.Random(1)
    side = tile_size // 32
    catalog.write_layer(
        "base",
        Layer(
            Grid(4269, 0.0, 0.0, 1e-4, 1e-4, tile_size),
            make_numbered_blocks(spark, 70, -34, 1),
        ),
    )
    tile_keys = {
        (rng.randint(-40, 40) // side, rng.randint(-40, 40) // side) for _ in range(60)
    }
    settings("spark.sql.autoBroadcastJoinThreshold", "4kb")
    pruned_layer = catalog.layer("base").in_tiles(
        create_local_df(spark, list(tile_keys), "tile_col int, tile_row int")
    )
    expected = [
        (col, row)
        for col, row in product(range(-34, 36), repeat=2)
        if (col // side, row // side) in tile_keys
    ]
    assert sorted(pruned_layer.blocks.select(*BLOCK_KEY).collect()) == expected


def test_keys_outside_layer_bounds_are_not_broadcast(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "1kb")
    keys_df = spark.range(5000).selectExpr("id AS block_col", "id AS block_row")
    rows, plan_nodes = collect_with_plan_metrics(
        Layer(GRID, make_numbered_blocks(spark, 20, cells=1)).near(keys_df).blocks
    )
    assert len(rows) == 20 and [
        node.rows for node in plan_nodes if node.name == "BroadcastExchange"
    ] == [20]


def test_sparse_global_layer_reads_only_requested_regions(spark, tmp_path):
    catalog = catalogs.Catalog(spark, str(tmp_path))
    stride = 2**27
    blocks_df = make_numbered_blocks(spark, 3, cells=1).withColumns(
        {name: F.col(name) * stride for name in BLOCK_KEY}
    )
    catalog.write_layer("base", Layer(GRID, blocks_df))
    pruned_df = (
        catalog.layer("base")
        .near(create_local_df(spark, [(0, 0), (2 * stride, stride)], KEY_SCHEMA))
        .blocks
    )
    assert (
        sorted(row.cells for row in pruned_df.collect()) == [[0], [5]]
        and len(pruned_df.inputFiles()) == 2
    )


@hypothesis_settings(max_examples=30, deadline=None, database=None)
@given(
    st.sets(st.tuples(st.integers(-6, 5), st.integers(-6, 5)), min_size=1),
    st.sampled_from([1, 2, 3]),
)
def test_scan_filter_is_bounded_and_has_no_false_negatives(square_keys, side):
    layer_bounds = BlockBounds(0, 4000, -18, -18, 17, 17)
    squares = [layer_bounds.square(col, row, side) for col, row in square_keys]
    groups = group_by_z_order(squares, 4)
    assert len(groups) <= 4 and sorted(
        square for group in groups for square in group
    ) == sorted(squares)
    blocks = [
        block
        for block in product(range(-18, 18), repeat=2)
        if (block[0] // side, block[1] // side) in square_keys
    ]
    table = f"(VALUES {', '.join(str((*block, z_key_scalar(*block))) for block in blocks)}) t(block_col, block_row, z_key)"
    for columns in ([], ["z_key"]):
        assert duckdb.sql(
            f"SELECT bool_and({build_scan_filter(squares, [layer_bounds], columns)}) FROM {table}"
        ).fetchall()[0][0]


def test_scalar_z_key_matches_spark_expression(spark):
    keys = list(product([-(2**30), -5, -1, 0, 6, 2**30], repeat=2))
    z_keys_df = create_local_df(spark, keys, KEY_SCHEMA).select(z_key(*BLOCK_KEY))
    assert [row[0] for row in z_keys_df.collect()] == [
        z_key_scalar(*key) for key in keys
    ]


def test_fetch_without_broadcast_join_shuffles_few_extra_blocks(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    blocks_df = make_numbered_blocks(spark, 400, cells=1)
    keys_df = blocks_df.where("xxhash64(block_col, block_row) % 50 = 0").selectExpr(
        "int(block_col)", "block_row"
    )
    rows, plan_nodes = collect_with_plan_metrics(
        Layer(GRID, blocks_df).fetch(keys_df, "left")
    )
    assert len(rows) > 3000 and all(
        row.cells == [row.block_row * 400 + row.block_col] for row in rows
    )
    assert len(rows) <= count_exchanged_blocks(plan_nodes) < 1.15 * len(rows)


def test_bloom_filter_uses_coarser_keys_when_over_capacity(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.optimizer.runtime.bloomFilter.maxNumBits", "4096")
    blocks_df = make_numbered_blocks(spark, 400, cells=1)
    keys_df = blocks_df.where(
        "xxhash64(block_col DIV 8, block_row DIV 8) % 20 = 0"
    ).select(*BLOCK_KEY)
    rows, plan_nodes = collect_with_plan_metrics(Layer(GRID, blocks_df).fetch(keys_df))
    assert (
        5 * bloom.get_filter_capacity(spark)
        < keys_df.count()
        == len(rows)
        <= count_exchanged_blocks(plan_nodes)
        < 1.15 * len(rows)
    )
    assert (
        max(node.rows for node in plan_nodes if node.name == "BroadcastExchange")
        <= 4096 / 512
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    keys_df = spark.range(0, 30_000, 3)
    assert (
        bloom.apply_bloom_filter(spark.range(30_000), xxhash64("id"), keys_df, 1)
        .where("id % 3 = 0")
        .count()
        == 10_000
    )
