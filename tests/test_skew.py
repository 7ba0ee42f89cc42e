"""Tests that skew handling splits hot keys without changing results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, size, spark_partition_id

from spate.operators import depths, inundation, overlap, skew
from spate.operators.cells import valid_cells
from spate.operators.columns import create_local_df
from spate.operators.cover import ShapeCoverage
from spate.operators.cuts import THRESHOLDS_PER_LIST, ThresholdQueries
from spate.operators.mosaic import stitch
from spate.operators.resample import PATCH_SCHEMA
from spate.runtime import measured
from tests.support import rules
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.executed import count_jobs
from tests.support.frames import (
    FLOODS_SCHEMA,
    array_to_cells,
    make_layer,
    make_rectangle,
    make_zones,
)

ELEVATIONS = np.random.default_rng(0).integers(0, 200, (40, 40)) / 10


@pytest.fixture
def many_tasks(settings):
    """Configure the session to mimic a cluster: many shuffle partitions and no automatic broadcast joins."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "64")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def hot_zone(spark):
    """Build many floods on one small zone, with equal, nearly equal and distinct water surface elevations."""
    rng = random.Random(1)
    floods = [
        (n, 0, rng.randrange(60) / 10, rng.randrange(60) / 10)
        for n in range(3 * THRESHOLDS_PER_LIST)
    ]
    coverage = ShapeCoverage.of_zones(
        make_zones(spark, [[[make_rectangle(26, 26, 38, 38)]]]),
        make_layer(spark, ELEVATIONS),
    )
    cells = {
        cell: z
        for cell, z in array_to_cells(ELEVATIONS).items()
        if 26 <= min(cell) and max(cell) < 38
    }
    return floods, coverage, cells


def test_pack_size_is_bounded_and_small_keys_are_not_split(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key", "id")
    pack_sizes = (
        skew.collect_packs(df, ["key"], 100)
        .select("key", size("members").alias("size"))
        .collect()
    )
    assert (
        sum(row.size for row in pack_sizes) == 30_000
        and max(row.size for row in pack_sizes) < 150
    )
    assert len([row for row in pack_sizes if row.key >= 0]) == 1000


def test_pack_assignment_is_unchanged_when_hot_keys_exceed_inline_limit(
    spark, monkeypatch
):
    df = spark.range(3000).selectExpr("id % 7 AS key", "id")
    expected = sorted(skew.assign_packs(df, ["key"], 100, by=["id"]).collect())
    monkeypatch.setattr(skew, "_LISTED_KEYS", 3)
    assert sorted(skew.assign_packs(df, ["key"], 100, by=["id"]).collect()) == expected


@pytest.mark.parametrize("distinct", [50, 40_000])
def test_key_counts_observed_on_write_are_upper_bounds(spark, distinct):
    df = spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, -1, if(id % 20 = 1, NULL, id % {distinct})) AS key", "id"
    )
    materialized_df, counts = measured(df, skew.count_keys(df, ["key"]))
    exact_counts = Counter(
        row.key_hash for row in materialized_df.select(counts.key_hash).collect()
    )
    assert (
        counts.total == 90_000 and 30_000 <= counts.most < 30_200 and counts.rest < 200
    )
    assert all(
        count <= counts.frequent.get(key, counts.rest)
        for key, count in exact_counts.items()
    )


def test_sketch_avoids_count_job_unless_too_coarse(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key", "id")
    materialized_df, counts = measured(df, skew.count_keys(df, ["key"]))
    for pack_size, needs_count in ((100, False), (5, True)):
        packed_dfs = []
        num_jobs = count_jobs(
            spark,
            lambda: packed_dfs.append(
                skew.assign_packs(
                    materialized_df, ["key"], pack_size, by=["id"], counts=counts
                )
            ),
        )
        assert (num_jobs > 0) == needs_count
        assert sorted(packed_dfs[0].collect()) == sorted(
            skew.assign_packs(materialized_df, ["key"], pack_size, by=["id"]).collect()
        )


def test_task_retries_do_not_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = spark.range(1000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    assert measured(df, skew.count_keys(df, ["id"]))[1].total == 1000


def test_salted_join_splits_only_hot_keys_in_proportion_to_count(spark, many_tasks):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, if(id % 20 = 1, NULL, id % 1000 + 1)) AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "id AS value")
    actual = (
        skew.salted_join(df, lookup_df, ["key"], "left", by=["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in actual) == list(range(60_000))
    assert all(
        row.value == (row.key if row.key in range(500) else None) for row in actual
    )
    tasks_per_key = {
        key: len(set(task_ids))
        for key, task_ids in rules.group_by_key(
            (row.key, row.task) for row in actual
        ).items()
    }
    assert (
        tasks_per_key.pop(0) > 12
        and 1 < tasks_per_key.pop(None) <= 3
        and set(tasks_per_key.values()) == {1}
    )


def test_fetch_scans_input_twice_and_splits_hot_block(spark, many_tasks):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "if(id < 2000, 0, id) AS block_col", "0L AS block_row"
    )
    fetched_df = make_layer(spark, ELEVATIONS).fetch(
        df.mapInArrow(count_rows_read, df.schema), "left"
    )
    actual = fetched_df.selectExpr(
        "id", "cells IS NOT NULL AS is_stored", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (row_id, row_id < 2000) for row_id in range(3000)
    ]
    assert rows_read.value == 2 * 3000
    assert len({row.task for row in actual if row.is_stored}) > 16


def test_floods_of_one_small_zone_are_spread_across_partitions(spark, many_tasks):
    coverage = ShapeCoverage.of_zones(
        make_zones(spark, [[[make_rectangle(2, 2, 9, 9)]]]),
        make_layer(spark, ELEVATIONS),
    )
    queries = ThresholdQueries(
        spark.range(40 * THRESHOLDS_PER_LIST).selectExpr(
            "0L AS zone_id", "id", "id / 7 AS cut"
        ),
        ["zone_id"],
        by=["id"],
    )
    assert (
        coverage.cells(queries.lists).select(spark_partition_id()).distinct().count()
        > 16
    )


def test_many_to_many_join_returns_each_match_once_and_splits_hot_key(spark):
    left_df = spark.range(600).selectExpr("if(id < 300, 0, id % 50) AS key", "id AS a")
    right_df = spark.range(500).selectExpr("if(id < 200, 0, id % 70) AS key", "id AS b")
    joined_df = skew.join_many_to_many(
        left_df, right_df, ["key"], 20, left_by=["a"], right_by=["b"]
    )
    assert sorted(joined_df.select("a", "b").collect()) == sorted(
        left_df.join(right_df, "key").select("a", "b").collect()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_packed_join_returns_each_match_once_in_bounded_packs(spark, capsys):
    left_df = spark.range(300).selectExpr("if(id < 100, 0, id % 50) AS key", "id AS a")
    right_df = spark.range(900).selectExpr("if(id < 600, 0, id % 70) AS key", "id AS b")
    packed_df = skew.join_packed_rows(left_df, right_df, ["key"], (10, 30), by=["a"])
    packed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    actual = packed_df.collect()
    expected = sorted(
        map(tuple, left_df.join(right_df, "key").select("a", "b").collect())
    )
    assert (
        sorted((row.a, member.b) for row in actual for member in row.members)
        == expected
    )
    assert max(len(row.members) for row in actual) < 60
    packs = {(row.key, row.pack, frozenset(row.members)) for row in actual}
    assert len(packs) == len({pack[:2] for pack in packs})


def test_threshold_queries_raise_when_by_columns_are_not_unique(spark):
    queries_df = spark.range(3 * THRESHOLDS_PER_LIST).selectExpr(
        "0 AS key", "id AS cut"
    )
    with pytest.raises(Exception, match="not told apart"):
        ThresholdQueries(queries_df, ["key"], by=["key"]).lists.collect()


def test_flooded_cell_counts_for_hot_zone(spark, hot_zone):
    floods, coverage, cells = hot_zone
    counts_df = inundation.count_flooded_cells(
        create_local_df(spark, floods, FLOODS_SCHEMA), coverage, ["scenario_id"]
    )
    expected = [
        (n, len(cells), len(rules.flood_depths(cells, datum, level)))
        for n, _, datum, level in floods
    ]
    assert_rows_equal(
        collect_rows(counts_df.select("scenario_id", "valid_cells", "wet_cells")),
        expected,
        1,
    )


def test_hazard_layer_for_hot_zone(spark, hot_zone):
    floods, coverage, cells = hot_zone
    hazard_df = valid_cells(
        depths.build_hazard_layer(
            create_local_df(spark, floods, FLOODS_SCHEMA), coverage
        ).blocks
    )
    actual_df = hazard_df.selectExpr(
        "cell_col",
        "cell_row",
        "wet_scenarios[place]",
        "-elevation",
        "scenario_ids[place]",
    )
    floods_by_cell = rules.group_by_key(
        (cell, (-depth, n))
        for n, _, datum, level in floods
        for cell, depth in rules.flood_depths(cells, datum, level).items()
    )
    assert_rows_equal(
        collect_rows(actual_df),
        [
            (*cell, len(cell_floods), *min(cell_floods))
            for cell, cell_floods in floods_by_cell.items()
        ],
        2,
    )


def test_stitch_with_many_sources_on_one_block(spark):
    patches = [
        (0, 0, [-1 if row == n % 32 else 0 for row in range(32)], [float(n)] * 1024, n)
        for n in range(500)
    ]
    block = stitch(
        create_local_df(spark, patches, f"{PATCH_SCHEMA}, source int").repartition(4),
        [desc("source")],
    ).first()
    expected_sources = [max(range(row, 500, 32)) for row in range(32)]
    assert block.cells == [
        float(source) for source in expected_sources for _ in range(32)
    ]
    assert sorted(entry.source for entry in block.sources) == sorted(expected_sources)


def test_groups_and_overlaps_with_many_exact_and_near_duplicates(spark):
    rng = random.Random(2)
    base_boxes = [(5, 5, 22, 22), (22, 20, 37, 37)]
    near_duplicates = [
        tuple(coord + rng.randint(-2, 2) for coord in rng.choice(base_boxes))
        for _ in range(170)
    ]
    boxes = [(2, 2, 12, 12)] * 140 + near_duplicates
    cells = [
        {(c, r) for c in range(left, right) for r in range(top, bottom)}
        for left, top, right, bottom in boxes
    ]
    shared_counts = {
        (a, b): len(cells[a] & cells[b]) for a, b in combinations(range(len(boxes)), 2)
    }
    groups = {zone: {zone} for zone in range(len(boxes))}
    for a, b in (
        pair
        for pair, count in shared_counts.items()
        if 5 * count >= 4 * len(cells[pair[0]] | cells[pair[1]])
    ):
        groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    zones_df = make_zones(spark, [[[make_rectangle(*box)]] for box in boxes])
    layer = make_layer(spark, ELEVATIONS)
    assert_rows_equal(
        collect_rows(overlap.group_near_duplicate_zones(zones_df, layer)),
        [(z, min(g), len(g)) for z, g in groups.items()],
        1,
    )
    overlaps_df = overlap.compute_zone_overlaps(zones_df, layer).select(
        "zone_a", "zone_b", "shared_cells"
    )
    assert_rows_equal(
        collect_rows(overlaps_df),
        [(*pair, count) for pair, count in shared_counts.items() if count],
        2,
    )


def test_clusters_with_single_link_merge_without_all_pairs_comparison(
    spark, monkeypatch
):
    cluster_boxes = [
        (left, top, left + 20, top + 30 + extra_height)
        for left in (2, 8)
        for top in range(3)
        for extra_height in range(5)
    ]
    # The last two zones, each offset toward the other cluster, are the only cross-cluster pair with 80% overlap.
    boxes = [*cluster_boxes, (4, 1, 24, 33), (6, 1, 26, 33)]
    zones_df = make_zones(spark, [[[make_rectangle(*box)]] for box in boxes])
    star_pairs = [(0, zone) for zone in [*range(1, 15), 30]] + [
        (15, zone) for zone in [*range(16, 30), 31]
    ]
    star_pairs = create_local_df(
        spark,
        [*star_pairs, (7, 30), (22, 31)],
        "footprint_a bigint, footprint_b bigint",
    )
    candidate_dfs = []
    original_pairs_across = overlap._pairs_across

    def spy_pairs_across(*args):
        candidate_dfs.append(original_pairs_across(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_star_pairs", lambda _: star_pairs)
    monkeypatch.setattr(overlap, "_pairs_across", spy_pairs_across)
    groups_df = overlap.group_near_duplicate_zones(
        zones_df, make_layer(spark, ELEVATIONS)
    )
    assert_rows_equal(
        collect_rows(groups_df),
        [(zone, 0, len(boxes)) for zone in range(len(boxes))],
        1,
    )
    assert candidate_dfs[0].count() < 16 * 16 / 4


def test_large_clusters_are_linked_with_linear_number_of_comparisons(
    spark, monkeypatch
):
    def make_row_mask(start, stop):
        return [-1 if start <= row < stop else 0 for row in range(32)]

    # The first two clusters have many links; the last two have one, between their first members.
    clusters = [
        [make_row_mask(0, 20)] * 2000,
        [make_row_mask(2, 22), make_row_mask(9, 29)] * 1000,
    ]
    clusters += [
        [make_row_mask(first_top, first_top + 20)]
        + [make_row_mask(rest_top, rest_top + 20)] * 39
        for first_top, rest_top in ((5, 0), (7, 12))
    ]
    members = [
        (10_000 * cluster_id + n, cluster_id, 640, mask)
        for cluster_id, masks in enumerate(clusters)
        for n, mask in enumerate(masks)
    ]
    members_df = create_local_df(
        spark, members, "footprint bigint, cluster bigint, size bigint, mask array<int>"
    )
    candidate_members_df = members_df.selectExpr(
        "* EXCEPT (mask)",
        "cluster ^ 1 AS other",
        "array(cluster & 2, cluster | 1) AS clusters",
    )
    candidate_dfs = []
    original_pairs_across = overlap._pairs_across

    def spy_pairs_across(*args):
        candidate_dfs.append(original_pairs_across(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_pairs_across", spy_pairs_across)
    masks_df = members_df.selectExpr(
        "footprint", "size", "0L AS block_col", "0L AS block_row", "mask"
    )
    links = overlap._find_cross_cluster_links(
        candidate_members_df, masks_df, 80
    ).collect()
    assert {(a // 10_000, b // 10_000) for a, b in links} == {(0, 1), (2, 3)}
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 5 * len(members)
