"""Tests for joining rows to their zone geometry."""

import pytest

from spate.operators.columns import create_local_df
from spate.operators.shapes import with_zone_geometry
from tests.support.executed import collect_with_plan_metrics


@pytest.fixture
def zones(spark):
    return spark.range(500).selectExpr("id AS zone_id", "array(double(id)) AS geom")


def test_unreferenced_geometries_are_not_shuffled(spark, zones):
    df = create_local_df(
        spark,
        [(zone, tile) for zone in (3, 77) for tile in range(2)],
        "zone_id bigint, tile int",
    )
    actual, plan_nodes = collect_with_plan_metrics(with_zone_geometry(df, zones))
    assert sorted(actual) == [
        (zone, tile, [zone]) for zone in (3, 77) for tile in range(2)
    ]
    assert (
        sum(
            node.rows
            for node in plan_nodes
            if node.name == "Exchange" and "geom" in node.columns
        )
        < 10
    )


def test_null_unmatched_and_duplicate_zone_ids_follow_inner_join_semantics(
    spark, zones
):
    hot_key_rows = [(3, tile) for tile in range(600)]
    df = create_local_df(
        spark, [(None, 0), (900, 0), (4, 0), *hot_key_rows], "zone_id int, tile int"
    )
    dirty_zones_df = zones.union(
        create_local_df(
            spark, [(None, [0.0]), (4, [4.0])], "zone_id bigint, geom array<double>"
        )
    )
    assert sorted(with_zone_geometry(df, dirty_zones_df).collect()) == sorted(
        df.join(dirty_zones_df, "zone_id").collect()
    )
    assert (
        with_zone_geometry(df.limit(0), dirty_zones_df).isEmpty()
        and with_zone_geometry(df, dirty_zones_df.limit(0)).isEmpty()
    )
