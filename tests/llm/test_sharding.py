"""Tests for hierarchical hash sharding: load balance, key movement on topology changes, and slot assignment."""

import json
import math
import zlib
from collections import Counter

import pytest
import xxhash

from spate.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import documents, sorted_rows, edge_case_rows

SHARD_TOPOLOGY = [
    Shard("east", "1", 1),
    Shard("east", "1", 2),
    Shard("east", "2", 1),
    Shard("west", "1", 3),
    Shard("west", "2", 0),
    Shard("north", "1", 3),
]
NUM_KEYS = 50_000


def _count_shard_moves(spark, old_topology, new_topology) -> Counter:
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", old_topology), shard_for_key("id", new_topology))
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def _expected_shard(key: int | None) -> int:
    """Compute the shard for a key in plain Python.

    Spark hashes multiple values by seeding each with the previous hash, starting from 42, and skips nulls.
    """
    leaf_weights = {
        (shard.region, shard.rack, shard_id): shard.weight
        for shard_id, shard in enumerate(SHARD_TOPOLOGY)
        if shard.weight
    }

    def rendezvous_score(path: tuple) -> float:
        digest = xxhash.xxh64_intdigest(json.dumps(path).encode(), 42)
        digest = (
            digest
            if key is None
            else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), digest)
        )
        subtree_weight = sum(
            weight for leaf, weight in leaf_weights.items() if leaf[: len(path)] == path
        )
        return math.log(((digest >> 11) + 1) / 2**53) / subtree_weight

    path = ()
    for depth in range(3):
        path = max(
            {leaf[: depth + 1] for leaf in leaf_weights if leaf[:depth] == path},
            key=rendezvous_score,
        )
    return path[-1]


def test_shard_for_key_matches_reference(spark):
    keys = [None, -(2**63), 2**62, *range(-50, 2000)]
    result_df = spark.createDataFrame([(key,) for key in keys], "key bigint").select(
        "key", shard_for_key("key", SHARD_TOPOLOGY)
    )
    assert dict(result_df.collect()) == {key: _expected_shard(key) for key in keys}


def test_load_follows_weights_and_keys_move_only_to_reweighted_region(spark):
    reweighted = [*SHARD_TOPOLOGY[:2], Shard("east", "2", 3), *SHARD_TOPOLOGY[3:]]
    moves = _count_shard_moves(spark, SHARD_TOPOLOGY, reweighted)
    for version, topology in enumerate((SHARD_TOPOLOGY, reweighted)):
        for shard_id, shard in enumerate(topology):
            key_fraction = (
                sum(count for move, count in moves.items() if move[version] == shard_id)
                / NUM_KEYS
            )
            assert key_fraction == pytest.approx(
                shard.weight / sum(leaf.weight for leaf in topology), rel=0.05
            )
    assert {SHARD_TOPOLOGY[new].region for old, new in moves if old != new} == {"east"}
    assert not moves[0, 1] and not moves[1, 0]


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moved = {
        move: count
        for move, count in _count_shard_moves(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        ).items()
        if move[0] != move[1]
    }
    assert {new for _, new in moved} == {8}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 9, rel=0.05)


def test_slots_are_contiguous_and_files_are_written_in_slot_order(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        [(doc_id, f"tëxt {doc_id}", "a") for doc_id in range(200)]
        + [(7, "again", "a")] * 100
        + edge_case_rows()
    )
    assignments = sorted(
        assign_shards(documents(spark, rows), SHARD_TOPOLOGY).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    assert sorted_rows(row[:3] for row in assignments) == sorted_rows(
        (key, len(data) + 1, zlib.crc32(data)) for key, data in contents
    )
    assert [row.slot for row in assignments] == [
        slot
        for size in Counter(row.shard for row in assignments).values()
        for slot in range(size)
    ]

    write_shards(documents(spark, rows), SHARD_TOPOLOGY, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).orderBy(
        "shard", "_metadata.file_name", "_metadata.row_index"
    )
    assert written_df.select("shard", "document.doc_id").collect() == [
        (row.shard, row.doc_id) for row in assignments
    ]


def test_accepts_empty_input_and_rejects_empty_topology(spark):
    assert assign_shards(documents(spark, []), SHARD_TOPOLOGY).count() == 0
    with pytest.raises(ValueError, match="positive weight"):
        shard_for_key("doc_id", [])
