"""Hierarchical weighted hash sharding over regions, racks and shards, using only DataFrame functions.

Each document is routed down the tree. At each level, every child gets a score (a CRUSH "straw") of
``ln(u) / weight``, where ``u`` is a hash of the document id and the child's name, and the highest score
wins. This selects children in proportion to their weights, each the sum of its shards' weights. Scores
are independent of siblings, so reweighting only moves documents into or out of the changed subtrees
(Weil et al., "CRUSH: controlled, scalable, decentralized placement of replicated data", 2006).
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    crc32,
    from_json,
    length,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from spate.llm.documents import doc_id, text, document_struct
from spate.llm.ordering import with_row_id, with_prefix_sum

_CHILDREN_SCHEMA = "array<array<struct<number: int, name: string, weight: double>>>"


class Shard(NamedTuple):
    """A leaf of the shard tree, numbered by its list index. Set ``weight`` to 0 to drain it."""

    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing region
    increases the region's weight, so some documents also move to its other shards, but nowhere else.
    """
    racks = [shard // shards_per_rack for shard in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}") for rack in racks
    ]


def shard_for_key(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is a valid key."""
    if not any(shard.weight > 0 for shard in tree):
        raise ValueError("The tree needs a shard of positive weight.")

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(child["name"], key), 11) + 1) / 2.0**53
        return struct(
            (log(uniform) / child["weight"]).alias("length"),
            child["number"].alias("number"),
        )

    node = lit(0)
    for children in _levels(tree):
        node = array_max(
            transform(
                from_json(lit(json.dumps(children)), _CHILDREN_SCHEMA)[node],
                score_child,
            )
        )["number"]
    return node


def assign_shards(documents: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` (UTF-8 bytes plus a separator), ``text_crc32``, ``shard`` and ``slot``.

    Slots are zero-based within each shard and ordered by a hash of the id, which shuffles the shard.
    Null text is treated as empty. Rows with the same id, including null, share a shard but get distinct slots.
    """
    text_bytes = text().cast("binary")
    size = (length(text_bytes).cast("bigint") + 1).alias("size")
    sharded_df = with_row_id(
        documents.select(
            doc_id(),
            size,
            crc32(text_bytes).alias("text_crc32"),
            shard_for_key(doc_id(), tree).alias("shard"),
            _shuffle_key(),
        )
    )
    return with_prefix_sum(
        sharded_df, "slot", lit(1), ["lot", "text_crc32", "row"], by=["shard"]
    ).drop("lot", "row")


def write_shards(documents: DataFrame, tree: Sequence[Shard], path: str) -> None:
    """Write each row as a ``document`` struct under ``path/shard=<n>``, in slot order.

    The number of tasks writing a shard scales with its size. ``path`` must not already exist.
    """
    sharded_df = documents.select(
        document_struct(),
        shard_for_key(doc_id(), tree).alias("shard"),
        _shuffle_key(),
        crc32(text()).alias("crc"),
    )
    sharded_df.orderBy("shard", "lot", "crc").select(
        "document", "shard"
    ).write.partitionBy("shard").parquet(path)


def _shuffle_key() -> Column:
    return xxhash64(lit("slot"), doc_id()).alias("lot")


def _levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the child lists for the region, rack and shard levels, each indexed by parent node number."""
    leaves = {
        (shard.region, shard.rack, index): shard.weight
        for index, shard in enumerate(tree)
        if shard.weight > 0
    }
    levels, parents = [], [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for path, weight in leaves.items():
            weights[path[:depth]] += weight
        children = defaultdict(list)
        for index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {
                    "number": path[2] if depth == 3 else index,
                    "name": json.dumps(path),
                    "weight": weight,
                }
            )
        levels.append([children[parent] for parent in parents])
        parents = list(weights)
    return levels
