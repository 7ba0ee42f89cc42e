"""Connectivity algorithms for graphs of any size, given as DataFrames of undirected edges ``a``-``b``.

Raster operators first solve each tile locally, so these graphs hold only what crosses tile borders.
They are contracted iteratively until nothing is left to merge. Each iteration range-partitions the
edges by node ID, which keeps neighbours together. Tasks merge nodes within bounded chunks of their
partition, and joins merge across chunks. Each ``by`` group is an independent graph.
Every iteration writes an intermediate table to the shared directory; only the result table is retained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from spate.kernels.graph import Edges, contract_graph, connected_components
from spate.kernels.ragged import run_start_mask
from spate.operators.skew import salted_join
from spate.runtime import IntermediateTables, materialize

_STRETCH_EDGES = 1_000_000

# Takes a node count and the edges among those nodes; returns each node's target and the weight of the path to it.
_MergeFunction = Callable[[int, Edges], tuple[np.ndarray, np.ndarray]]


def find_component_roots(
    edges: DataFrame, by: Sequence[str] = (), tables: IntermediateTables | None = None
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Across chunks, a node takes its smallest neighbour as parent and then shortcuts to its grandparent,
    while its other edges are rewired to the parents of both endpoints. Path lengths halve per iteration,
    and the edge count never grows (Liu and Tarjan, "Simple concurrent labeling algorithms", 2019).
    """

    def merge_components(num_nodes: int, chunk: Edges) -> tuple[np.ndarray, np.ndarray]:
        return connected_components(num_nodes, chunk.a, chunk.b), np.zeros(num_nodes)

    tables = tables or IntermediateTables.new(edges.sparkSession, "graph")
    edges = materialize(edges.where("a != b"))
    while True:
        directed_edges = edges.selectExpr(
            *by, "greatest(a, b) AS node", "least(a, b) AS target", "0D AS weight"
        )
        merged = _merge_edge_ranges(
            directed_edges, by, ["node", "target"], merge_components
        )
        node_roots = tables.replace(
            merged.selectExpr(*by, "node", "target AS root").distinct()
        )
        endpoints = node_roots.selectExpr(
            *by, "stack(2, node, root, root, NULL) AS (node, smaller)"
        )
        nodes = endpoints.groupBy(*by, "node").agg(
            F.min("smaller").alias("parent"), count("*").alias("degree")
        )
        unresolved = nodes.where("parent IS NOT NULL AND degree > 1").drop("degree")
        if not unresolved.count():
            return node_roots
        with_grandparents = salted_join(
            node_roots,
            unresolved.toDF(*by, "root", "grandparent"),
            [*by, "root"],
            "left",
            by=["node"],
        )
        edges = with_grandparents.join(
            unresolved.hint("merge"), [*by, "node"], "left"
        ).selectExpr(
            *by,
            "if(parent < root, parent, node) AS a",
            "coalesce(grandparent, root) AS b",
        )


def with_component(
    nodes: DataFrame, node: str, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``component``: the smallest node in each ``node``'s connected component, which may be the node itself."""
    roots = find_component_roots(edges, by).toDF(*by, node, "component")
    return nodes.join(roots.hint("merge"), [*by, node], "left").withColumn(
        "component", coalesce("component", node)
    )


def compute_minimax_heights(
    edges: DataFrame, sink: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node``'s minimax ``height``: the minimum, over all paths to ``sink``, of the maximum ``weight``.

    The sink must be the smallest node and reachable from every node. A node's height is never below the
    weight of its lightest edge, so each iteration contracts that edge for every node (Boruvka).
    """
    tables = IntermediateTables.new(edges.sparkSession, "graph")
    return tables.replace(_compute_minimax_recursive(edges, sink, by, tables))


def _compute_minimax_recursive(
    edges: DataFrame, sink: int, by: Sequence[str], tables: IntermediateTables
) -> DataFrame:
    """Run one iteration of :func:`compute_minimax_heights`, then recurse on the contracted graph."""

    def contract_chunk(num_nodes: int, chunk: Edges) -> tuple[np.ndarray, np.ndarray]:
        is_external = np.ones(num_nodes, bool)
        is_external[chunk.a] = False
        return contract_graph(chunk, is_external)[:2]

    edges = tables.add(edges.where("a != b"))
    if not edges.count():
        return edges.selectExpr(*by, "a AS node", "weight AS height")
    out_edges = edges.selectExpr(
        *by, "stack(2, a, b, b, a) AS (node, target)", "weight"
    ).where(col("node") != sink)
    merged = tables.add(_merge_edge_ranges(out_edges, by, ["node"], contract_chunk))
    roots = find_component_roots(
        merged.selectExpr(*by, "node AS a", "target AS b"), by, tables.nested()
    )

    contracted = edges
    for endpoint, opposite in ("ab", "ba"):
        contracted = salted_join(
            contracted,
            roots.toDF(*by, endpoint, "root"),
            [*by, endpoint],
            "left",
            by=[opposite, "weight"],
            like=edges,
        )
        contracted = contracted.withColumn(endpoint, coalesce("root", endpoint)).drop(
            "root"
        )
    edge_key = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    root_heights = _compute_minimax_recursive(
        contracted.groupBy(*by, *edge_key).agg(F.min("weight").alias("weight")),
        sink,
        by,
        tables,
    )

    with_roots = merged.join(roots.hint("merge"), [*by, "node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = salted_join(
        with_roots,
        root_heights.toDF(*by, "root", "height"),
        [*by, "root"],
        "left",
        by=["node"],
        like=roots,
    )
    return with_roots.selectExpr(*by, "node", "greatest(weight, height) AS height")


def compute_upstream_totals(forest: DataFrame) -> DataFrame:
    """Sum ``total`` over each ``node`` and all nodes upstream of it. ``onward`` is the parent, null for a root.

    Uses pointer jumping: in each iteration, nodes add their sums to their targets and then point twice as far.
    """
    tables = IntermediateTables.new(forest.sparkSession, "graph")
    forest = tables.add(forest)
    while (active_nodes := forest.where("onward IS NOT NULL")).count():
        incoming_totals = active_nodes.groupBy(col("onward").alias("node")).agg(
            F.sum("total").alias("total")
        )
        next_hops = active_nodes.selectExpr("node AS onward", "onward AS further")
        jumped = salted_join(
            forest, next_hops, ["onward"], "left", by=["node"]
        ).selectExpr("node", "total", "further AS onward")
        combined = jumped.unionByName(incoming_totals, allowMissingColumns=True)
        totals = combined.groupBy("node").agg(
            F.sum("total").alias("total"), F.max("onward").alias("onward")
        )
        forest = tables.replace(totals)
    return forest.drop("onward")


def _merge_edge_ranges(
    edges: DataFrame, by: Sequence[str], order: list[str], merge_fn: _MergeFunction
) -> DataFrame:
    """Apply ``merge_fn`` to chunks of ``node``-``target`` edges and return one such edge per merged node.

    Edges with equal values in the ``order`` columns are always in the same chunk.
    """
    sort_keys = [*by, *order]

    def merge_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        is_group_start = run_start_mask(
            np.zeros(len(chunk)), *(chunk[key].to_numpy() for key in by)
        )
        ids, endpoints = np.unique(
            np.stack([chunk["node"].to_numpy(), chunk["target"].to_numpy()]),
            return_inverse=True,
        )
        node_keys, endpoints = np.unique(
            (np.cumsum(is_group_start) - 1) * len(ids) + endpoints.reshape(2, -1),
            return_inverse=True,
        )
        target, weight = merge_fn(
            len(node_keys), Edges(*endpoints.reshape(2, -1), chunk["weight"].to_numpy())
        )
        group = node_keys // len(ids)
        ids = ids[node_keys % len(ids)]
        is_merged = target != np.arange(len(node_keys))
        group_columns = {
            key: chunk[key].take(np.flatnonzero(is_group_start)[group[is_merged]])
            for key in by
        }
        yield from pa.table(
            group_columns
            | {
                "node": ids[is_merged],
                "target": ids[target[is_merged]],
                "weight": weight[is_merged],
            }
        ).to_batches()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            split_idx = np.flatnonzero(
                run_start_mask(
                    *(batch[key].to_numpy(zero_copy_only=False) for key in sort_keys)
                )
            )[-1]
            if split_idx and sum(map(len, pending)) + split_idx >= _STRETCH_EDGES:
                yield from merge_chunk(
                    pa.Table.from_batches([*pending, batch[:split_idx]])
                )
                pending, batch = [], batch[split_idx:]
            pending.append(batch)
        if pending:
            yield from merge_chunk(pa.Table.from_batches(pending))

    edges = edges.selectExpr(*by, "bigint(node)", "bigint(target)", "double(weight)")
    return (
        edges.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(process_partition, edges.schema.toNullable())
    )
