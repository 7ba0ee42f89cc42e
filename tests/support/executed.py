"""Helpers for inspecting a query's executed physical plan and counting its Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple


class PlanNode(NamedTuple):
    name: str
    columns: list[str]
    rows: int
    size: int


def collect_with_plan_metrics(df) -> tuple[list, list[PlanNode]]:
    """Collect a DataFrame and return its rows and executed plan nodes, each with its output row count."""
    return df.collect(), list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def count_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def count_exchanged_blocks(nodes: list[PlanNode]) -> int:
    return sum(
        node.rows
        for node in nodes
        if node.name.endswith("Exchange") and {"cells", "parts"} & set(node.columns)
    )


def _walk_plan(plan) -> Iterator[PlanNode]:
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [plan.plan()]
    else:
        metrics = plan.metrics()
        row_count_keys = [
            key
            for key in ("numOutputRows", "shuffleRecordsWritten")
            if metrics.contains(key)
        ]
        size = metrics.apply("dataSize").value() if metrics.contains("dataSize") else 0
        yield PlanNode(
            name,
            list(plan.schema().fieldNames()),
            sum(metrics.apply(key).value() for key in row_count_keys),
            size,
        )
        children = [plan.children().apply(i) for i in range(plan.children().size())]
    for child in children:
        yield from _walk_plan(child)
