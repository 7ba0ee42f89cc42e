"""Maximum inner product search using stable random projections and kd-trees.

Appending one coordinate reduces maximum inner product search to nearest neighbour search. Vectors are
then projected onto a few Gaussian directions, where a squared distance is the true one times a chi-square
variable. A query traverses a kd-tree of the projections nearest first and verifies candidates against the
original vectors, leaf by leaf. It terminates early once the chi-square test indicates that any vector
closer than its k-th best would already have been visited (Sun et al., "SRS: solving c-approximate nearest
neighbor queries", 2014). Pruning depends on the data: it skips most clustered vectors, but little of noise.

The top levels of the tree are fitted on a bounded sample, and each vector is assigned to one of their
*cells*. A query probes its nearest cell first, then the nearest 8, the nearest 64 and so on, and is
shuffled only to cells that are still within its search radius.
Each cell's vectors and queries are cogrouped in shards and blocks of bounded size, so duplicate vectors
do not cause skew. Each shard builds the lower levels of the tree and emits only its top k per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from spate.functions.numeric import is_finite
from spate.operators.columns import double_array_literal
from spate.operators.skew import PACK_PAIR_KEY, copartition_by_pack_pair
from spate.runtime import Metric, materialize, measured

_CELL_KEY = ["cell", "dimensions"]
_SAMPLES_PER_CELL = 16
_EXPANSION_FACTOR = 8
_LEAF_ROWS = 64
_STEP_ROWS = 1024
# Squared distances between unit vectors below this are rounding error and must not affect the chi-square test.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a search for the ``k`` nearest neighbours.

    Each true neighbour is found with probability at least ``confidence``; 1 gives exact search. The
    top-level tree is fitted on at most ``sample_rows`` vectors and has at most one cell per 16 of them.
    """

    k: int = 20
    confidence: float = 0.95
    projections: int = 12
    shard_rows: int = 16_384
    block_rows: int = 4_096
    sample_rows: int = 65_536
    seed: int = 0


@dataclass(frozen=True)
class RandomProjection:
    """A Gaussian random projection for searching vectors whose norm is at most ``scale``."""

    search: SearchConfig
    scale: float

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors after scaling them and appending a coordinate that gives them unit norm."""
        extra_coordinate = np.sqrt(
            np.maximum(1 - (np.linalg.norm(vectors, axis=1) / self.scale) ** 2, 0)
        )
        return np.column_stack(
            [vectors / self.scale, extra_coordinate]
        ) @ self._directions(vectors.shape[1])

    def of_queries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projections of the normalised queries and the maximum possible score for each."""
        norms = np.linalg.norm(queries, axis=1)
        return (
            queries / norms[:, None] @ self._directions(queries.shape[1])[:-1],
            norms * self.scale,
        )

    def radius(self, kth_scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radius that contains a higher-scoring vector at the configured confidence."""
        return self._stretch * (2 - 2 * kth_scores / max_scores + _TOLERANCE)

    @cached_property
    def _stretch(self) -> float:
        return chi_square_quantile(self.search.confidence, self.search.projections)

    def _directions(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng(self.search.seed).standard_normal(
            (dimensions + 1, self.search.projections)
        )


@dataclass(frozen=True)
class _TopLevelTree:
    """The ids of the non-empty ``cells`` and the min and max ``corners`` of each cell's projected bounding box."""

    projection: RandomProjection
    cells: np.ndarray
    corners: np.ndarray

    def route(self, queries: DataFrame, ranks: slice) -> DataFrame:
        """Pair each query with every ``cell`` in the given distance ``ranks`` that is within its ``to_beat`` radius."""

        def select_cells(
            vectors: np.ndarray, kth_scores: np.ndarray
        ) -> list[np.ndarray]:
            points, max_scores = self.projection.of_queries(vectors)
            distances = np.stack(
                [_box_distances(points, box) for box in self.corners], axis=1
            )
            candidates = distances.argsort(axis=1, kind="stable")[:, ranks]
            in_radius = (
                np.take_along_axis(distances, candidates, 1)
                <= self.projection.radius(kth_scores, max_scores)[:, None]
            )
            return [
                self.cells[indices[mask]]
                for indices, mask in zip(candidates, in_radius)
            ]

        cell = explode(_apply_vector_udf(select_cells, pa.int64(), "to_beat"))
        return queries.where(lit(len(self.cells) > 0)).withColumn("cell", cell)


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """For each of ``queries``, find the top k ``vectors`` by inner product, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    the exact ``score`` in double precision; ties go to the smaller id. Rows are ignored if their id is
    null, or if their vector is null, empty, all zeros or has a non-finite component. A query is compared
    only with vectors of the same dimension. Duplicate ids count once: a query uses its smallest vector,
    and a neighbour uses its best-scoring vector among those visited.
    """
    tree, indexed = _build_index(_filter_valid_vectors(vectors), config)
    distinct_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    active_queries = distinct_queries.withColumn("to_beat", lit(-math.inf))
    ranks = slice(0, 1)
    top_k = None
    while True:
        probes, cells = measured(
            tree.route(active_queries, ranks), Metric(collect_set("cell"), list)
        )
        if top_k is not None and not cells:
            return top_k
        candidates = _search_cells(
            probes,
            indexed.where(f"cell IN ({', '.join(map(str, cells)) or 'NULL'})"),
            tree,
        )
        top_k = _select_top_k(
            candidates if top_k is None else candidates.union(top_k.drop("rank")),
            config.k,
        )
        if ranks.stop >= len(tree.cells):
            return top_k
        top_k = materialize(top_k)
        ranks = slice(ranks.stop, ranks.stop * _EXPANSION_FACTOR)
        kth_scores = top_k.where(col("rank") == config.k).selectExpr(
            "query_id AS vec_id", "score AS to_beat"
        )
        active_queries = distinct_queries.join(
            kth_scores.hint("merge"), "vec_id", "left"
        ).fillna(-math.inf, ["to_beat"])


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact`` that are also in ``approximate``, or 1 if ``exact`` is empty."""
    join_key = ["query_id", "vec_id"]
    hits = exact.join(
        approximate.select(*join_key, lit(1).alias("hit")).hint("merge"),
        join_key,
        "left",
    )
    return hits.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse CDF at ``probability`` of the chi-square distribution with ``dof`` degrees of freedom."""
    if probability >= 1:
        return math.inf
    shapes = dof / 2 + np.arange(4 * dof + 400)
    log_gammas = np.array([math.lgamma(shape + 1) for shape in shapes])
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        cdf = np.exp(shapes * math.log(middle / 2) - middle / 2 - log_gammas).sum()
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


class ProjectedTree:
    """The index for one shard: its vectors and the leaves of a kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: RandomProjection
    ):
        self.verified = 0
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._k = projection.search.k
        self._points = projection.of_vectors(vectors)
        self._leaves = list(_leaves(self._points, np.arange(len(ids))))

    def search(
        self, ids: np.ndarray, queries: np.ndarray, kth_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and scores of the top matches, pruning with ``kth_scores`` found so far.

        Each query visits its nearest leaf, then the next two, the next four and so on. Queries that reach
        a leaf in the same step, and have one of its points within their search radius, are verified as a batch.
        """
        (points, max_scores), kth_scores = (
            self._projection.of_queries(queries),
            kth_scores.copy(),
        )
        box_distances = np.stack(
            [_box_distances(points, self._points[rows]) for rows in self._leaves]
        )
        steps = np.log2(box_distances.argsort(axis=0).argsort(axis=0) + 1).astype(int)
        # Complex numbers sort by real part, then imaginary part: here by loss (negated score), then by row.
        top_k = np.full((len(ids), self._k), np.inf, complex)
        radius = self._projection.radius(kth_scores, max_scores)
        for step, (leaf, rows) in product(
            range(steps.max() + 1), enumerate(self._leaves)
        ):
            active = np.flatnonzero(
                (steps[leaf] == step) & (box_distances[leaf] <= radius)
            )
            active = active[
                _nearest_distances(points[active], self._points[rows]) <= radius[active]
            ]
            self.verified += len(active) * len(rows)
            thresholds = kth_scores[active] - _TOLERANCE * max_scores[active]
            query_idx, col_idx = np.nonzero(
                queries[active] @ self._vectors[rows].T >= thresholds[:, None]
            )
            if not len(query_idx):
                continue
            # Recompute scores in a fixed summation order so that equal vectors get bit-identical scores.
            query_idx = active[query_idx]
            vector_idx = rows[col_idx]
            loss = np.where(
                ids[query_idx] == self._ids[vector_idx],
                np.inf,
                -np.einsum("cd,cd->c", queries[query_idx], self._vectors[vector_idx]),
            )
            changed, query_idx = np.unique(query_idx, return_inverse=True)
            candidates = np.full((len(changed), len(rows)), np.inf, complex)
            candidates[query_idx, col_idx] = loss + 1j * vector_idx
            top_k[changed] = np.sort(
                np.hstack([top_k[changed], candidates]), axis=1, kind="stable"
            )[:, : self._k]
            kth_scores[changed] = np.maximum(
                kth_scores[changed], -top_k[changed, -1].real
            )
            radius[changed] = self._projection.radius(
                kth_scores[changed], max_scores[changed]
            )
        query_idx, col_idx = np.nonzero(top_k.real < np.inf)
        return (
            ids[query_idx],
            self._ids[top_k[query_idx, col_idx].imag.astype(int)],
            0.0 - top_k[query_idx, col_idx].real,
        )


def _box_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the bounding box of ``targets``."""
    return ((points - points.clip(targets.min(axis=0), targets.max(axis=0))) ** 2).sum(
        axis=1
    )


def _nearest_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the nearest of ``targets``."""
    return ((targets**2).sum(axis=1)[:, None] - 2 * targets @ points.T).min(
        axis=0
    ) + (points**2).sum(axis=1)


def _leaves(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively split ``indices`` at the median of the widest axis until each part fits in a leaf."""
    if len(indices) <= _LEAF_ROWS:
        yield indices
    else:
        axis = np.ptp(points[indices], axis=0).argmax()
        for half in np.array_split(
            indices[np.argsort(points[indices, axis], kind="stable")], 2
        ):
            yield from _leaves(points, half)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_valid = forall(vector, lambda value: is_finite(value)) & exists(
        vector, lambda value: value != 0
    )
    return df.where(is_valid & col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"), vector.alias("embedding")
    )


def _build_index(
    vectors: DataFrame, config: SearchConfig
) -> tuple[_TopLevelTree, DataFrame]:
    """Fit the top-level tree and assign each vector to a ``cell``. Node n has children 2n and 2n + 1."""
    norm = expr(
        "sqrt(aggregate(embedding, 0D, (total, value) -> total + double(value) * value))"
    )
    count, scale = vectors.agg(F.count("*"), F.max(norm)).first()
    projection = RandomProjection(config, scale or 1.0)
    depth = min(
        (count // config.shard_rows).bit_length(),
        (config.sample_rows // _SAMPLES_PER_CELL).bit_length() - 1,
    )
    projected = vectors.withColumn(
        "point", _apply_vector_udf(projection.of_vectors, pa.float64())
    )

    sample_hash = pmod(xxhash64("vec_id", "embedding"), lit(count or 1))
    sample = (
        projected.where(sample_hash < config.sample_rows)
        .orderBy(sample_hash, "vec_id")
        .limit(config.sample_rows)
        .select("point")
    )
    points = (
        sample.toArrow()["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, config.projections)
    )
    points_by_node = [points, points]
    splits = np.zeros((2**depth, 2))
    for node in range(1, 2**depth):
        if len(node_points := points_by_node[node]):
            splits[node] = node_points.var(axis=0).argmax(), np.median(
                node_points[:, node_points.var(axis=0).argmax()]
            )
        is_above = node_points[:, int(splits[node, 0])] > splits[node, 1]
        points_by_node += [node_points[~is_above], node_points[is_above]]

    def descend(node: Column, _: Column) -> Column:
        split = double_array_literal(splits)[node]
        return 2 * node + (col("point")[split[0].cast("int")] > split[1]).cast("int")

    indexed = materialize(
        projected.withColumn(
            "cell", aggregate(array_repeat(lit(0), depth), lit(1), descend)
        )
    )
    corners = [
        array(*[agg_func(col("point")[axis]) for axis in range(config.projections)])
        for agg_func in (F.min, F.max)
    ]
    boxes = sorted(indexed.groupBy("cell").agg(array(*corners)).collect())
    tree = _TopLevelTree(
        projection,
        np.array([cell for cell, _ in boxes]),
        np.array([box for _, box in boxes]),
    )
    return tree, indexed.selectExpr("vec_id", "embedding", "bigint(cell)")


def _apply_vector_udf(
    func: Callable, element_type: pa.DataType, *extra_cols: str
) -> Column:
    """Build an array column by applying ``func`` to batches of same-dimension ``embedding`` rows and ``extra_cols``."""

    @arrow_udf(ArrayType(from_arrow_type(element_type)))
    def per_vector(vectors: pa.Array, *columns: pa.Array) -> pa.Array:
        results = {}
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            for rows in map(
                list, batched(np.flatnonzero(lengths == length).tolist(), _STEP_ROWS)
            ):
                matrix = (
                    vectors.take(rows)
                    .flatten()
                    .to_numpy()
                    .astype(float)
                    .reshape(len(rows), length)
                )
                results.update(
                    zip(
                        rows,
                        func(
                            matrix,
                            *(column.take(rows).to_numpy() for column in columns),
                        ),
                    )
                )
        return pa.array(
            [results[row] for row in range(len(vectors))], pa.list_(element_type)
        )

    return per_vector("embedding", *extra_cols)


def _search_cells(
    probes: DataFrame, indexed: DataFrame, tree: _TopLevelTree
) -> DataFrame:
    """Return the top matches from each shard of a cell for every query routed to that cell."""
    config = tree.projection.search
    sides = (df.withColumn("dimensions", size("embedding")) for df in (probes, indexed))
    blocks, shards = copartition_by_pack_pair(
        *sides,
        _CELL_KEY,
        (config.block_rows, config.shard_rows),
        (["vec_id"], ["vec_id"]),
    )
    tiles = blocks.groupBy(*_CELL_KEY, *PACK_PAIR_KEY).cogroup(
        shards.groupBy(*_CELL_KEY, *PACK_PAIR_KEY)
    )
    return tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, tree.projection),
        "query_id bigint, vec_id bigint, score double",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, projection: RandomProjection
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(shard):
        block = block.sort_by("vec_id")
        tree = ProjectedTree(*_to_sorted_matrix(shard), projection)
        query_columns = (*_to_sorted_matrix(block), block["to_beat"].to_numpy())
        chunks = (
            slice(start, start + _STEP_ROWS)
            for start in range(0, len(block), _STEP_ROWS)
        )
        results += [
            tree.search(*(column[chunk] for column in query_columns))
            for chunk in chunks
        ]
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of their vectors, independent of input row order."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(ids), -1)
    )
    order = np.lexsort(
        ((vectors * np.sqrt(np.arange(vectors.shape[1]) + np.pi)).sum(axis=1), ids)
    )
    order = order[np.unique(ids[order], return_index=True)[1]]
    return ids[order], vectors[order]
