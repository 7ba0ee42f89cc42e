"""Overlap and near-duplicate detection for zones.

Zones with identical valid cells are deduplicated into one *footprint*, identified by their minimum
zone id. Only footprints are compared, so exact duplicates add no comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, expr, pmod, sort_array, xxhash64

from spate.functions import masks
from spate.grid import BLOCK_KEY
from spate.layer import Layer
from spate.operators.columns import named_aggregates, compute_once
from spate.operators.cover import ShapeCoverage
from spate.operators.graph import with_component
from spate.operators.rasterize import union_masks
from spate.operators.skew import (
    PACK_PAIR_KEY,
    salted_join,
    join_many_to_many,
    collect_packs,
)
from spate.runtime import Metric, materialize, measured

_PACK_SIZE = 128
_NUM_MINHASHES = 4
# Approximate comparisons per footprint in the first cross-cluster round, and the growth factor for later rounds.
_NUM_PARTNERS = 8
_FOOTPRINT_MASK_COLUMNS = ["size", *BLOCK_KEY, "mask"]


@dataclass(frozen=True)
class _Footprints:
    """Deduplicated zones: ``members`` maps zones to footprints; ``summaries`` and ``masks`` describe the footprints.

    ``mask`` marks the valid cells and ``wet`` the flooded ones, so comparisons need no elevations.
    """

    members: DataFrame
    summaries: DataFrame
    masks: DataFrame

    @classmethod
    def of(cls, zones: DataFrame, layer: Layer, level: float = 0.0) -> _Footprints:
        coverage = ShapeCoverage.of_zones(zones, layer)
        hashes = [
            f"xxhash64({seed}, cell_col, cell_row)" for seed in range(_NUM_MINHASHES)
        ]
        aggregates = {
            "size": "count(*)",
            "datum": "min(elevation)",
            "digest_high": f"bit_xor({hashes[0]})",
            "digest_low": f"bit_xor({hashes[1]})",
            "min_hashes": f"array({', '.join(f'min({hash_sql})' for hash_sql in hashes)})",
        }
        zone_stats = materialize(
            coverage.cells().groupBy("zone_id").agg(*named_aggregates(**aggregates))
        )
        dedup_key = ["size", "digest_high", "digest_low"]
        footprint_ids = zone_stats.groupBy(*dedup_key).agg(
            *named_aggregates(footprint="min(zone_id)", copies="count(*)")
        )
        members = materialize(
            salted_join(zone_stats, footprint_ids, dedup_key, by=["zone_id"])
        )
        summaries = members.where("zone_id = footprint")
        summary_columns = ["footprint", "size", "copies"]
        pieces = coverage.pieces(summaries.select("zone_id", "datum", *summary_columns))
        footprint_masks = compute_once(
            pieces,
            {
                "valid": masks.where("true"),
                "low": masks.where(f"z - datum < {level!r}D"),
            },
        ).select(
            *summary_columns,
            *BLOCK_KEY,
            masks.intersection("mask", "valid").alias("mask"),
            masks.intersection("mask", "low").alias("wet"),
        )
        footprint_masks = materialize(footprint_masks.where(masks.has_cells("mask")))
        return cls(
            members.select("zone_id", "footprint"),
            summaries.drop("zone_id"),
            footprint_masks,
        )


def compute_zone_overlaps(
    zones: DataFrame, layer: Layer, level: float = 5.0
) -> DataFrame:
    """Return the shared valid cell count, Jaccard index and shared wet cell count per pair of overlapping zones.

    A shared cell is wet if it floods in both zones at ``level`` above each zone's minimum elevation. The
    result lists every overlapping pair; see :func:`group_near_duplicate_zones` for a linear-size summary.
    """
    footprints = _Footprints.of(zones, layer, level)
    pairs = _self_join_on_block(footprints.masks, "footprint").where(
        "footprint_a < footprint_b OR (footprint_a = footprint_b AND copies_a > 1)"
    )
    overlaps = (
        _count_shared_cells_by_line(pairs)
        .groupBy("footprint_a", "footprint_b")
        .agg(
            *named_aggregates(
                shared_cells="sum(shared)",
                jaccard="sum(shared) / (first(size_a + size_b) - sum(shared))",
                shared_wet_cells=f"sum({masks.bit_count_sql('wet_a[line] & wet_b[line]')})",
            )
        )
    )
    return (
        _expand_member_pairs(overlaps, footprints.members, "footprint")
        .where("footprint_a < footprint_b OR zone_id_a < zone_id_b")
        .selectExpr(
            "least(zone_id_a, zone_id_b) AS zone_a",
            "greatest(zone_id_a, zone_id_b) AS zone_b",
            *overlaps.columns[2:],
        )
    )


def group_near_duplicate_zones(
    zones: DataFrame, layer: Layer, percent: int = 80
) -> DataFrame:
    """Return each zone's ``group_id`` and ``group_size``, where groups are connected components of linked zones.

    Two zones are linked if the Jaccard index of their valid cells is at least ``percent`` percent. The
    result is exact but avoids all-pairs comparison of near duplicates. Footprints that share a MinHash
    are first compared with one representative to form initial clusters. Members of two clusters are
    then compared only if the clusters overlap enough to allow a link, and each member overlaps the
    other cluster as a whole by that much. The search for a cluster pair stops once a link is found.
    """
    footprints = _Footprints.of(zones, layer)
    sizes = footprints.summaries.select("footprint", "size", "copies")
    footprint_masks = footprints.masks.select("footprint", *_FOOTPRINT_MASK_COLUMNS)
    minhash_links = materialize(
        _links(
            _star_pairs(footprints.summaries), footprint_masks, footprint_masks, percent
        )
    )
    clusters = with_component(sizes, "footprint", minhash_links).withColumnRenamed(
        "component", "cluster"
    )
    cross_links = _find_cross_cluster_links(
        _find_link_candidates(materialize(clusters), footprint_masks, percent),
        footprint_masks,
        percent,
    )
    components = materialize(
        with_component(sizes, "footprint", minhash_links.union(cross_links))
    )
    groups = components.groupBy("component").agg(
        *named_aggregates(group_id="min(footprint)", group_size="sum(copies)")
    )
    footprint_groups = salted_join(components, groups, ["component"], by=["footprint"])
    members = salted_join(
        footprints.members, footprint_groups, ["footprint"], by=["zone_id"]
    )
    return (
        zones.select("zone_id")
        .join(members, "zone_id", "left")
        .selectExpr(
            "zone_id",
            "coalesce(group_id, zone_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _star_pairs(summaries: DataFrame) -> DataFrame:
    """Pair each footprint with the minimum footprint id in each of its (MinHash, size class) buckets."""
    bucket_key = ["seed", "min_hash", "size_class"]
    hashed = summaries.selectExpr(
        "footprint", "size", "posexplode(min_hashes) AS (seed, min_hash)"
    ).selectExpr(
        "footprint AS footprint_b",
        "seed",
        "min_hash",
        f"floor(log2(size) + seed / {_NUM_MINHASHES}) AS size_class",
    )
    representatives = hashed.groupBy(*bucket_key).agg(
        F.min("footprint_b").alias("footprint_a")
    )
    pairs = salted_join(hashed, representatives, bucket_key, by=["footprint_b"]).where(
        "footprint_a < footprint_b"
    )
    return pairs.select("footprint_a", "footprint_b").distinct()


def _find_link_candidates(
    clusters: DataFrame, ground: DataFrame, percent: int
) -> DataFrame:
    """Pair each footprint with every ``other`` cluster it could link to, adding the sorted pair as ``clusters``.

    A cluster's *hull* is the union of its members' cells, with the size of its smallest member. Anything
    linked to a member is also linked to the hull, so candidates can be pruned in stages: hull against
    hull, then member against hull. Only the remaining members need to be compared with each other.
    """
    members = clusters.select("footprint", "cluster", "size")
    member_masks = salted_join(
        ground, members.drop("size"), ["footprint"], by=BLOCK_KEY
    )
    min_sizes = members.groupBy("cluster").agg(F.min("size").alias("size"))
    cluster_masks = union_masks(member_masks, ["cluster"])
    hulls = materialize(
        salted_join(
            cluster_masks,
            min_sizes,
            ["cluster"],
            "left",
            by=BLOCK_KEY,
            like=min_sizes,
            weight="size",
        )
    )
    hulls = hulls.selectExpr("cluster AS footprint", *_FOOTPRINT_MASK_COLUMNS)

    neighbours = _build_similarity_edges(
        _self_join_on_block(hulls, "footprint").where("footprint_a < footprint_b"),
        percent,
    )
    neighbours = materialize(
        neighbours.selectExpr("stack(2, a, b, b, a) AS (cluster, other)")
    )
    member_hull_pairs = join_many_to_many(
        members,
        neighbours,
        ["cluster"],
        _PACK_SIZE,
        left_by=["footprint"],
        right_by=["other"],
    )
    member_hull_pairs = member_hull_pairs.selectExpr(
        "footprint AS footprint_a", "other AS footprint_b"
    )
    candidates = materialize(
        _links(member_hull_pairs, ground, hulls, percent).toDF("footprint", "other")
    )
    candidates = salted_join(candidates, members, ["footprint"], by=["other"])
    return materialize(
        candidates.withColumn("clusters", sort_array(array("cluster", "other")))
    )


def _find_cross_cluster_links(
    hopeful: DataFrame, ground: DataFrame, percent: int
) -> DataFrame:
    """Return at least one link for every pair of clusters that has any.

    Candidates from both clusters are hashed into ``lots`` buckets and compared within each bucket. Cluster
    pairs that remain unlinked are retried with fewer buckets, down to a single one that compares all pairs.
    """
    min_count_sql = "least(count_if(cluster < other), count_if(cluster > other))"
    pending = (
        hopeful.groupBy("clusters")
        .agg(expr(f"ceil({min_count_sql} / {_NUM_PARTNERS}) AS lots"))
        .where("lots > 0")
    )
    links_by_round = []
    while True:
        pending, is_last_round = measured(
            pending, Metric(expr("count_if(lots > 1) = 0"), bool)
        )
        pairs = _pairs_across(
            salted_join(hopeful, pending, ["clusters"], by=["footprint"]), percent
        )
        links_by_round.append(
            materialize(_links(pairs.drop("clusters"), ground, ground, percent))
        )
        if is_last_round:
            return reduce(DataFrame.union, links_by_round)
        linked = (
            pairs.toDF("a", "b", "clusters")
            .join(links_by_round[-1].hint("merge"), ["a", "b"])
            .select("clusters")
        )
        unlinked = pending.where("lots > 1").join(
            linked.distinct().hint("merge"), "clusters", "left_anti"
        )
        pending = unlinked.withColumn("lots", ceil(col("lots") / _NUM_PARTNERS))


def _pairs_across(hopeful: DataFrame, percent: int) -> DataFrame:
    """Pair similarly sized footprints, one from each of two ``clusters``, that hash to the same bucket."""
    bucketed = hopeful.withColumn("lot", pmod(xxhash64("footprint"), "lots"))
    bucket_key = ["clusters", "lot"]
    left = _add_column_suffix(bucketed.where("cluster < other"), "a", bucket_key)
    right = _add_column_suffix(bucketed.where("cluster > other"), "b", bucket_key)
    pairs = join_many_to_many(
        left,
        right,
        bucket_key,
        _PACK_SIZE,
        left_by=["footprint_a"],
        right_by=["footprint_b"],
    )
    similar_size_pairs = pairs.where(
        f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
    )
    return similar_size_pairs.select("footprint_a", "footprint_b", "clusters")


def _links(
    pairs: DataFrame, masks_a: DataFrame, masks_b: DataFrame, percent: int
) -> DataFrame:
    """Return edges for the linked footprints among distinct ``pairs``, given each side's masks and sizes."""
    left = _add_column_suffix(masks_a, "a", BLOCK_KEY)
    right = _add_column_suffix(masks_b, "b", BLOCK_KEY)
    blocks = join_many_to_many(
        materialize(pairs),
        right,
        ["footprint_b"],
        _PACK_SIZE,
        left_by=["footprint_a"],
        right_by=BLOCK_KEY,
    )
    return _build_similarity_edges(
        salted_join(blocks, left, ["footprint_a", *BLOCK_KEY], by=["footprint_b"]),
        percent,
    )


def _build_similarity_edges(blocks: DataFrame, percent: int) -> DataFrame:
    """Return edges between footprints that meet the Jaccard threshold, given their masks joined by block."""
    return (
        _count_shared_cells_by_line(blocks)
        .groupBy("footprint_a", "footprint_b", "size_a", "size_b")
        .agg(*named_aggregates(shared="sum(shared)"))
        .where(f"100 * shared >= {percent} * (size_a + size_b - shared)")
        .selectExpr("footprint_a AS a", "footprint_b AS b")
    )


def _count_shared_cells_by_line(pairs: DataFrame) -> DataFrame:
    """Return one row per ``line`` where ``mask_a`` and ``mask_b`` intersect, with the ``shared`` cell count."""
    lines = pairs.selectExpr("*", "posexplode(mask_a) AS (line, bits)")
    return lines.selectExpr(
        "*", f"{masks.bit_count_sql('bits & mask_b[line]')} AS shared"
    ).where("shared > 0")


def _self_join_on_block(shape_masks: DataFrame, id_column: str) -> DataFrame:
    """Self-join masks on the block key, suffixing the other columns with ``_a`` and ``_b``."""
    left, right = (_add_column_suffix(shape_masks, side, BLOCK_KEY) for side in "ab")
    return join_many_to_many(
        left,
        right,
        BLOCK_KEY,
        _PACK_SIZE,
        left_by=[f"{id_column}_a"],
        right_by=[f"{id_column}_b"],
    )


def _expand_member_pairs(
    pairs: DataFrame, members: DataFrame, group_column: str
) -> DataFrame:
    """Expand group pairs into member pairs, joining members in packs of bounded size."""
    packs = collect_packs(members, [group_column], _PACK_SIZE)
    row_key = [f"{group_column}_a", f"{group_column}_b"]
    for side in "ab":
        side_packs = _add_column_suffix(packs, side, [])
        pack_column = f"pack_{side}"
        pairs = join_many_to_many(
            materialize(pairs),
            side_packs,
            [f"{group_column}_{side}"],
            (_PACK_SIZE, 1),
            left_by=row_key,
            right_by=[pack_column],
        )
        pairs = pairs.drop(*PACK_PAIR_KEY)
        row_key = [*row_key, pack_column]
    for side in "ab":
        aliases = ", ".join(
            f"{name}_{side}" for name in members.columns if name != group_column
        )
        pairs = pairs.selectExpr(
            f"* EXCEPT (members_{side})", f"inline(members_{side}) AS ({aliases})"
        )
    return pairs


def _add_column_suffix(df: DataFrame, side: str, shared: list[str]) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in df.columns if name not in shared}
    )
