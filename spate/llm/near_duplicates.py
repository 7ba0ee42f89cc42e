"""Near-duplicate detection using LSH over HyperMinHash sketches, with every match verified on full shingle sets.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes that match on a band of registers share an LSH bucket. Overlapping buckets are merged, without
   being split, into *neighbourhoods*, so each text is shuffled about once rather than once per band.
3. Neighbourhoods are split into blocks of bounded size. A task compares members that share a band and
   are not yet connected: first by their collision-corrected Jaccard estimate, then exactly. It emits one
   edge per member, never all pairs. A neighbourhood's most central member is replicated to all of its
   blocks, which connects a large group of duplicates in linear time.
4. Members of a large neighbourhood that are not connected to its centre are *outliers*. The number of
   shingles an outlier shares with any other member bounds the size of a possible match (its ``reach``).
   It is compared with every member within that bound, so no edge is lost, but it skips most of a group
   that it narrowly fails to match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from spate.kernels.ragged import sizes_to_offsets, concat_ranges
from spate.llm.arrays import to_binary_array, slice_by_length
from spate.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    select_with_document_key,
    text,
    document_struct,
)
from spate.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    band_width,
    estimate_jaccard,
    min_jaccard_estimate,
    shingle_sets,
    compute_sketches,
)
from spate.llm.ordering import with_row_id
from spate.operators.graph import find_component_roots
from spate.operators.skew import count_salts, salted_join, spread
from spate.runtime import materialize

_SKETCH_SCHEMA = "id bigint, variant bigint, doc_id bigint, n_shingles bigint, digest binary, registers binary"
_TILE_KEY = ["neighbourhood", "first_block", "second_block"]
# Fixed overhead per member, added to its shingle count; this bounds the number of short texts in a block.
_MEMBER_COST = 500
_COMBINE_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. ``block_shingles`` is the approximate number of shingles per block. It bounds task
    memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_shingles: int = 500_000

    @property
    def band_width(self) -> int:
        """The number of registers in a band."""
        return band_width(self.threshold)

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons at the boundary have no rounding error."""
        return Fraction(self.threshold).limit_denominator()


def find_near_duplicates(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals
    ``doc_id``. Texts that are null or have no words never match. Rows that share an id are each evaluated
    on their own text, and null ids sort last.
    """
    groups = _find_duplicate_groups(documents, rule)
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the first document of each :func:`find_near_duplicates` group, deduplicating repeated rows."""
    canonical_keys = (
        _find_duplicate_groups(documents, rule)
        .where("id = first.id AND variant = first.variant")
        .select(*DOCUMENT_KEY)
    )
    distinct_docs = select_with_document_key(
        documents, document_struct()
    ).dropDuplicates(DOCUMENT_KEY)
    return distinct_docs.join(
        canonical_keys.distinct().hint("merge"), DOCUMENT_KEY
    ).select("document.*")


def _find_duplicate_groups(
    documents: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``n_shingles``, with the key and id of its group's ``first`` document."""
    texts = select_with_document_key(documents, doc_id(), text())
    sketches = with_row_id(
        texts.mapInArrow(lambda batches: _sketch_texts(batches, rule), _SKETCH_SCHEMA)
    )
    doc_ref = struct(*DOCUMENT_KEY, "doc_id")
    earliest = F.min(
        struct(
            *DOCUMENT_KEY, "doc_id", "n_shingles", col("row").alias("node"), "buckets"
        )
    )
    banded = sketches.where("n_shingles > 0").withColumn("buckets", _band_keys(rule))
    nodes = materialize(
        banded.groupBy("digest")
        .agg(earliest.alias("earliest"))
        .select("digest", "earliest.*")
    )

    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    nodes = nodes.drop("buckets")
    members = _assign_neighbourhoods(node_buckets).join(
        nodes.drop("digest", "doc_id").hint("merge"), "node"
    )
    roots = _find_component_roots(materialize(members), texts.drop("doc_id"), rule)

    nodes_with_root = materialize(_with_root(nodes, roots))
    canonical_docs = nodes_with_root.groupBy("root").agg(F.min(doc_ref).alias("first"))
    canonical_docs = salted_join(
        nodes_with_root.select("digest", "root"),
        canonical_docs,
        ["root"],
        by=["digest"],
    ).drop("root")
    joined = salted_join(
        sketches.drop("registers"),
        canonical_docs.hint("merge"),
        ["digest"],
        "left",
        by=["row"],
    )
    return joined.withColumn("first", coalesce("first", doc_ref))


def _band_keys(rule: NearDuplicateConfig) -> Column:
    """Hash each band of a sketch's registers to an LSH bucket key."""
    band_bytes = rule.band_width * REGISTER_DTYPE.itemsize
    bands = [
        substring("registers", band * band_bytes + 1, band_bytes)
        for band in range(NUM_BUCKETS // rule.band_width)
    ]
    return array(*[xxhash64(lit(index), band) for index, band in enumerate(bands)])


def _assign_neighbourhoods(node_buckets: DataFrame) -> DataFrame:
    """Return ``neighbourhood`` and ``node`` pairs such that nodes that share a bucket also share a neighbourhood.

    A node's ``home`` is its largest bucket, and each bucket is assigned to the largest home among its
    members. A node's ``centrality`` is the sum of its bucket sizes.
    """
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    salts = count_salts(bucket_sizes, ["bucket"], weight="size")
    shared_buckets = materialize(
        salted_join(node_buckets, bucket_sizes, ["bucket"], by=["node"], salts=salts)
    )
    node_stats = shared_buckets.groupBy("node").agg(
        F.max(struct("size", "bucket")).alias("home"), F.sum("size").alias("centrality")
    )
    with_stats = materialize(shared_buckets.join(node_stats.hint("merge"), "node"))
    bucket_neighbourhoods = with_stats.groupBy("bucket").agg(
        F.max("home")["bucket"].alias("neighbourhood")
    )
    assigned = salted_join(
        with_stats, bucket_neighbourhoods, ["bucket"], by=["node"], salts=salts
    )
    return assigned.select("neighbourhood", "node", "centrality").distinct()


def _find_component_roots(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node by verified edges."""
    neighbourhood_stats = members.groupBy("neighbourhood").agg(
        ceil(F.sum(col("n_shingles") + _MEMBER_COST) / rule.block_shingles).alias(
            "blocks"
        ),
        F.max(struct("centrality", "node"))["node"].alias("centre"),
    )
    salts = count_salts(members, ["neighbourhood"])
    members = salted_join(
        members, neighbourhood_stats, ["neighbourhood"], by=["node"], salts=salts
    )
    members = members.join(texts.hint("merge"), DOCUMENT_KEY).dropDuplicates(
        [*DOCUMENT_KEY, "neighbourhood"]
    )
    members = materialize(
        members.select(
            "neighbourhood", "node", "n_shingles", "blocks", "centre", "text"
        )
    )
    blocks = expr(
        "explode(if(node = centre, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks))))"
    )
    tiles = members.withColumn("block", blocks).withColumns(
        {name: col("block") for name in _TILE_KEY[1:]}
    )
    edges = materialize(_links(tiles.withColumn("root", col("node")), rule))

    multi_block_members = members.where("blocks > 1")
    if not multi_block_members.isEmpty():
        candidates = _with_root(
            _filter_by_size_bound(multi_block_members, rule),
            edges.toDF("neighbourhood", "node", "root"),
        )
        edges = edges.union(
            _links(_build_outlier_tiles(materialize(candidates), salts, rule), rule)
        )
    return find_component_roots(edges.select("a", "b"))


def _filter_by_size_bound(members: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Keep the members that could match another member, adding the maximum size of such a match as ``reach``.

    Sets of sizes ``n`` and ``m`` with ``i`` shingles in common match if ``m <= i + i / threshold - n``,
    and ``i`` is at most the number of shingles a member shares with all other members combined.
    """
    node_texts = members.select("node", "text").dropDuplicates(["node"])
    frequencies = node_texts.mapInArrow(
        lambda batches: _count_shingle_frequencies(batches, rule),
        "shingle bigint, node bigint, holders bigint",
    )
    frequencies = frequencies.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    unshared_counts = (
        frequencies.where("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    shared_sql, (numerator, denominator) = (
        "(n_shingles - coalesce(unshared, 0))",
        rule.ratio.as_integer_ratio(),
    )
    return (
        members.join(unshared_counts.hint("merge"), "node", "left")
        .where(f"{denominator} * {shared_sql} >= {numerator} * n_shingles")
        .selectExpr(
            "* EXCEPT (unshared)",
            f"{numerator + denominator} * {shared_sql} DIV {numerator} - n_shingles AS reach",
        )
    )


def _build_outlier_tiles(
    members: DataFrame, salts: Column, rule: NearDuplicateConfig
) -> DataFrame:
    """Build tiles that pair each outlier with all members of its neighbourhood within its ``reach``.

    The build side holds all members by ascending size, and the probe side (``seeks``) holds the outliers
    by descending reach, so each row only needs comparing with a prefix of the other side. Both sides are
    split into blocks, and ties are distributed by hash.
    """
    level_key = ["neighbourhood", "level"]
    cost = col("n_shingles") + _MEMBER_COST
    sides = members.selectExpr(
        "*", "explode(if(root = centre, array(false), array(false, true))) AS seeks"
    )
    sides = sides.withColumn("level", expr("if(seeks, reach, n_shingles)"))
    level_costs = sides.groupBy(*level_key).agg(
        F.sum(when(col("seeks"), cost).otherwise(0)).alias("seeking"),
        F.sum(when(col("seeks"), 0).otherwise(cost)).alias("offered"),
    )
    window = Window.partitionBy("neighbourhood")
    cumulative_costs = {
        "seeking_front": F.sum("seeking").over(window.orderBy(desc("level"))),
        "offered_front": F.sum("offered").over(window.orderBy("level")),
    }
    level_costs = level_costs.withColumns(cumulative_costs).where(
        "seeking_front > 0 AND offered_front > 0"
    )
    offset_sql = "if(seeks, seeking_front, offered_front) - 1 - pmod(xxhash64(node, seeks), if(seeks, seeking, offered))"
    max_other_offset_sql = "if(seeks, offered_front, seeking_front) - 1"
    return (
        salted_join(sides, level_costs, level_key, by=["node"], salts=salts)
        .withColumn("own", expr(f"({offset_sql}) DIV {rule.block_shingles}"))
        .withColumn(
            "other",
            expr(
                f"explode(sequence(0L, ({max_other_offset_sql}) DIV {rule.block_shingles}))"
            ),
        )
        .selectExpr(
            "*",
            "if(seeks, other, own) AS first_block",
            "if(seeks, own, other) AS second_block",
        )
        .withColumn("block", col("seeks").cast("bigint"))
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots.hint("merge"), roots.drop("root").columns, "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _links(tiles: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return edges, per ``neighbourhood``, from each root ``a`` to the root ``b`` that a tile merges it into.

    A tile has one or two blocks. In a single-block tile, ``b`` is the centre for all members connected to it.
    """

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in slice_by_length(batch["text"]):
                shingles, offsets = shingle_sets(
                    batch["text"][chunk], rule.shingle_words
                )
                *tile_key, blocks, roots = (
                    batch[name][chunk].to_pylist()
                    for name in [*_TILE_KEY, "block", "root"]
                )
                yield from zip(
                    zip(*tile_key),
                    blocks,
                    roots,
                    compute_sketches(shingles, offsets),
                    np.split(shingles, offsets[1:-1]),
                )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (neighbourhood, *_), tile in groupby(iter_members(batches), itemgetter(0)):
            _, blocks, roots, registers, member_shingles = zip(*tile)
            old_roots = np.array(roots)
            new_roots = _merge_roots(
                old_roots, np.array(blocks), np.stack(registers), member_shingles, rule
            )
            if (changed := old_roots != new_roots).any():
                edges = {
                    "neighbourhood": np.full_like(old_roots, neighbourhood),
                    "a": old_roots,
                    "b": new_roots,
                }
                yield pa.record_batch(edges).filter(changed)

    tiles = spread(
        tiles.selectExpr(*_TILE_KEY, "block", "root", "root = centre AS leads", "text"),
        *_TILE_KEY,
    )
    sorted_tiles = tiles.sortWithinPartitions(
        *_TILE_KEY, "block", desc("leads"), "root"
    )
    return sorted_tiles.mapInArrow(
        find_edges, "neighbourhood bigint, a bigint, b bigint"
    )


def _merge_roots(
    roots: np.ndarray,
    blocks: np.ndarray,
    registers: np.ndarray,
    member_shingles: tuple[np.ndarray, ...],
    rule: NearDuplicateConfig,
) -> np.ndarray:
    """Return, for each member of a tile, the root of the first member in its connected component.

    In a two-block tile, only cross-block pairs are compared.
    """
    _, first_indices, root_indices = np.unique(
        roots, return_index=True, return_inverse=True
    )
    labels = first_indices[root_indices]
    sizes = np.array([len(shingle_set) for shingle_set in member_shingles])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(member_shingles), return_inverse=True
    )
    offsets = sizes_to_offsets(sizes)
    in_current = np.zeros(len(vocabulary), bool)
    width, ratio = rule.band_width, rule.ratio
    bands = np.ascontiguousarray(registers[:, : NUM_BUCKETS // width * width]).view(
        f"V{width * REGISTER_DTYPE.itemsize}"
    )
    bands = (
        np.unique(bands.ravel(), return_inverse=True)[1]
        .astype(np.int32)
        .reshape(bands.shape)
    )
    first_block_size = np.count_nonzero(blocks == blocks[0])

    for member in range(
        first_block_size if first_block_size < len(roots) else 1, len(roots)
    ):
        candidates = np.flatnonzero(
            labels[: min(member, first_block_size)] != labels[member]
        )
        candidates = candidates[(bands[candidates] == bands[member]).any(axis=1)]
        estimates = estimate_jaccard(
            registers[member], sizes[member], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            np.argsort(-estimates)[
                : np.count_nonzero(estimates >= min_jaccard_estimate(rule.threshold))
            ]
        ]
        current_shingles = shingle_ids[offsets[member] : offsets[member + 1]]
        in_current[current_shingles] = True
        # Verify the best candidate first: if it matches, the rest of its component can be skipped.
        for to_verify in (candidates[:1], candidates[1:]):
            to_verify = to_verify[labels[to_verify] != labels[member]]
            if len(to_verify):
                hits = in_current[
                    shingle_ids[concat_ranges(offsets[to_verify], sizes[to_verify])]
                ]
                overlap = np.add.reduceat(
                    hits, sizes_to_offsets(sizes[to_verify])[:-1], dtype=np.int64
                )
                is_match = ratio.denominator * overlap >= ratio.numerator * (
                    sizes[member] + sizes[to_verify] - overlap
                )
                if is_match.any():
                    merged_labels = labels[np.append(to_verify[is_match], member)]
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
        in_current[current_shingles] = False
    return roots[labels]


def _sketch_texts(
    batches: Iterable[pa.RecordBatch], rule: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_length(batch["text"]):
            shingles, offsets = shingle_sets(batch["text"][chunk], rule.shingle_words)
            columns = {name: batch[name][chunk] for name in [*DOCUMENT_KEY, "doc_id"]}
            columns["n_shingles"] = np.diff(offsets)
            columns["digest"] = pa.array(
                [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ]
            )
            columns["registers"] = to_binary_array(
                compute_sketches(shingles, offsets).ravel(),
                np.arange(len(offsets)) * NUM_BUCKETS,
            )
            yield pa.record_batch(columns)


def _count_shingle_frequencies(
    batches: Iterable[pa.RecordBatch], rule: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    """For each chunk of texts, yield each distinct shingle with its document frequency and one node that contains it."""
    for batch in batches:
        for chunk in slice_by_length(batch["text"], _COMBINE_BATCH_BYTES):
            shingles, offsets = shingle_sets(batch["text"][chunk], rule.shingle_words)
            distinct, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            nodes = np.repeat(batch["node"][chunk].to_numpy(), np.diff(offsets))
            yield pa.record_batch(
                {
                    "shingle": distinct.view(np.int64),
                    "node": nodes[first_indices],
                    "holders": counts,
                }
            )
