"""Skew-resistant joins and aggregations, for data where one key holds a large share of the rows.

Only hot keys are split, in proportion to their row counts. :func:`count_keys` provides those counts
without an extra pass if the rows are being written anyway. Otherwise, or when its sketch is too
imprecise, keys are counted in a separate pass that reads only the key columns.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spate.runtime import Metric, materialize, get_shuffle_partitions

PACK_PAIR_KEY = ["left_pack", "right_pack"]

# Maximum number of hot keys to inline in the query plan; above this, they are looked up with a join.
_LISTED_KEYS = 1000
# Every task sends its sketches to the driver. These bound the entries per sketch and in total across all tasks.
_SKETCH_ENTRIES = (96, 3072)
_ALL_SKETCH_ENTRIES = 2**22
# A key with fewer rows than this cannot cause a straggler task, whatever its share of all rows.
_MIN_SKEW_ROWS = 2**14


@dataclass(frozen=True)
class KeyCounts:
    """Upper bounds on the rows per key, out of ``total`` rows: one per ``frequent`` key, and one for the ``rest``."""

    key_hash: Column
    total: int
    frequent: dict[int, int]
    rest: int

    @classmethod
    def at_most(cls, max_rows: int) -> KeyCounts:
        """Return the counts for a table known to have at most ``max_rows`` rows per key."""
        return cls(lit(0), 0, {}, max_rows)

    @property
    def most(self) -> int:
        """Upper bound on the row count of any key."""
        return max([self.rest, *self.frequent.values()])

    def in_packs(self, size: int) -> KeyCounts:
        """Convert the per-key row counts to counts of packs of ``size`` rows."""
        frequent = {
            key: math.ceil(count / size) for key, count in self.frequent.items()
        }
        return replace(self, frequent=frequent, rest=math.ceil(self.rest / size))

    def packs(self, size: int) -> Column | None:
        """Return the number of ``size``-row packs for a row's key, or None if an unlisted key might need several."""
        return (
            _lookup_split_count(self.key_hash, self.in_packs(size).frequent)
            if self.rest <= size
            else None
        )

    def salts(self, spark: SparkSession, copies: int = 1) -> Column | None:
        """Like :func:`count_salts`, for up to ``copies`` copies of each row; None if a hot key might be unlisted."""
        num_partitions = get_shuffle_partitions(spark)
        if self.rest * copies > max(self.total / num_partitions, _MIN_SKEW_ROWS):
            return None
        shares = {
            key: min(count * copies / self.total, 1)
            for key, count in self.frequent.items()
        }
        return _lookup_split_count(
            self.key_hash,
            {key: math.ceil(share * num_partitions) for key, share in shares.items()},
        )


JoinKeyCounts = tuple[KeyCounts | None, KeyCounts | None]


def get_sketch_size(spark: SparkSession) -> int:
    """Return the maximum number of sketch entries a task may keep for a :class:`Metric`."""
    min_entries, max_entries = _SKETCH_ENTRIES
    return max(
        min(_ALL_SKETCH_ENTRIES // get_shuffle_partitions(spark), max_entries),
        min_entries,
    )


def count_keys(df: DataFrame, keys: list[str], where: Column | None = None) -> Metric:
    """Return a metric that collects :class:`KeyCounts` while ``df`` is written, optionally filtered by ``where``."""
    key_hash = _key_hash(df, keys)
    sketch_size = get_sketch_size(df.sparkSession)
    filtered_hash = key_hash if where is None else when(where, key_hash)
    top_k = sketch_size // 8

    def to_key_counts(observed: Row) -> KeyCounts:
        # The frequent-items sketch has an error below 3 / sketch_size of all rows, and reports any key with twice that.
        untracked_bound = math.ceil(6 * observed.rows / sketch_size)
        top_k_cutoff = observed.top[-1]["count"] if len(observed.top) == top_k else 0
        frequent = {key: count for key, count in observed.top if key is not None}
        return KeyCounts(
            key_hash, observed.total, frequent, max(untracked_bound, top_k_cutoff)
        )

    top_keys = call_function(
        "approx_top_k", filtered_hash, lit(top_k), lit(sketch_size)
    )
    return Metric(
        struct(
            F.count("*").alias("rows"),
            F.count(filtered_hash).alias("total"),
            top_keys.alias("top"),
        ),
        to_key_counts,
    )


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition to the full shuffle partition count, round-robin or by ``keys``, before expensive per-row work.

    Adaptive query execution sizes partitions by bytes and would coalesce such rows into too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    by: list[str],
    like: DataFrame | None = None,
    weight: str = "1",
    salts: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup ``table`` with few rows per key.

    A key with more rows than an average partition gets one salt per partition's worth of rows, so there
    are fewer salted keys than partitions. Its rows are salted by hashing the ``by`` columns, and only
    its rows in ``table`` are replicated. ``like`` is a cheaper DataFrame whose keys, weighted by ``weight``,
    have the same distribution as those of ``df``. Pass ``salts`` from :func:`count_salts` to skip the count.

    An outer or semi join expects a narrow table, and lets Spark broadcast it if it is below the
    broadcast threshold. An inner join always shuffles: Spark could broadcast either side, and its size
    estimates do not account for exploded rows or long arrays.
    """
    salts = count_salts(df, keys, like, weight) if salts is None else salts
    salted_df = df.withColumn("salt", pmod(xxhash64(*by), salts))
    replicated_df = table.withColumn("salt", explode(sequence(lit(0), salts - 1)))
    return salted_df.join(
        replicated_df.hint("merge") if how == "inner" else replicated_df,
        [*keys, "salt"],
        how,
    ).drop("salt")


def count_salts(
    df: DataFrame, keys: list[str], like: DataFrame | None = None, weight: str = "1"
) -> Column:
    """Return the salt count per key for :func:`salted_join`, reusable across joins with the same key distribution."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = _key_hash(df, keys)
    counts_df = (df if like is None else like).select(
        key_hash, expr(f"{weight} AS weight")
    )
    counts_df = counts_df.rollup("key_hash").agg(F.sum("weight").alias("size"))
    top_counts = (
        counts_df.orderBy(desc("size"), asc_nulls_first("key_hash"))
        .limit(num_partitions)
        .collect()
    )
    return _lookup_split_count(
        key_hash,
        {
            key: math.ceil(size * num_partitions / top_counts[0].size)
            for key, size in top_counts[1:]
        },
    )


def assign_packs(
    df: DataFrame,
    keys: list[str],
    size: int,
    *,
    by: list[str],
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Add ``pack``, a hash bucket that splits each key's rows into groups of at most roughly ``size``.

    ``by`` must uniquely identify the rows within a key. Keys with few rows are not split and get pack 0.
    """
    counted_df = _make_pack_counter(_key_hash(df, keys), packs=(df, size, counts))(
        df, by
    )
    return counted_df.withColumn(
        "pack", pmod(xxhash64(lit("pack"), *by), "packs")
    ).drop("packs")


def collect_packs(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Collect each key's rows, which must be distinct, into short arrays: ``keys``, ``pack`` and ``members``."""
    member_cols = [name for name in df.columns if name not in keys]
    packed_df = assign_packs(df, keys, size, by=member_cols)
    return packed_df.groupBy(*keys, "pack").agg(
        collect_list(struct(*member_cols)).alias("members")
    )


def replicate_per_pack(
    df: DataFrame,
    packs: DataFrame,
    keys: list[str],
    size: int,
    *,
    by: list[str],
    counts: JoinKeyCounts = (None, None),
) -> DataFrame:
    """Join each row to every ``pack`` of its key. A unit of work is one pack and about ``size`` rows."""
    return join_many_to_many(
        df, packs, keys, (size, 1), left_by=by, right_by=["pack"], counts=counts
    ).drop(*PACK_PAIR_KEY)


def join_packed_rows(
    df: DataFrame,
    members_df: DataFrame,
    keys: list[str],
    sizes: tuple[int, int],
    *,
    by: list[str],
    counts: JoinKeyCounts = (None, None),
) -> DataFrame:
    """Join each row to the distinct ``members_df`` rows of its key, with one output row per ``pack`` of ``members``.

    ``sizes`` gives the rows per unit of work and the members per pack. Packs are aggregated in the
    tasks that join them, so both sides are counted together and shuffled once.
    """
    member_cols = [name for name in members_df.columns if name not in keys]
    join_keys = [*keys, *PACK_PAIR_KEY]
    df, members_df = copartition_by_pack_pair(
        df, members_df, keys, sizes, (by, member_cols), counts
    )
    packs = members_df.groupBy(*join_keys).agg(
        collect_list(struct(*member_cols)).alias("members")
    )
    return (
        df.join(packs.hint("merge"), join_keys)
        .drop("left_pack")
        .withColumnRenamed("right_pack", "pack")
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    size: int | tuple[int, int],
    *,
    left_by: list[str],
    right_by: list[str],
    counts: JoinKeyCounts = (None, None),
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides.

    Each key's cross product is split into pack pairs of about ``size`` rows per side, which are
    distributed across all partitions. Grouping by ``keys`` and :data:`PACK_PAIR_KEY` needs no further shuffle.
    """
    sizes = size if isinstance(size, tuple) else (size, size)
    left, right = copartition_by_pack_pair(
        left, right, keys, sizes, (left_by, right_by), counts
    )
    return left.join(right.hint("merge"), [*keys, *PACK_PAIR_KEY])


def copartition_by_pack_pair(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    sizes: tuple[int, int],
    id_cols: tuple[list[str], list[str]],
    counts: JoinKeyCounts = (None, None),
) -> tuple[DataFrame, DataFrame]:
    """Replicate each row to every pack pair it belongs to, and return both sides co-partitioned."""
    left_side, right_side = zip((left, right), sizes, counts)
    add_pack_counts = _make_pack_counter(
        _key_hash(left, keys), left_packs=left_side, right_packs=right_side
    )

    def partition_side(
        df: DataFrame, side: str, other_side: str, by: list[str]
    ) -> DataFrame:
        packed_df = (
            add_pack_counts(df, by)
            .withColumn(
                f"{side}_pack", pmod(xxhash64(lit("pack"), *by), f"{side}_packs")
            )
            .withColumn(
                f"{other_side}_pack",
                expr(f"explode(sequence(0L, {other_side}_packs - 1))"),
            )
        )
        return spread(
            packed_df.drop("left_packs", "right_packs"), *keys, *PACK_PAIR_KEY
        )

    return partition_side(left, "left", "right", id_cols[0]), partition_side(
        right, "right", "left", id_cols[1]
    )


def _make_pack_counter(
    key_hash: Column, **sides: tuple[DataFrame, int, KeyCounts | None]
) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Return a function that adds one column per side, named after it, with the key's pack count on that side."""
    sketch_counts = {
        name: counts and counts.packs(size) for name, (_, size, counts) in sides.items()
    }
    known_counts = {
        name: packs for name, packs in sketch_counts.items() if packs is not None
    }
    uncounted_sides = {
        name: side[:2] for name, side in sides.items() if name not in known_counts
    }
    if not uncounted_sides:
        return lambda df, by: df.withColumns(known_counts)
    key_dfs = [
        df.select(key_hash, lit(name).alias("side"))
        for name, (df, _) in uncounted_sides.items()
    ]
    pack_count_aggs = [
        expr(f"greatest(ceil(count_if(side = '{name}') / {size}), 1) AS {name}")
        for name, (_, size) in uncounted_sides.items()
    ]
    extra_splits = expr(" * ".join(uncounted_sides)) - 1
    hot_keys_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key_hash")
        .agg(*pack_count_aggs)
        .where(extra_splits > 0)
    )
    top_keys = (
        hot_keys_df.orderBy(extra_splits.desc()).limit(_LISTED_KEYS + 1).collect()
    )
    if len(top_keys) <= _LISTED_KEYS:
        counts = {
            name: _lookup_split_count(
                key_hash, {row.key_hash: row[name] for row in top_keys}
            )
            for name in uncounted_sides
        }
        return lambda df, by: df.withColumns(known_counts | counts)
    hot_keys_df = materialize(hot_keys_df)

    def join_pack_counts(df: DataFrame, by: list[str]) -> DataFrame:
        joined_df = salted_join(
            df.select("*", key_hash), hot_keys_df, ["key_hash"], "left", by=by
        )
        return (
            joined_df.drop("key_hash")
            .fillna(1, list(uncounted_sides))
            .withColumns(known_counts)
        )

    return join_pack_counts


def _key_hash(df: DataFrame, keys: list[str]) -> Column:
    """Hash the key columns, including nulls, after casting to their types in ``df`` so hashes match across tables."""
    dtypes = dict(df.dtypes)
    return xxhash64(*[col(key).cast(dtypes[key]) for key in keys]).alias("key_hash")


def _lookup_split_count(key_hash: Column, splits: dict[int, int]) -> Column:
    """Look up a key's split count in ``splits``, which is ordered hottest first, defaulting to 1."""
    splits = {key: num_splits for key, num_splits in splits.items() if num_splits > 1}
    if not splits:
        return lit(1).cast("bigint")
    keys, split_counts = (
        from_json(lit(json.dumps(values)), "array<bigint>")
        for values in ([*splits], [1, *splits.values()])
    )
    return split_counts[array_position(keys, key_hash).cast("int")]
