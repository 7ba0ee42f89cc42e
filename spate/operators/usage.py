"""Usage statistics for sizing the service's caches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from spate.grid import MAP_TILE_KEY, Grid, has_valid_map_tile_key
from spate.operators.points import with_cell_key
from spate.runtime import materialize

# Sketches of 2 ** 14 registers have a standard error below 1%.
_SKETCH_BITS = 14
_MICROS_PER_DAY = 86_400_000_000


def estimate_distinct_probed_cells(probes: DataFrame) -> DataFrame:
    """Estimate the ``distinct_cells`` probed per zoom and ``period``: each UTC day, and ``all``.

    Only HyperLogLog sketches are shuffled. Duplicates do not affect them, so no deduplication is needed,
    and the daily sketches are merged for the total.
    """
    day_sql = f"string(date_from_unix_date(int(floor(unix_micros(asked_at) / {_MICROS_PER_DAY})))) AS day"
    return (
        with_cell_key(probes.where("asked_at IS NOT NULL"), Grid.map(col("zoom")))
        .groupBy("zoom", expr(day_sql))
        .agg(
            hll_sketch_agg(xxhash64("cell_col", "cell_row"), _SKETCH_BITS).alias(
                "sketch"
            )
        )
        .selectExpr("zoom", "sketch", "explode(array(day, 'all')) AS period")
        .groupBy("zoom", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_cells"))
    )


def find_hot_tiles(
    views: DataFrame, probes: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the tiles requested by at least ``min_share`` of all distinct views and probes, with their ``read_count``.

    Requests must be deduplicated by ID anyway, after which exact counts cost no more than a sketch.
    """

    def get_tile_reads(df: DataFrame, id_column: str) -> DataFrame:
        return (
            df.where(has_valid_map_tile_key())
            .select(id_column, *MAP_TILE_KEY)
            .distinct()
            .drop(id_column)
        )

    all_reads = get_tile_reads(views, "view_id").union(
        get_tile_reads(probes, "probe_id")
    )
    counts = materialize(
        all_reads.groupBy(*MAP_TILE_KEY).agg(count("*").alias("read_count"))
    )
    return counts.where(
        col("read_count") >= counts.agg(F.sum("read_count") * min_share).scalar()
    )
