"""Streaming request jobs: the full service, flood percentages, point depths, an hourly monitor and a tile cache.

Rows may arrive days late or duplicated, and none may be lost, so there is no event-time watermark.
Instead, Spark's state store keeps the ids it has seen on disk for the source's deduplication window.
Each job returns its output table as of the end of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    current_timestamp,
    expr,
    lit,
    window,
    xxhash64,
)

from spate.layer import Layer
from spate.operators import answers, points, render, requests, views
from spate.operators.columns import named_aggregates
from spate.operators.scenarios import filter_by_zones
from spate.plans import service
from spate.runtime import materialize, observe
from spate.sources import schemas
from spate.sources.files import Folder
from spate.sources.journal import Journal, KeyedTable
from spate.sources.logs import Landing, write_json_lines
from spate.streaming.runner import run_micro_batches

LEVEL_FRACTIONS_SCHEMA = "request_id bigint, level_idx int, received_at timestamp, flood_level double, fraction double"
PROBE_DEPTHS_SCHEMA = (
    "probe_id bigint, asked_at timestamp, elevation double, depth double"
)

_CACHE_KEY = [*views.ZONE_TILE_KEY, *render.RENDER_PARAMS]


def serve_requests(
    spark: SparkSession,
    landing: Landing,
    config: service.Settings,
    output_path: str,
    routes: Sequence[str] = requests.ALL_ROUTES,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Process each incoming request to ``routes`` exactly once, writing the outputs of :mod:`spate.plans.service`.

    Every batch reloads the layers, so newly merged elevation data is served without a restart.
    """
    journal = Journal(spark, output_path)

    def process_batch(batch_df: DataFrame, entry: Folder, batch_id: int) -> None:
        service.process_request_batch(batch_df, entry, config, routes)

    requests_df = requests.with_request_key(
        requests.filter_by_route(landing.requests(spark), routes)
    )
    run_micro_batches(
        landing.without_repeats(requests_df, *requests.REQUEST_KEY),
        journal,
        process_batch,
        trigger_interval,
    )
    return journal.read("answers", service.RESPONSE_SCHEMA)


def serve_percentages(
    spark: SparkSession,
    landing: Landing,
    layer: Layer,
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Process each percentages request in a raw log once, writing a row per flood level; quarantine rejected requests."""
    journal = Journal(spark, output_path)

    def process_batch(batch_df: DataFrame, entry: Folder, batch_id: int) -> None:
        decoded_df = materialize(requests.decode_requests(batch_df))
        write_json_lines(requests.refused(decoded_df), (entry / "refused").uri)
        fractions_df = answers.compute_level_fractions(
            requests.accepted(decoded_df, "percentages"), layer
        )
        fractions_df.write.parquet((entry / "answers").uri)

    requests_df = requests.filter_by_route(landing.requests(spark), ["percentages"])
    run_micro_batches(
        landing.without_repeats(requests_df, "request_id"),
        journal,
        process_batch,
        trigger_interval,
    )
    return journal.read("answers", LEVEL_FRACTIONS_SCHEMA)


def serve_probes(
    spark: SparkSession,
    landing: Landing,
    pyramid: Layer,
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Compute the elevation and water depth once for each valid probe; quarantine invalid probes."""
    journal = Journal(spark, output_path)

    def process_batch(probes_df: DataFrame, entry: Folder, batch_id: int) -> None:
        probes_df.where(~points.is_valid_probe()).write.parquet((entry / "refused").uri)
        depths_df = points.with_depth(
            points.sample(probes_df.where(points.is_valid_probe()), pyramid)
        )
        depths_df.select("probe_id", "asked_at", "elevation", "depth").write.parquet(
            (entry / "answers").uri
        )

    run_micro_batches(
        landing.without_repeats(landing.stream(spark, schemas.PROBES), "probe_id"),
        journal,
        process_batch,
        trigger_interval,
    )
    return journal.read("answers", PROBE_DEPTHS_SCHEMA)


def open_hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`monitor_probes`. It can be read while the stream is running."""
    return KeyedTable(
        Journal(spark, path),
        "zone_id bigint, hour_start timestamp, probes bigint, wet_probes bigint,"
        " nodata_probes bigint, max_depth double",
        keys=["zone_id", "hour_start"],
        combine={
            "probes": "sum(probes)",
            "wet_probes": "sum(wet_probes)",
            "nodata_probes": "sum(nodata_probes)",
            "max_depth": "max(max_depth)",
        },
    )


def monitor_probes(
    spark: SparkSession,
    landing: Landing,
    pyramid: Layer,
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Count total, wet and NoData probes and track the maximum depth, per zone and UTC hour of ``asked_at``."""
    table = open_hourly_table(spark, output_path)

    def process_batch(probes_df: DataFrame, entry: Folder, batch_id: int) -> None:
        hourly_df = (
            points.with_depth(points.sample(probes_df, pyramid))
            .groupBy(
                "zone_id", window("asked_at", "1 hour")["start"].alias("hour_start")
            )
            .agg(
                *named_aggregates(
                    probes="count(*)",
                    wet_probes="count(depth)",
                    nodata_probes="count_if(elevation IS NULL)",
                    max_depth="max(depth)",
                )
            )
        )
        table.upsert(hourly_df, entry, batch_id)

    valid_df = landing.stream(spark, schemas.PROBES).where(points.is_valid_probe())
    complete_df = valid_df.dropna(subset=["zone_id", "asked_at"])
    run_micro_batches(
        landing.without_repeats(complete_df, "probe_id"),
        table.journal,
        process_batch,
        trigger_interval,
    )
    return table.read()


def open_tile_cache(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`cache_tiles`. It can be read while the stream is running."""
    return KeyedTable(
        Journal(spark, path),
        "zone_id bigint, zoom int, tile_x int, tile_y int, min_elevation double, max_elevation double,"
        " flood_level double, view_count bigint, last_asked_at timestamp, coloured_pixels bigint, png binary",
        keys=_CACHE_KEY,
        combine={
            "view_count": "sum(view_count)",
            "last_asked_at": "max(last_asked_at)",
            "coloured_pixels": "any_value(coloured_pixels, true)",
            "png": "any_value(png, true)",
        },
    )


def cache_tiles(
    spark: SparkSession,
    landing: Landing,
    zones_df: DataFrame,
    pyramid: Layer,
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Cache each distinct tile image requested by views of the parsed zones in ``zones_df``, with its view count.

    A tile is rendered and written only in the first batch that requests it. Spark's state store tracks
    which tiles have been seen, so a batch does not read the cache. After a restart with a different set
    of zones, each tile is rendered once more.
    """
    cache = open_tile_cache(spark, output_path)

    def process_batch(batch_df: DataFrame, entry: Folder, batch_id: int) -> None:
        agg_exprs = named_aggregates(
            view_count="count(view_id)",
            last_asked_at="max(asked_at)",
            is_new="count(is_new) > 0",
        )
        requested_df = materialize(
            filter_by_zones(
                batch_df.groupBy(*_CACHE_KEY).agg(*agg_exprs), zones_df, *_CACHE_KEY
            )
        )
        uncached_df = requested_df.where("is_new")
        rendered_df = render.with_rendered_tiles(
            uncached_df, views.build_view_coverage(uncached_df, zones_df, pyramid)
        ).withColumn(
            "coloured_pixels",
            expr(
                "aggregate(class_pixels, 0L, (coloured, pixels) -> coloured + pixels)"
            ),
        )
        updates_df = rendered_df.unionByName(
            requested_df.where("NOT is_new"), allowMissingColumns=True
        )
        cache.upsert(updates_df.drop("is_new", "class_pixels"), entry, batch_id)

    views_df = views.filter_complete_views(landing.stream(spark, schemas.VIEWS))
    zone_set_hash = (
        lit(observe(zones_df, bit_xor(xxhash64("zone_id"))))
        .cast("bigint")
        .alias("zone_set")
    )
    # Adding zero normalizes -0.0 to 0.0. current_timestamp() is constant within a batch, even across retries.
    normalized_df = views_df.withColumns(
        {name: col(name) + 0.0 for name in render.RENDER_PARAMS}
    )
    grouped_views = normalized_df.withColumn("batch_time", current_timestamp()).groupBy(
        *_CACHE_KEY, zone_set_hash
    )
    first_seen_df = (
        grouped_views.agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("zone_set")
    )
    combined_df = landing.without_repeats(views_df, "view_id").unionByName(
        first_seen_df, allowMissingColumns=True
    )
    run_micro_batches(combined_df, cache.journal, process_batch, trigger_interval)
    return cache.read()
