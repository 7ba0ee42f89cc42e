"""Batch implementations of the flood service's four queries, each over a DataFrame of requests.

Clients often resend the same polygon, so decoded requests carry a geometry hash and each distinct
shape is rasterized and measured once. Results are joined back to the requests with a salted join to
handle skew; ``repeats`` supplies precomputed counts of the join key, which saves a pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spate.functions.geometry import GEOMETRY_HASH_KEY
from spate.grid import MAP_TILE_KEY
from spate.layer import Layer
from spate.operators import inundation, points, render
from spate.operators.cover import ShapeCoverage
from spate.operators.scenarios import explode_levels
from spate.operators.skew import KeyCounts, salted_join

PICTURE_KEY = [*GEOMETRY_HASH_KEY, *MAP_TILE_KEY, *render.RENDER_PARAMS]


def elevation_ranges(
    requests: DataFrame, layer: Layer, repeats: KeyCounts | None = None
) -> DataFrame:
    """Return ``min_elevation`` and ``max_elevation`` within each request's ``geom``; null if it has no valid cells."""
    ranges = (
        ShapeCoverage.of(
            _deduplicate_shapes(requests, GEOMETRY_HASH_KEY), GEOMETRY_HASH_KEY, layer
        )
        .extremes()
        .hint("merge")
    )
    request_keys = requests.select("request_id", *GEOMETRY_HASH_KEY)
    salts = repeats and repeats.salts(layer.spark)
    return salted_join(
        request_keys, ranges, GEOMETRY_HASH_KEY, "left", by=["request_id"], salts=salts
    ).drop(*GEOMETRY_HASH_KEY)


def flood_percentages(requests: DataFrame, layer: Layer) -> DataFrame:
    """Return the ``valid_cells`` of each request's ``geom`` and its flooded ``fractions`` in the requested order."""
    coverage = ShapeCoverage.of(
        _deduplicate_shapes(requests, GEOMETRY_HASH_KEY), GEOMETRY_HASH_KEY, layer
    )
    return inundation.compute_fraction_lists(requests, coverage, "request_id").drop(
        "min_elevation"
    )


def compute_level_fractions(requests: DataFrame, layer: Layer) -> DataFrame:
    """Return the results of :func:`flood_percentages` as one row per request and level."""
    coverage = ShapeCoverage.of(
        _deduplicate_shapes(requests, GEOMETRY_HASH_KEY), GEOMETRY_HASH_KEY, layer
    )
    counts = inundation.count_flooded_cells(
        explode_levels(requests.drop("geom")), coverage, ["request_id", "level_idx"]
    )
    return counts.select(
        "request_id", "level_idx", "received_at", "flood_level", "fraction"
    )


def flood_tiles(
    requests: DataFrame, pyramid: Layer, repeats: KeyCounts | None = None
) -> DataFrame:
    """Render each requested tile and return its ``png`` and ``class_pixels``."""
    keys = [*GEOMETRY_HASH_KEY, *MAP_TILE_KEY]
    coverage = ShapeCoverage.of_map_tiles(
        _deduplicate_shapes(requests, keys), keys, pyramid
    )
    rendered = render.with_rendered_tiles(
        requests.drop("geom"), coverage, repeats and repeats.salts(pyramid.spark)
    )
    return rendered.select("request_id", "class_pixels", "png")


def flood_values(requests: DataFrame, pyramid: Layer) -> DataFrame:
    """Return the ``elevation`` and ``flood_value`` at each request's point, even if it is outside the requested tile."""
    return points.with_depth(points.sample(requests, pyramid)).select(
        "request_id",
        points.in_named_tile().alias("in_named_tile"),
        "elevation",
        col("depth").alias("flood_value"),
    )


def _deduplicate_shapes(requests: DataFrame, keys: list[str]) -> DataFrame:
    return requests.select(*keys, "geom").dropDuplicates(keys)
