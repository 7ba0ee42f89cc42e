"""Zonal elevation statistics. All use partial aggregation within tasks before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    when,
)

from spate.functions.flood import is_wet
from spate.kernels.blocks import cell_id, decode_cell_id_sql
from spate.layer import Layer
from spate.operators.cells import elevation_aggregates
from spate.operators.columns import named_aggregates
from spate.operators.cover import ShapeCoverage
from spate.operators.rasterize import compute_disjoint_spans
from spate.operators.skew import salted_join

# Exact quantiles start from an elevation histogram with 1/16 m bins.
_ELEVATION_BIN_SQL = "floor(elevation * 16)"
# The relative rank error of a quantile sketch is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 500
_PROFILE_POINTS = 100


@dataclass(frozen=True)
class ZonalAggregate:
    """A user-defined aggregation over the ``elevation``, ``cell_col`` and ``cell_row`` of a zone's cells.

    ``results`` holds the per-zone aggregate expressions. If ``bins`` is set, cells are first grouped
    by those expressions and aggregated with ``per_bin``, so ``results`` sees one row per bin. ``empty``
    provides defaults for zones with no cells; results without a default are null. For logic that
    Spark's built-in aggregates cannot express, use :class:`spate.operators.reducers.Reducer`.
    """

    results: dict[str, Column]
    bins: dict[str, Column] = field(default_factory=dict)
    per_bin: dict[str, Column] = field(default_factory=dict)
    empty: dict[str, Column] = field(default_factory=dict)


def aggregate_zones(
    zones: DataFrame, layer: Layer, aggregate: ZonalAggregate
) -> DataFrame:
    """Apply ``aggregate`` to each zone's valid cells, returning one row per zone."""
    input_df = ShapeCoverage.of_zones(zones, layer).cells()
    if aggregate.bins:
        input_df = input_df.groupBy("zone_id", *_alias_columns(aggregate.bins)).agg(
            *_alias_columns(aggregate.per_bin)
        )
    results = input_df.groupBy("zone_id").agg(*_alias_columns(aggregate.results))
    defaults = {name: coalesce(name, value) for name, value in aggregate.empty.items()}
    return (
        zones.select("zone_id").join(results, "zone_id", "left").withColumns(defaults)
    )


def summarize_zones(zones: DataFrame, layer: Layer) -> DataFrame:
    """Return each zone's total cell count, valid cell count, min, max and mean elevation, and lowest cell.

    The total includes cells that are not stored in the layer.
    """
    coverage = ShapeCoverage.of_zones(zones, layer)
    spans = compute_disjoint_spans(zones, ["zone_id"], layer.grid)
    cell_counts = spans.groupBy("zone_id").agg(
        *named_aggregates(zone_cells="sum(last_col - first_col + 1)")
    )
    lowest_cell_id = F.min(
        when(expr("elevation = datum"), cell_id(col("cell_col"), col("cell_row")))
    )
    stats = (
        coverage.cells_with_datum()
        .groupBy("zone_id")
        .agg(*elevation_aggregates(), lowest_cell_id.alias("lowest"))
    )
    col_sql, row_sql = decode_cell_id_sql("lowest")
    return (
        zones.select("zone_id")
        .join(cell_counts.hint("merge"), "zone_id", "left")
        .join(stats, "zone_id", "left")
        .fillna(0, ["zone_cells", "valid_cells"])
        .selectExpr(
            "* EXCEPT (lowest)", f"{col_sql} AS lowest_col", f"{row_sql} AS lowest_row"
        )
    )


def compute_exact_quantiles(
    coverage: ShapeCoverage, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact ``elevation`` quantile for each zone and ``target_percent``.

    Avoids a full sort of each zone: the first pass builds an elevation histogram and finds the bin
    containing each target rank, and the second pass sorts only the distinct values in those bins.
    """
    zone_window = Window.partitionBy("zone_id")
    target_bins = (
        coverage.cells()
        .groupBy("zone_id", expr(f"{_ELEVATION_BIN_SQL} AS slice"))
        .agg(*named_aggregates(size="count(*)", datum="min(elevation)"))
        .withColumns(
            {
                "before": F.sum("size").over(zone_window.orderBy("slice"))
                - col("size"),
                "total": F.sum("size").over(zone_window),
                "datum": F.min("datum").over(zone_window),
            }
        )
        .withColumn("target_percent", explode(lit(list(percentiles))))
        .selectExpr("*", "(target_percent * total + 99) DIV 100 AS wanted")
        .where("before < wanted AND wanted <= before + size")
        .groupBy("zone_id")
        .agg(
            *named_aggregates(
                targets="collect_list(struct(target_percent, slice, before, wanted, datum))"
            )
        )
    )
    elevation_window = Window.partitionBy("zone_id", "target_percent").orderBy(
        "elevation"
    )
    return (
        coverage.cells(target_bins)
        .selectExpr("zone_id", "elevation", "inline(targets)")
        .where(f"{_ELEVATION_BIN_SQL} = slice")
        .groupBy("zone_id", "target_percent", "before", "wanted", "datum", "elevation")
        .count()
        .withColumn(
            "cells_reached", col("before") + F.sum("count").over(elevation_window)
        )
        .where("cells_reached - count < wanted AND wanted <= cells_reached")
        .selectExpr(
            "zone_id",
            "target_percent",
            "elevation",
            "elevation - datum AS flood_level",
            "cells_reached",
        )
    )


def compute_approx_quantiles(
    coverage: ShapeCoverage, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the elevation for each zone and ``percentile`` with a mergeable sketch, within 0.2% rank error."""
    sketches = _sketch_elevation_quantiles(
        coverage, [percentile / 100 for percentile in percentiles]
    )
    pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile"), col("profile").alias("elevation")
    )
    return sketches.select("zone_id", "valid_cells", inline(pairs))


def compute_elevation_profiles(coverage: ShapeCoverage) -> DataFrame:
    """Compute a ``profile`` of 100 elevation quantiles per zone, each representing 1% of its cells."""
    return _sketch_elevation_quantiles(
        coverage, [(i + 0.5) / _PROFILE_POINTS for i in range(_PROFILE_POINTS)]
    )


def estimate_fractions_from_profiles(
    floods: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add the flooded ``fraction`` to each flood, estimated to within 0.01 using only the stored ``profiles``."""
    wet_elevations = F.filter(
        "profile", lambda elevation: is_wet(elevation, "min_elevation", "flood_level")
    )
    fraction = coalesce(array_size(wet_elevations) / array_size("profile"), lit(0.0))
    return salted_join(floods, profiles, ["zone_id"], "left", by=floods.columns).select(
        *floods.columns, fraction.alias("fraction")
    )


def _sketch_elevation_quantiles(
    coverage: ShapeCoverage, quantiles: list[float]
) -> DataFrame:
    profile_sql = f"percentile_approx(elevation, array({', '.join(f'{q}D' for q in quantiles)}), {_SKETCH_ACCURACY})"
    return (
        coverage.cells()
        .groupBy("zone_id")
        .agg(*named_aggregates(valid_cells="count(*)", profile=profile_sql))
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
