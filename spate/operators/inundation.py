"""Compute how much of a shape is inundated, for floods that specify their own datum.

A *flood* is a row with the keys of a shape, a datum ``min_elevation`` and a ``flood_level``. None of
these operators joins floods to cells: they all reduce a flood to elevation thresholds and count the
cells on each side (see :mod:`spate.operators.cuts`). A block that is fully inside its shape, and that
no threshold splits, is counted from its summary statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from spate.functions import legend
from spate.functions.flood import flood_depth, flood_threshold
from spate.functions.numeric import finite_or_null, is_finite, next_up
from spate.grid import TILE_KEY
from spate.layer import Layer
from spate.operators.cells import explode_mask_positions
from spate.operators.columns import named_aggregates
from spate.operators.cover import QUERIES_PER_PACK, ShapeCoverage
from spate.operators.cuts import NO_THRESHOLD_SPLITS_BLOCK, ThresholdQueries
from spate.operators.skew import salted_join, join_packed_rows
from spate.operators.tiles import box_keys, stored_box_keys
from spate.runtime import materialize

_TILES_PER_UNIT = 1024


def safe_fraction(
    numerator: str = "wet_cells", denominator: str = "valid_cells"
) -> Column:
    """Return ``numerator / denominator``, or 0 for a shape without cells."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def count_flooded_cells(
    floods: DataFrame, coverage: ShapeCoverage, id_columns: list[str]
) -> DataFrame:
    """Add ``valid_cells``, ``wet_cells``, ``fraction`` and ``min_depth`` to floods identified by ``id_columns``.

    NoData is excluded from both counts, and cells are not weighted by area.
    """
    thresholds = ThresholdQueries(
        floods.withColumn("cut", flood_threshold()), coverage.keys, by=id_columns
    )
    return _count_cells_by_threshold(thresholds, coverage).select(
        *floods.columns,
        col("cells_total").alias("valid_cells"),
        col("cells_below").alias("wet_cells"),
        safe_fraction("cells_below", "cells_total").alias("fraction"),
        flood_depth("highest_below", "min_elevation", "flood_level").alias("min_depth"),
    )


def compute_fraction_lists(
    queries: DataFrame, coverage: ShapeCoverage, id_column: str
) -> DataFrame:
    """Return each query's ``min_elevation``, ``valid_cells``, and ``fractions`` in the order of its levels.

    Levels are identified by position, so duplicate levels each get the same, correct fraction.
    Non-finite entries of ``flood_levels`` are skipped.
    """
    levels = posexplode_outer(F.filter("flood_levels", is_finite)).alias(
        "level_idx", "flood_level"
    )
    floods = queries.select(id_column, *coverage.keys, "min_elevation", levels)
    entries_sql = (
        "collect_list(struct(level_idx, fraction)) FILTER (WHERE level_idx IS NOT NULL)"
    )
    return (
        count_flooded_cells(floods, coverage, [id_column, "level_idx"])
        .groupBy(id_column)
        .agg(
            *named_aggregates(
                min_elevation="first(min_elevation)",
                valid_cells="first(valid_cells)",
                fractions=f"sort_array({entries_sql}).fraction",
            )
        )
    )


def count_flooded_cells_by_tile(
    floods: DataFrame, coverage: ShapeCoverage, id_columns: list[str]
) -> DataFrame:
    """Like :func:`count_flooded_cells`, with a row for each tile in which the shape has a valid cell."""
    tile_coverage = coverage.by_tile()
    tiles = tile_coverage.masks.select(*tile_coverage.keys).distinct()
    tile_floods = join_packed_rows(
        tiles, floods, coverage.keys, (_TILES_PER_UNIT, QUERIES_PER_PACK), by=TILE_KEY
    )
    return count_flooded_cells(
        tile_floods.select(*tile_coverage.keys, inline("members")),
        tile_coverage,
        id_columns,
    ).where("valid_cells > 0")


def compute_fractions_by_zoom(
    floods: DataFrame, zones: DataFrame, base: Layer, pyramid: Layer, zooms: list[int]
) -> DataFrame:
    """Return each scenario's flooded fraction as rendered at each of ``zooms``, alongside the base layer's."""
    base_counts = count_flooded_cells(
        floods, ShapeCoverage.of_zones(zones, base, floods), ["scenario_id"]
    )
    zoom_counts = count_flooded_cells(
        floods.withColumn("zoom", explode(lit(zooms))),
        ShapeCoverage.of_zones(zones, pyramid, floods),
        ["scenario_id"],
    )
    return zoom_counts.selectExpr(
        "scenario_id", "zoom", "valid_cells", "wet_cells", "fraction AS map_fraction"
    ).join(
        base_counts.selectExpr("scenario_id", "fraction AS base_fraction"),
        "scenario_id",
    )


def summarize_depth_classes(
    floods: DataFrame, coverage: ShapeCoverage, id_columns: list[str]
) -> DataFrame:
    """Return ``wet_cells``, ``min_depth`` and ``max_depth`` per flood and non-empty ``depth_class``.

    The legend is derived from ``min_elevation`` and ``max_elevation``; class 0 is water beyond its range.
    A class is an elevation band, so each flood is queried at its waterline and at each class's lower bound.
    """
    # Step 0 is the waterline, where the depth is 0; the last step covers all deeper water. A depth is
    # within a class break once the height above the datum satisfies height - level >= -break.
    depth_limits = concat(
        array(lit(0.0)), legend.class_breaks_array(), array(lit(float("inf")))
    )
    queries = (
        floods.withColumn("limits", depth_limits)
        .selectExpr("*", f"explode(sequence(0, {legend.NUM_CLASSES + 1})) AS step")
        .selectExpr("*", "-array_max(slice(limits, 1, step + 1)) AS minus_break")
        .withColumn("height", flood_threshold("flood_level", "minus_break"))
        .withColumn("cut", flood_threshold("min_elevation", "height"))
        .select(
            *id_columns, *coverage.keys, "min_elevation", "flood_level", "step", "cut"
        )
    )
    thresholds = ThresholdQueries(queries, coverage.keys, by=[*id_columns, "step"])
    step_window = Window.partitionBy(*id_columns).orderBy("step")
    return (
        _count_cells_by_threshold(thresholds, coverage)
        .withColumn("highest_in_class", lag("highest_below").over(step_window))
        .select(
            *id_columns,
            expr(f"if(step <= {legend.NUM_CLASSES}, step, 0) AS depth_class"),
            (lag("cells_below").over(step_window) - col("cells_below")).alias(
                "wet_cells"
            ),
            flood_depth("highest_in_class", "min_elevation", "flood_level").alias(
                "min_depth"
            ),
            flood_depth("lowest_from", "min_elevation", "flood_level").alias(
                "max_depth"
            ),
        )
        .where("wet_cells > 0")
    )


def audit_elevation_ranges(
    scenarios: DataFrame, zones: DataFrame, layer: Layer
) -> DataFrame:
    """Validate each scenario's declared elevation range against the actual range of its zone.

    ``cells_below`` the declared minimum flood at level 0; ``cells_above`` the declared maximum are
    beyond the legend's range. The ``verdict`` applies to the minimum, since that is the datum.
    """
    known_zones = zones.select("zone_id", lit(True).alias("has_zone"))
    above_maximum = when(is_finite("max_elevation"), next_up("max_elevation"))
    declared_bounds = salted_join(
        scenarios, known_zones, ["zone_id"], "left", by=["scenario_id"]
    ).select(
        "scenario_id",
        "zone_id",
        "has_zone",
        posexplode(array(finite_or_null("min_elevation"), above_maximum)).alias(
            "side", "cut"
        ),
    )
    thresholds = ThresholdQueries(
        declared_bounds, ["zone_id"], by=["scenario_id", "side"]
    )
    is_measurable = "cut IS NOT NULL AND cells_total > 0"
    verdict_sql = """
        CASE WHEN has_zone IS NULL THEN 'bad_zone'
             WHEN true_min IS NULL THEN 'no_data'
             WHEN datum IS NULL THEN 'no_datum'
             WHEN datum > true_min THEN 'too_high'
             WHEN datum < true_min THEN 'too_low'
             ELSE 'exact'
        END AS verdict
    """
    return (
        _count_cells_by_threshold(
            thresholds, ShapeCoverage.of_zones(zones, layer, scenarios)
        )
        .groupBy("scenario_id")
        .agg(
            *named_aggregates(
                has_zone="max(has_zone)",
                datum="max(cut) FILTER (WHERE side = 0)",
                true_min="max(lowest)",
                true_max="max(highest)",
                below=f"max(cells_below) FILTER (WHERE side = 0 AND {is_measurable})",
                above=f"max(cells_total - cells_below) FILTER (WHERE side = 1 AND {is_measurable})",
            )
        )
        .selectExpr(
            "scenario_id",
            verdict_sql,
            "true_min",
            "true_max",
            "datum - true_min AS datum_error",
            "below AS cells_below",
            "above AS cells_above",
        )
    )


def compute_flood_changes(
    floods: DataFrame,
    zones: DataFrame,
    layer: Layer,
    patch: DataFrame,
    id_columns: list[str],
) -> DataFrame:
    """Compute how overlaying the ``patch`` blocks on ``layer`` changes each flood whose zone has a patched cell.

    Returns the valid and wet cell counts before and after, and the ``newly_wet`` and ``newly_dry``
    counts, which both exclude cells that were NoData. New elevations are cast to the layer's cell
    type, as they would be when stored. Affected zones are determined from the patch alone, and the
    layer is read only for those zones.
    """
    patch_layer = Layer(layer.grid, patch.select(*layer.key, "cells"))
    affected_zones = (
        ShapeCoverage.of_zones(zones, patch_layer, stored_box_keys(zones, patch_layer))
        .cells()
        .select("zone_id")
        .distinct()
    )
    zones = materialize(
        zones.join(affected_zones.hint("merge"), "zone_id", "left_semi")
    )
    floods = salted_join(
        floods, zones.select("zone_id"), ["zone_id"], "left_semi", by=id_columns
    )
    layer = layer.in_tiles(box_keys(zones, layer))

    cell_type = layer.blocks.schema["cells"].dataType.elementType.simpleString()
    patch_blocks = patch.selectExpr(
        *layer.key, f"cast(cells AS array<{cell_type}>) AS patch"
    )
    combined_layer = Layer(
        layer.grid,
        layer.blocks.select(*layer.key, "cells").join(patch_blocks, layer.key, "full"),
    )
    thresholds = ThresholdQueries(
        floods.withColumn("cut", flood_threshold()), ["zone_id"], by=id_columns
    )
    # A patched cell yields two samples, its old and new elevation. It flips between wet and dry for
    # thresholds between the two, so it contributes +1 at the lower and -1 at the higher.
    samples = (
        explode_mask_positions(
            ShapeCoverage.of_zones(zones, combined_layer, floods).pieces(
                thresholds.lists, packs=thresholds.packs
            )
        )
        .withColumns(
            {
                "old": finite_or_null(expr("cells[place]")),
                "new": finite_or_null(expr("patch[place]")),
            }
        )
        .selectExpr("*", "explode(array(false, true)) AS is_new")
        .selectExpr("*", "if(is_new, new, old) AS elevation")
        .where("elevation IS NOT NULL")
    )
    counts = thresholds.tally(
        samples,
        patched="int(is_new)",
        before="int(NOT is_new)",
        after="int(is_new OR new IS NULL)",
        sunk="if(new < old, if(is_new, 1, -1), 0)",
        risen="if(new > old, if(is_new, -1, 1), 0)",
    )
    return counts.where("patched_total > 0").selectExpr(
        *id_columns,
        "before_total AS valid_before",
        "after_total AS valid_after",
        "before_below AS wet_before",
        "after_below AS wet_after",
        "sunk_below AS newly_wet",
        "risen_below AS newly_dry",
    )


def _count_cells_by_threshold(
    thresholds: ThresholdQueries, coverage: ShapeCoverage
) -> DataFrame:
    return thresholds.tally(
        coverage.ground(NO_THRESHOLD_SPLITS_BLOCK, thresholds.lists, thresholds.packs),
        cells="weight",
    )
