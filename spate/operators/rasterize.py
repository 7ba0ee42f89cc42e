"""Scanline rasterization: find the cells whose centres lie inside each shape.

No point-in-polygon tests are needed. Edges are split into bands one block high and repartitioned by
shape and band, which distributes even a very large shape across many tasks. All later operations
group within a band, so no further shuffle is required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
)

from spate.grid import BLOCK_SIZE, BLOCK_BITS, BLOCK_KEY, Extent, Grid
from spate.operators.columns import named_aggregates, explode_range
from spate.operators.shapes import crossing_x_sql, edges
from spate.operators.skew import spread

# Every row updates every aggregate, so pack two mask lines per 64-bit word to halve the number of aggregates.
_WORD_INDICES = range(BLOCK_SIZE // 2)
# Lookup table of words with neither line, the first line, the second line or both lines fully set.
_FULL_LINE_MASKS_SQL = f"array(0L, {2**BLOCK_SIZE - 1}L, {-(2**BLOCK_SIZE)}L, -1L)"


def crossings(
    shapes: DataFrame, keys: list[str], grid: Grid, clip_extent: Extent | None = None
) -> DataFrame:
    """Return one row per edge and ``cell_row`` it crosses, partitioned by shape and band.

    ``first_col`` is the first column at or east of the crossing. ``clip_extent`` drops cell rows
    outside its y range and clamps crossings to its x range.
    """
    x_range = clip_extent and (clip_extent.xmin, clip_extent.xmax)
    y_range = clip_extent and (clip_extent.ymin, clip_extent.ymax)
    bands = (
        edges(shapes, keys, grid.epsg)
        .withColumns(
            {
                "first_row": grid.first_row_from(_clamp(col("north_y"), y_range)),
                "last_row": grid.first_row_from(_clamp(col("south_y"), y_range)) - 1,
            }
        )
        .withColumn(
            "block_row",
            explode_range(
                f"first_row >> {BLOCK_BITS}",
                f"if(first_row <= last_row, last_row >> {BLOCK_BITS}, NULL)",
            ),
        )
    )
    return (
        spread(bands, *keys, "block_row")
        .withColumn(
            "cell_row",
            explode_range(
                f"greatest(first_row, block_row * {BLOCK_SIZE})",
                f"least(last_row, (block_row + 1) * {BLOCK_SIZE} - 1)",
            ),
        )
        .withColumn("y", grid.centre_y(col("cell_row")))
        .withColumn(
            "first_col", grid.first_col_from(_clamp(expr(crossing_x_sql("y")), x_range))
        )
    )


def spans(
    shapes: DataFrame, keys: list[str], grid: Grid, clip_extent: Extent | None = None
) -> DataFrame:
    """Return the cell spans inside each polygon: ``keys``, ``block_row``, ``cell_row``, ``first_col``, ``last_col``.

    Overlapping polygons of the same shape produce overlapping spans. ``clip_extent`` excludes cells
    outside a bounding box, so only the part of a shape that overlaps the data adds to the cost.
    """
    # Each polygon crosses each row an even number of times, so odd-numbered crossings start a span.
    scan_window = Window.partitionBy(*keys, "block_row").orderBy(
        "polygon", "cell_row", "first_col"
    )
    return (
        crossings(shapes, keys, grid, clip_extent)
        .withColumns(
            {
                "nth": row_number().over(scan_window),
                "stop": lead("first_col").over(scan_window),
            }
        )
        .where("nth & 1 = 1 AND first_col < stop")
        .selectExpr(*keys, "block_row", "cell_row", "first_col", "stop - 1 AS last_col")
    )


def compute_disjoint_spans(shapes: DataFrame, keys: list[str], grid: Grid) -> DataFrame:
    """Return :func:`spans` with overlaps within each shape removed. Intended for counting cells, not locating them."""
    row_window = Window.partitionBy(*keys, "block_row", "cell_row").orderBy("first_col")
    last_covered_col = F.max("last_col").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = spans(shapes, keys, grid).withColumn(
        "first_col", greatest("first_col", last_covered_col + 1)
    )
    return trimmed.where("first_col <= last_col")


def rasterize(
    shapes: DataFrame, keys: list[str], grid: Grid, clip_extent: Extent | None = None
) -> DataFrame:
    """Return ``keys``, ``block_col``, ``block_row`` and ``mask`` for each shape and block in which it covers cells.

    Under the even-odd rule, a crossing flips all cells east of it. Only blocks that contain a crossing
    are built line by line. Between two such blocks, each line is entirely inside or entirely outside,
    which is tracked with a running XOR per band. Per-line work therefore scales with the perimeter,
    and an interior block costs a single row.
    """
    flips = crossings(shapes, keys, grid, clip_extent).selectExpr(
        *keys,
        "polygon",
        f"first_col >> {BLOCK_BITS} AS block_col",
        "block_row",
        f"int(cell_row & {BLOCK_SIZE - 1}) AS line",
        f"shiftleft(-1, int(first_col & {BLOCK_SIZE - 1})) AS bits",
    )
    boundary_blocks = _aggregate_flips_to_words(flips, [*keys, "polygon"])
    # Each polygon flips each line an even number of times, so the running XOR resets before the next polygon.
    band_window = Window.partitionBy(*keys, "block_row").orderBy("polygon", "block_col")
    inside_bits = bit_xor("flipped").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = boundary_blocks.withColumns(
        {"inside": inside_bits, "next_col": lead("block_col").over(band_window)}
    )
    blocks = runs.withColumn(
        "col", explode_range("block_col", "if(inside = 0, block_col, next_col - 1)")
    ).selectExpr(
        *keys,
        "col AS block_col",
        "block_row",
        "if(col = block_col, words, NULL) AS words",
        "if(col = block_col, inside ^ flipped, inside) AS entering",
    )
    fill_exprs = [
        f"{_FULL_LINE_MASKS_SQL}[shiftright(entering, {2 * word}) & 3]"
        for word in _WORD_INDICES
    ]
    word_exprs = [
        f"bit_or(coalesce(words[{word}], 0L) ^ {fill_exprs[word]})"
        for word in _WORD_INDICES
    ]
    merged = blocks.groupBy(*keys, *BLOCK_KEY).agg(
        *named_aggregates(words=f"array({', '.join(word_exprs)})")
    )
    return _words_to_masks(
        merged.where(f"words != array_repeat(0L, {len(_WORD_INDICES)})"), keys
    )


def union_masks(shape_masks: DataFrame, keys: list[str]) -> DataFrame:
    """Return the union of all masks for each ``keys`` and block.

    Masks are partially aggregated before the shuffle, so blocks with many masks remain cheap.
    """
    lines_sql = ", ".join(f"bit_or(mask[{line}])" for line in range(BLOCK_SIZE))
    return shape_masks.groupBy(*keys, *BLOCK_KEY).agg(
        *named_aggregates(mask=f"array({lines_sql})")
    )


def _aggregate_flips_to_words(flips: DataFrame, keys: list[str]) -> DataFrame:
    """XOR the flips for each ``keys`` and block into packed ``words`` and a per-line parity bitmask, ``flipped``."""
    packed_bits_sql = (
        f"shiftleft(bits & {2**BLOCK_SIZE - 1}, (line & 1) * {BLOCK_SIZE}) AS bits"
    )
    words_sql = ", ".join(
        f"bit_xor(if(shiftright(line, 1) = {word}, bits, 0L))" for word in _WORD_INDICES
    )
    return (
        flips.selectExpr(*keys, *BLOCK_KEY, "line", packed_bits_sql)
        .groupBy(*keys, *BLOCK_KEY)
        .agg(
            *named_aggregates(
                words=f"array({words_sql})", flipped="bit_xor(shiftleft(1, line))"
            )
        )
    )


def _words_to_masks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    halves = [
        half
        for word in _WORD_INDICES
        for half in (f"shiftleft(words[{word}], {BLOCK_SIZE})", f"words[{word}]")
    ]
    lines_sql = ", ".join(f"int(shiftright({half}, {BLOCK_SIZE}))" for half in halves)
    return blocks.selectExpr(*keys, *BLOCK_KEY, f"array({lines_sql}) AS mask")


def _clamp(value: Column, bounds: tuple | None) -> Column:
    if bounds is None:
        return value
    low, high = bounds
    return least(greatest(value, lit(low)), lit(high))
