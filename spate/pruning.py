"""Build pushdown filters that limit a Parquet scan to the parts of a layer that queries need.

The requested blocks are covered by a bounded number of aligned squares. Each square is a contiguous
Z-order range, and the ranges separated by the smallest gaps are merged until few remain. These
become the scan filter, which lets the scan skip row groups between widely separated query regions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from spate.functions.zorder import z_key_scalar

# Approximate minimum number of blocks per row group. A scan skips whole row groups.
ROW_GROUP_BLOCKS = 1024

_MAX_SCAN_RANGES = 128


class BlockBounds(NamedTuple):
    """An inclusive bounding box in block coordinates, containing at most ``blocks`` blocks of one zoom level."""

    zoom: int
    blocks: int
    min_col: int
    min_row: int
    max_col: int
    max_row: int

    @classmethod
    def around(cls, boxes: Sequence[BlockBounds]) -> BlockBounds:
        """Return the bounding box enclosing ``boxes``, which must share a zoom level."""
        zooms, block_counts, min_cols, min_rows, max_cols, max_rows = zip(*boxes)
        return cls(
            zooms[0],
            sum(block_counts),
            min(min_cols),
            min(min_rows),
            max(max_cols),
            max(max_rows),
        )

    @property
    def z_range(self) -> tuple[int, int]:
        """The first and last Z-order keys within these bounds, which must not cross an axis."""
        return z_key_scalar(self.min_col, self.min_row), z_key_scalar(
            self.max_col, self.max_row
        )

    def squares(self, side: int) -> int:
        """Count the aligned squares, ``side`` blocks wide, that intersect these bounds."""
        left, top, right, bottom = (index // side for index in self[2:])
        return (right - left + 1) * (bottom - top + 1)

    def side_for(self, max_squares: int, side: int) -> int:
        """Double ``side`` until these bounds intersect at most ``max_squares`` squares (which must be at least 4)."""
        while self.squares(side) > max_squares:
            side *= 2
        return side

    def square(self, col: int, row: int, side: int) -> BlockBounds:
        """Clip these bounds to an aligned square that they intersect."""
        left = max(col * side, self.min_col)
        top = max(row * side, self.min_row)
        right = min((col + 1) * side - 1, self.max_col)
        bottom = min((row + 1) * side - 1, self.max_row)
        return BlockBounds(
            self.zoom, (right - left + 1) * (bottom - top + 1), left, top, right, bottom
        )

    def holds_block(self) -> str:
        """Return a SQL predicate matching blocks within these bounds, regardless of zoom level."""
        return (
            f"block_col >= {self.min_col} AND block_col <= {self.max_col}"
            f" AND block_row >= {self.min_row} AND block_row <= {self.max_row}"
        )


def group_by_z_order(
    squares: Iterable[BlockBounds], max_groups: int
) -> list[list[BlockBounds]]:
    """Sort one zoom level's squares in Z-order and split them at the widest gaps into at most ``max_groups`` groups."""
    ranges, sorted_squares = zip(
        *sorted((square.z_range, square) for square in squares)
    )
    running_max_ends = accumulate((last for _, last in ranges), max)
    gaps = {
        i: first - end - 1
        for i, ((first, _), end) in enumerate(zip(ranges[1:], running_max_ends), 1)
    }
    split_indices = sorted(
        (i for i, gap in gaps.items() if gap > 0), key=gaps.get, reverse=True
    )[: max_groups - 1]
    return [
        list(sorted_squares[start:stop])
        for start, stop in pairwise([0, *sorted(split_indices), len(sorted_squares)])
    ]


def build_scan_filter(
    squares: Sequence[BlockBounds],
    table_bounds: Sequence[BlockBounds],
    columns: Sequence[str],
) -> str:
    """Build a SQL filter that keeps every block in ``squares``, for a table with ``table_bounds`` and ``columns``.

    Tables with a ``z_key`` column are filtered by key range. Other tables are filtered by the bounding
    box of each range, which also skips row groups if neighbouring blocks were written together. The
    number of ranges per zoom level is capped at its number of row groups.
    """
    total_blocks = sum(box.blocks for box in table_bounds)
    zoom_filters = []
    for box in table_bounds:
        if zoom_squares := [square for square in squares if square.zoom == box.zoom]:
            max_ranges = (
                min(
                    box.blocks // ROW_GROUP_BLOCKS,
                    _MAX_SCAN_RANGES * box.blocks // total_blocks,
                )
                + 1
            )
            groups = group_by_z_order(zoom_squares, max_ranges)
            predicates = [f"zoom = {box.zoom}"] * ("zoom" in columns) + [
                BlockBounds.around(zoom_squares).holds_block()
            ]
            if "z_key" in columns:
                z_ranges = [
                    (group[0].z_range[0], max(square.z_range[1] for square in group))
                    for group in groups
                ]
                predicates.append(
                    " OR ".join(
                        f"z_key >= {first} AND z_key <= {last}"
                        for first, last in z_ranges
                    )
                )
            elif len(groups) > 1:
                predicates.append(
                    " OR ".join(
                        BlockBounds.around(group).holds_block() for group in groups
                    )
                )
            zoom_filters.append(
                " AND ".join(f"({predicate})" for predicate in predicates)
            )
    return " OR ".join(zoom_filters) or "false"
