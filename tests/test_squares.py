"""Tests that the number of terrain squares a task holds on the heap does not grow with layer size."""

from spate.operators import drainage
from spate.operators.neighbourhoods import BlockHaloSquares
from spate.runtime import materialize


def make_sloping_blocks(spark, count: int):
    """Build a row of blocks that each slope down to the west, with a gap after each block."""
    cells_expr = "transform(sequence(0, 1023), place -> double(place % 32)) AS cells"
    return spark.range(count, numPartitions=1).selectExpr(
        "id * 2 AS block_col", "0L AS block_row", cells_expr
    )


def test_gather_uses_sort_aggregate_with_single_shuffle(spark, capsys):
    squares_df = BlockHaloSquares(side=2, halo=1).gather(make_sloping_blocks(spark, 3))
    squares_df.explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    assert plan.count("Exchange") == 1
    assert squares_df.columns == ["square_col", "square_row", "blocks"]
    actual_df = squares_df.selectExpr(
        "square_col", "square_row", "sort_array(blocks.block_col)"
    )
    assert sorted(actual_df.collect()) == [(0, 0, [0, 2]), (1, 0, [2, 4]), (2, 0, [4])]


def test_drainage_partition_count_scales_with_block_count(spark, settings, monkeypatch):
    settings("spark.sql.shuffle.partitions", 1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    partition_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        if "heights" in materialized_df.columns:
            partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(drainage, "materialize", spy_materialize)
    monkeypatch.setattr(drainage, "_BLOCKS_PER_TASK", 2, raising=False)
    cells_df = drainage.compute_height_above_drainage(
        make_sloping_blocks(spark, 6), square_blocks=1
    )
    assert partition_counts == [3, 3]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    actual = cells_df.select(
        "cell_col", "cell_row", "upstream_cells", "above_channel"
    ).collect()
    cols = [col for col in range(6 * 64) if col % 64 < 32]
    assert sorted(actual) == [
        (col, row, 32 - col % 32, col % 32) for col in cols for row in range(32)
    ]
