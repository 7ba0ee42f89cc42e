"""Test prefix sums across range partitions."""

from collections import Counter
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from spate.llm.ordering import with_prefix_sum
from tests.support.executed import collect_with_plan_metrics


def test_prefix_sum_matches_window_function_and_splits_skewed_group(spark, settings):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 7) AS kind", "id % 5 AS amount"
    )
    actual_df = with_prefix_sum(df, "before", "amount", ["id"], by=["kind"])
    expected_df = df.withColumn(
        "before",
        F.sum("amount").over(Window.partitionBy("kind").orderBy("id")) - col("amount"),
    )
    actual = actual_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected_df.collect())
    assert len({row.task for row in actual if row.kind is None}) > 3


def test_shuffles_once_into_balanced_range_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", "16")
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 5) AS key", "binary(string(id)) AS label", "id"
    )
    actual_df = with_prefix_sum(
        df, "before", "id", ["label"], by=["key"], total="whole"
    )
    actual, plan_nodes = collect_with_plan_metrics(
        actual_df.selectExpr("*", "spark_partition_id() AS task")
    )
    running_totals = Counter()
    for row in sorted(actual, key=lambda row: row.label):
        assert row.before == running_totals[row.key]
        running_totals[row.key] += row.id
    assert len(actual) == 30_000 and all(
        row.whole == running_totals[row.key] for row in actual
    )
    assert sum(
        node.rows for node in plan_nodes if node.name == "Exchange"
    ) < 1.02 * len(actual)
    assert max(Counter(row.task for row in actual).values()) < 1.5 * len(actual) / 16
