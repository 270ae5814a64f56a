import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.comparing import assert_same_rows
from tierwise.operators import lookups


@pytest.fixture(autouse=True)
def low_limits(monkeypatch, configure, many_partitions):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 5000)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 200)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, text_length, is_broadcast
):
    lookup_df = spark.range(10).withColumn("text", lit("x" * text_length))
    joined_df = lookups.look_up(spark.range(10), lookup_df, ["id"])
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("SortMergeJoin" not in plan) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_and_null_keys_are_spread_across_partitions(spark, how):
    remainder = col("id") % 3
    join_key = when(remainder == 0, 1).when(remainder == 1, col("id"))
    facts_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = lookups.look_up(facts_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark):
    facts_df = spark.range(0, 30_000, 1, 30).select((col("id") * 0).alias("key"))
    joined_df = lookups.look_up(facts_df, spark.range(1000).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2 == 15_000
