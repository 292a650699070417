"""Tests that query plans scale to large, skewed data, which small result checks cannot verify."""

import re

import pytest
from pyspark.sql import functions as F
from peerlake.operators.joins import lookup, deduplicate_against_history, salted_lookup
from peerlake.session import session_settings
from tests.row_by_row import load
from tests.support import assert_same_rows, get_query_plan, to_tuples


def test_lookup_enables_skew_join_between_aggregations(spark):
    skewed_df = spark.range(300_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "sha1(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()

    def get_final_plan(joined_df):
        result = joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
        result.collect()
        return get_query_plan(result)

    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    }
    with session_settings(spark, settings):
        assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in get_final_plan(lookup(skewed_df, counts_df, "key"))


@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_rejects_mismatched_join_key_types(spark, join):
    with pytest.raises(TypeError, match="int"):
        join(spark.range(3).selectExpr("int(id)"), spark.range(3), "id")


def test_salted_lookup_distributes_hot_and_null_keys_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "40"}):
        joined_df = salted_lookup(skewed_df, lookup_df, "key", "left")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        partition_sizes = dict(
            to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
        )
    assert max(partition_sizes.values()) < 30_000 / 10


def test_deduplicating_old_redelivered_id_does_not_shuffle_history(spark):
    history = spark.range(1_000_000)
    batch = spark.range(1_000_000, 1_100_000).union(spark.range(1))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        deduplicated_df = deduplicate_against_history(batch, history, "id")
        assert re.search(
            "BroadcastHashJoin .*LeftSemi", get_query_plan(deduplicated_df)
        )
        assert deduplicated_df.count() == 100_000
