"""Test that broadcast and salted lookup joins return the same rows and that salting reduces skew."""

import re

import pytest
from pyspark.sql import functions as F

from gravamen.operators import joins
from gravamen.operators.joins import lookup_join, measure_size
from tests.support import get_physical_plan, collect_sorted


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame (1/3 one hot key, 1/3 null keys) and a lookup table of even keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN CAST(id AS STRING) END AS key"
    df = session.range(30_000, numPartitions=64).selectExpr("id", key_expr)
    return df, session.range(0, 30_000, 2).selectExpr(
        "CAST(id AS STRING) AS key", "-id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_joins_match_plain_join(sides, how, monkeypatch):
    df, lookup_df = sides
    broadcast_df = lookup_join(df, lookup_df, "key", how)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    salted_df = lookup_join(df, lookup_df, "key", how)
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "SortMergeJoin" in get_physical_plan(salted_df)
    assert not re.search(
        r"BroadcastExchange\nInput.*value", get_physical_plan(salted_df)
    )
    assert (
        collect_sorted(broadcast_df)
        == collect_sorted(salted_df)
        == collect_sorted(df.join(lookup_df, "key", how))
    )


def test_join_without_hot_keys_does_not_duplicate_rows(sides, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    _, lookup_df = sides
    assert collect_sorted(
        lookup_join(lookup_df.select("key"), lookup_df, "key")
    ) == collect_sorted(lookup_df)


def test_salting_spreads_hot_keys_across_partitions(sides, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    joined_df = lookup_join(*sides, "key", "left").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(count for _, count in collect_sorted(joined_df.groupBy("task").count()))
        < 7_500
    )


def test_all_hot_keys_are_salted_regardless_of_key_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    keys_df = session.range(200_000).selectExpr("IF(id < 180000, id % 300, id) AS key")
    # A shuffle partition averages 200 rows, and each hot key has 600.
    assert collect_sorted(joins.compute_salt_counts(keys_df)) == [
        (key, 12) for key in range(300)
    ]


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    wide_df = spark.range(100).selectExpr("repeat(CAST(id AS STRING), 1000000) AS text")
    assert (
        measure_size(wide_df).rows == 100 and not measure_size(wide_df).fits_broadcast
    )
    assert measure_size(wide_df.limit(0)).fits_broadcast
