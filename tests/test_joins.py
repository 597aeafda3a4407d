"""Tests for correctness and skew handling in the join and row-numbering helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators import joins
from skyledger.operators.relational import number_rows
from skyledger.session import materialize, session_setting
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan

ROW_COUNT = 60_000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one join key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 50 != 1 THEN string(id % 999) END AS key"
    return materialize(
        spark.range(ROW_COUNT).selectExpr(key_expr, "id % 731 AS day"), "skewed"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), *((str(n), n) for n in range(900))]
    return spark.createDataFrame(rows, "key string, value int")


@pytest.fixture(params=[joins.join_lookup, joins.salted_join])
def join(request, spark):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        yield request.param


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(join, skewed, lookup, how):
    joined_df = join(skewed, lookup, ["key"], ["day"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_hash_join_uses_lookup_as_build_side(skewed, lookup):
    plan = get_physical_plan(joins.join_lookup(skewed, lookup, ["key"], ["day"]))
    assert "ShuffledHashJoin Inner BuildRight" in plan


def test_hot_key_is_distributed_across_partitions(spark, join, skewed, lookup):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join(skewed, lookup, ["key"], ["day"], "left_semi").filter(
            "key = 'hot'"
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 3
        and max(count for _, count in partition_counts) < ROW_COUNT / 4
    )


def test_salted_join_handles_unskewed_and_empty_input(join, skewed, lookup):
    for df in (skewed.filter("key != 'hot'"), skewed.filter("key = 'absent'")):
        assert (
            join(df, lookup, ["key"], ["day"]).count() == df.join(lookup, "key").count()
        )


def test_group_totals_match_window_aggregation(skewed):
    totals_df = joins.with_group_totals(
        skewed, ["key"], ["day"], F.col("n") > 29, n=F.count("*")
    )
    windowed_df = skewed.dropna().selectExpr(
        "*", "count(*) OVER (PARTITION BY key) AS n"
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        windowed_df.filter("n > 29")
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    filtered_rows = collect_sorted_rows(
        df.filter(joins.build_bloom_filter(df.filter("nvl(key, 0) < 500"), ["key"]))
    )
    assert {(key or None,) for key in range(500)} <= set(filtered_rows) and len(
        filtered_rows
    ) < 700
    assert df.filter(joins.build_bloom_filter(df.limit(0), ["key"])).isEmpty()


def test_row_numbers_are_globally_ordered_across_partitions(spark):
    unsorted_df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered_df = number_rows(unsorted_df, ["value"], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (value, value + 1) for value in range(5000)
    ]
    assert number_rows(unsorted_df.limit(0), ["value"], "place").isEmpty()


def test_sized_bloom_filter_stays_selective_with_many_keys(spark):
    df = spark.range(900_000).toDF("key")
    filtered_df = df.filter(
        joins.build_sized_bloom_filter(df.filter("key < 300000"), ["key"])
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(key < 300000)", "count_if(key >= 300000)"
    ).first()
    assert true_positives == 300_000 and false_positives < 40_000
