"""Tests that the skew helpers match plain joins and windows and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    nullif,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    unix_seconds,
)

from clicktide.functions.time import SECOND
from clicktide.operators import skew
from clicktide.workspace import materialize
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.sessions import LARGE_DATA_CONF, settings

NUM_ROWS = 6000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows have the key ``hot``."""
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 997)) as key",
        "hash(id) % 50 as value",
        "timestamp_seconds(hash(id) % 300) as time",
    )


@pytest.fixture
def dimension(spark):
    return spark.range(500).selectExpr(
        "if(id = 0, 'hot', string(id)) as key", "-id as detail"
    )


def test_dimension_is_broadcast_only_if_measured_size_fits_threshold(
    spark, facts, dimension, capsys
):
    assert skew.Lookup.measure(facts, dimension, ["key"]).broadcast
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert skew.fits_broadcast(dimension)
        # A few kilobytes on disk, but a megabyte in memory.
        large_dimension_df = materialize(
            dimension.withColumn("text", repeat(lit("x"), 2000)).coalesce(1)
        )
        skew.join_dimension(facts, large_dimension_df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_across_partitions(
    as_if_large, facts, dimension, how
):
    facts = facts.withColumn("key", nullif("key", lit("1")))
    joined_df = skew.join_dimension(facts, dimension, ["key"], how)
    assert_rows_equal(joined_df, collect_sorted_rows(facts.join(dimension, "key", how)))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("detail")
    )
    assert max(row[1] for row in partition_counts_df.collect()) < NUM_ROWS / 4


def test_prefilter_keeps_all_matching_rows(spark, facts, dimension):
    expected_rows = collect_sorted_rows(
        facts.join(dimension, "key", "left_semi").select("id")
    )
    assert_rows_equal(
        skew.prefilter_by_keys(facts, dimension, ["key"]).select("id"), expected_rows
    )
    with settings(spark, LARGE_DATA_CONF):
        assert skew.prefilter_by_keys(facts, dimension, ["key"]).count() == NUM_ROWS


@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_group_values_match_window_aggregate(as_if_large, facts, combine):
    actual_df = skew.with_group_value(facts, "key", "all", combine, col("value"), "id")
    expected_df = facts.withColumn(
        "all", combine("value").over(Window.partitionBy("key"))
    )
    assert_rows_equal(
        actual_df.select("id", "all"),
        collect_sorted_rows(expected_df.select("id", "all")),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sums_match_window_aggregate(as_if_large, facts, keys):
    order = [col("value").desc(), col("id")]
    actual_df = skew.with_running_sums(
        facts, keys, order, {"n": lit(1), "sum": col("value")}
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    expected_df = facts.select(
        "*", row_number().over(window), F.sum("value").over(window)
    )
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("block", [4 * SECOND, 60 * SECOND])
def test_bounded_window_includes_rows_across_block_boundaries(facts, block):
    def build_window_columns(window):
        return {
            "sum": F.sum("value").over(
                window.orderBy(unix_seconds("time")).rangeBetween(-9, 5)
            )
        }

    actual_df = skew.with_bounded_window_columns(
        facts, "key", "time", build_window_columns, block, 9 * SECOND, 5 * SECOND
    )
    assert_rows_equal(
        actual_df,
        collect_sorted_rows(
            facts.withColumns(build_window_columns(Window.partitionBy("key")))
        ),
    )


def test_burst_within_lookback_is_distributed_across_partitions(as_if_large, facts):
    order = ["time", "id"]
    actual_df = skew.with_preceding_max(
        facts, "key", order, "last", struct(*order), 300 * SECOND
    )
    previous_id = lag("id").over(Window.partitionBy("key").orderBy(*order))
    assert_rows_equal(
        actual_df.selectExpr("id", "last.id as last"),
        collect_sorted_rows(facts.select("id", previous_id)),
    )
    partition_counts_df = (
        actual_df.filter("key = 'hot'").groupBy(spark_partition_id()).agg(count("last"))
    )
    assert max(row[1] for row in partition_counts_df.collect()) < NUM_ROWS / 12


def test_explode_sequence_generates_large_ranges_without_gaps(spark):
    upper_bounds_df = spark.sql("VALUES (1L), (100000L), (250001L)").toDF("last")
    sequences = skew.explode_sequence(upper_bounds_df, "n", col("last")).groupBy("last")
    assert_rows_equal(
        sequences.agg(F.min("n"), F.max("n"), count("n"), count_distinct("n")),
        [(last, 1, last, last, last) for last in (1, 100_000, 250_001)],
    )
