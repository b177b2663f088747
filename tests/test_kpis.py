"""Test the eight KPIs and the dashboard against hand-computed results for twelve events."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clicktide.functions.time import DAY, HOUR, MINUTE, WEEK
from clicktide.maintenance.backfill import backfill
from clicktide.operators import dashboard, kpis
from clicktide.operators.ranking import top_n
from clicktide.sinks.results import (
    ACTIVE_USERS,
    AVERAGE,
    CATEGORY,
    EVENT_RATE,
    FUNNEL,
    ITEM,
    REVENUE,
    USER,
)
from clicktide.sinks.store import ResultStore
from clicktide.streaming.kpis import BATCH, KpiSettings, to_batch_scope, start_kpis
from tests.comparing import assert_rows_equal
from tests.made_up import GOLDEN_EVENTS, at, event, create_dataframe
from tests.streams import parametrize_run_modes, StreamHarness

GOLDEN_BATCHES = [GOLDEN_EVENTS[:6], GOLDEN_EVENTS[6:]]

EXPECTED_CUMULATIVE = {
    ITEM: [("A", 3, 1, 6), ("B", 1, 1, 3), ("C", 1, 1, 2), ("D", 1, 1, 1)],
    USER: [("u1", 6), ("u2", 2), ("u3", 3), ("u4", 1)],
    AVERAGE: [("global", 3.0)],
    FUNNEL: [
        ("A", 3, 1, 1, 1, 1 / 3, 1.0),
        ("B", 2, 1, 0, 0, 0.5, 0.0),
        ("C", 0, 0, 0, 2, None, None),
        ("D", 0, 0, 0, 0, None, None),
    ],
    ACTIVE_USERS: [(at(0), 4), (at(300), 1)],
    REVENUE: [(at(0), 15.15), (at(60), 5.05)],
    CATEGORY: [("books", 1, 10.10), ("games", 2, 10.10)],
    EVENT_RATE: [
        (at(0), 3),
        (at(1), 2),
        *((at(s), 1) for s in (10, 30, 40, 59, 60, 299, 300)),
    ],
}

# The last column is the ID of the micro-batch that wrote the row.
EXPECTED_PER_BATCH = {
    ITEM: [("A", 3, 3, 3, 1), ("B", 1, 1, 2, 1), ("C", 1, 1, 2, 1), ("D", 1, 1, 1, 1)],
    USER: [("u1", 2, 1), ("u2", 1, 1), ("u3", 2, 1), ("u4", 1, 1)],
    AVERAGE: [("global", 1.5, 1)],
    FUNNEL: [
        ("A", 1, 0, 0, 0, 0.0, None, 1),
        ("B", 1, 1, 0, 0, 1.0, 0.0, 1),
        ("C", 0, 0, 0, 2, None, None, 1),
        ("D", 0, 0, 0, 0, None, None, 1),
    ],
    ACTIVE_USERS: [(at(0), 3, 0), (at(0), 4, 1), (at(300), 1, 1)],
    REVENUE: [(at(0), 10.10, 0), (at(0), 15.15, 1), (at(60), 5.05, 1)],
    CATEGORY: [("books", 1, 10.10, 0), ("games", 2, 10.10, 1)],
    EVENT_RATE: [
        *[(at(0), 2, 0), (at(1), 2, 0), (at(10), 1, 0), (at(30), 1, 0), (at(0), 3, 1)],
        *((at(s), 1, 1) for s in (40, 59, 60, 299, 300)),
    ],
}


def test_backfill(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    backfill(
        create_dataframe(
            spark, [event(9999, "purchase", "gone", "gone", category="gone")]
        ),
        store,
    )
    backfill(create_dataframe(spark, GOLDEN_EVENTS), store)
    for result, expected in EXPECTED_CUMULATIVE.items():
        assert_rows_equal(store.read(result), expected)


@parametrize_run_modes
def test_stream_in_cumulative_scope(spark, few_partitions, tmp_path, run):
    harness = StreamHarness(spark, tmp_path)
    run(
        harness,
        GOLDEN_BATCHES,
        lambda runner, df: start_kpis(runner, df, harness.store),
    )
    for result, expected in EXPECTED_CUMULATIVE.items():
        assert_rows_equal(harness.store.read(result), expected)


@parametrize_run_modes
def test_stream_in_batch_scope(spark, few_partitions, tmp_path, run):
    harness = StreamHarness(spark, tmp_path)
    settings = KpiSettings(scope=BATCH)
    run(
        harness,
        GOLDEN_BATCHES,
        lambda runner, df: start_kpis(runner, df, harness.store, settings),
    )
    for result, expected in EXPECTED_PER_BATCH.items():
        assert_rows_equal(harness.store.read(to_batch_scope(result)), expected)


def test_custom_funnel_stages_and_window_size(spark):
    events_df = create_dataframe(spark, GOLDEN_EVENTS)
    funnel_df = kpis.item_funnel(events_df, ("click", "add_to_cart", "share")).filter(
        "item_id = 'A'"
    )
    assert_rows_equal(funnel_df, [("A", 1, 1, 0, 1.0, 0.0)])
    assert_rows_equal(
        kpis.event_rate(events_df, 5 * MINUTE), [(at(0), 11), (at(300), 1)]
    )


def test_top_categories_breaks_ties_by_ascending_key(spark):
    top_df = dashboard.top_categories(
        kpis.category_sales(create_dataframe(spark, GOLDEN_EVENTS)), n=1
    )
    assert_rows_equal(
        top_df, [(1, "books", False, 10.10, 0.5), (2, "Other", True, 10.10, 0.5)]
    )


def test_top_n_distinguishes_other_bucket_from_key_named_other(spark):
    df = spark.sql("VALUES ('Other', 9), ('b', 4), ('c', 3), (null, 99)").toDF(
        "key", "n"
    )
    assert_rows_equal(
        top_n(df, "key", "n", 1, F.max), [(1, "Other", False, 9), (2, "Other", True, 4)]
    )
    assert_rows_equal(top_n(df, "key", "n", 1, other=False), [(1, "Other", False, 9)])
    assert top_n(df, "key", "n", 3).filter("is_other").isEmpty()


def test_time_range_bounds_are_inclusive(spark):
    windows_df = kpis.active_users(create_dataframe(spark, GOLDEN_EVENTS), exact=True)
    in_range_df = dashboard.active_users_histogram(
        windows_df, at(300), 5 * MINUTE, HOUR
    )
    out_of_range_df = dashboard.active_users_histogram(
        windows_df, at(299), timedelta(seconds=298)
    )
    assert_rows_equal(in_range_df, [(at(0), 5)])
    assert_rows_equal(out_of_range_df, [])


@pytest.mark.parametrize(
    "lookback, interval",
    [
        (500 * MINUTE, 5 * MINUTE),
        (501 * MINUTE, 30 * MINUTE),
        (WEEK, 3 * HOUR),
        (10_000 * DAY, 30 * DAY),
    ],
)
def test_auto_interval_scales_with_lookback(lookback, interval):
    assert dashboard.auto_interval(lookback) == interval
