"""Tests for approximate plans: exact columns must match and estimates stay within error bounds."""

import math
import random

import pytest
from pyspark.sql.functions import col

from clicktide.operators import kpis, reach
from clicktide.operators.frames import create_empty_df
from clicktide.plans import audience, history_kpis, quality, replays, sql, topic_streams
from clicktide.streaming.leaderboards import HEAVY_HITTERS, merge_counters
from tests.comparing import (
    assert_rows_equal,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
)


def query_expected_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return sort_rows(connection.sql(query).fetchall())


def assert_close(estimates, exact, abs_tol, rel_tol):
    """Assert that keys match and the last column is within ``abs_tol + rel_tol * exact``."""
    estimates, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimates, exact)
    )
    assert estimates.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= abs_tol + rel_tol * value, key


@pytest.mark.parametrize(
    "plan, events",
    [
        (history_kpis.active_users_approx, sql.HISTORY),
        (topic_streams.stream_active_users, sql.TOPIC),
    ],
    ids=["table", "stream"],
)
def test_active_users(spark, data_dir, plan, events):
    exact = query_expected_rows(
        data_dir, f"WITH {events}, {sql.KPIS} FROM active_users_kpi"
    )
    assert_close(collect_sorted_rows(plan(spark, data_dir)), exact, 1, 0.1)


def test_kpi_service_matches_topic_backfill(spark, data_dir):
    stored_df = topic_streams.kpi_service(spark, data_dir)
    exact = query_expected_rows(
        data_dir, history_kpis.KPI_BACKFILL_SQL.replace(sql.HISTORY, sql.TOPIC)
    )
    assert_rows_equal(
        stored_df.filter("kpi != 'active_users'"),
        [(*row, None) for row in exact if row[0] != "active_users"],
    )
    assert_close(
        collect_sorted_rows(
            stored_df.filter("kpi = 'active_users' and amount is null").drop("amount")
        ),
        [row for row in exact if row[0] == "active_users"],
        1,
        0.1,
    )


def test_revision_log(spark, data_dir):
    log_df = replays.window_revision_log(spark, data_dir)

    def query_revisions(kpi, agg_expr, window_size, source="e"):
        return query_expected_rows(
            data_dir,
            f"""
            WITH {sql.HISTORY}, p AS (FROM e WHERE interaction_type = 'purchase'),
                 kept AS {sql.on_time_rows(window_size, source)}
            SELECT '{kpi}', make_timestamp(r.w), r.batch_no, {agg_expr}
            FROM (SELECT DISTINCT w, batch_no FROM kept) r
            JOIN kept ON kept.w = r.w AND kept.batch_no <= r.batch_no GROUP BY ALL""",
        )

    exact = query_revisions("rps", "count(*)", sql.SECOND)
    exact += query_revisions("revenue", "sum(price_usd)", sql.MINUTE, "p")
    assert_rows_equal(
        log_df.filter("kpi != 'active_users'"), [(*row, None) for row in exact]
    )
    assert_close(
        collect_sorted_rows(
            log_df.filter("kpi = 'active_users' and amount is null").drop("amount")
        ),
        query_revisions("active_users", "count(DISTINCT user_id)", 5 * sql.MINUTE),
        1,
        0.1,
    )


def test_reach(spark, data_dir):
    exact = query_expected_rows(
        data_dir,
        f"""
        WITH {sql.HISTORY}, known AS (FROM e WHERE COLUMNS('^(t|user_id|category)$') IS NOT NULL)
        SELECT 'day', {sql.date_of()}, category, count(DISTINCT user_id) FROM known GROUP BY ALL
        UNION ALL
        SELECT 'week', {sql.monday_of()}, category, count(DISTINCT user_id) FROM known GROUP BY ALL
        UNION ALL
        SELECT 'all', min({sql.date_of()}), category, count(DISTINCT user_id)
        FROM known GROUP BY ALL
        """,
    )
    assert_close(
        collect_sorted_rows(audience.reach_rollup(spark, data_dir)), exact, 2, 0.08
    )


def test_audience_overlap(spark, data_dir):
    audiences = {}
    for category, user in query_expected_rows(
        data_dir,
        "SELECT c.category, user_id FROM interactions JOIN item_catalog c USING (item_id)",
    ):
        if category is not None and user is not None:
            audiences.setdefault(category, set()).add(user)
    pairs = collect_sorted_rows(audience.audience_overlap(spark, data_dir))
    expected = sorted((a, b) for a in audiences for b in audiences if a < b)
    assert [row[:2] for row in pairs] == expected
    for a, b, union_size, intersection_size in pairs:
        tolerance = 2 + 0.05 * len(audiences[a] | audiences[b])
        assert abs(union_size - len(audiences[a] | audiences[b])) <= tolerance
        assert abs(intersection_size - len(audiences[a] & audiences[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_sketches_stay_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "string(id % 450000) as user_id",
        "string(id div 300000) as item_id",
        "'all' as category",
        "timestamp_seconds(id div 300000 * 86400) as event_time",
    )
    catalog_df = spark.range(2).selectExpr(
        "string(id) as item_id", "string(id) as category"
    )

    ((_, _, union_size, intersection_size),) = collect_sorted_rows(
        reach.audience_overlap(events_df, catalog_df)
    )
    assert union_size == pytest.approx(450_000, rel=0.05)
    assert intersection_size == pytest.approx(150_000, abs=0.05 * 450_000)
    reach_counts = [
        row[-1]
        for row in collect_sorted_rows(
            reach.reach_by_period(reach.daily_audiences(events_df))
        )
    ]
    assert reach_counts == pytest.approx([450_000, 300_000, 300_000, 450_000], rel=0.08)
    active_counts = [
        row[-1] for row in collect_sorted_rows(kpis.active_users(events_df))
    ]
    assert active_counts == pytest.approx([300_000, 300_000], rel=0.1)


def test_delay_quantiles(spark, data_dir):
    daily_delays = query_expected_rows(
        data_dir,
        f"""WITH {sql.HISTORY}
        SELECT {sql.date_of("arrived")}, list((arrived - t) / 1e6 ORDER BY arrived - t)
        FROM e WHERE t IS NOT NULL GROUP BY 1""",
    )
    report = collect_sorted_rows(quality.arrival_delay_quantiles(spark, data_dir))
    for (day, delays), (date, event_count, on_time_ratio, *quantiles) in zip(
        daily_delays, report, strict=True
    ):
        assert (date, event_count) == (day, len(delays))
        assert on_time_ratio == pytest.approx(
            sum(delay <= 60 for delay in delays) / event_count
        )
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.001) * event_count), 1)
            max_rank = min(math.ceil((q + 0.001) * event_count) + 1, event_count)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


def test_heavy_hitters(spark, data_dir):
    query = "SELECT item_id, count(*) FROM e WHERE item_id NOT NULL GROUP BY 1"
    counts = dict(query_expected_rows(data_dir, f"WITH {sql.TOPIC} {query}"))
    total = sum(counts.values())
    heavy_hitters = collect_sorted_rows(
        topic_streams.stream_heavy_hitters(spark, data_dir)
    )
    assert {row[0] for row in heavy_hitters} >= {
        k for k, n in counts.items() if n >= 0.005 * total
    }
    for item, estimated_count, total_events in heavy_hitters:
        assert total_events == total
        assert counts[item] >= 0.004 * total
        assert abs(estimated_count - counts[item]) <= 0.001 * total


def test_merge_counters_respects_capacity_and_error_bound(spark):
    rng, capacity = random.Random(3), 8
    counters_df, exact = create_empty_df(spark, HEAVY_HITTERS.columns), {}
    for batch in range(6):
        counts = {f"rare{rng.randrange(500)}": rng.randint(1, 12) for _ in range(30)}
        counts |= {"steady": 60, f"burst{batch}": 90}
        for item, event_count in counts.items():
            exact[item] = exact.get(item, 0) + event_count
        batch_df = spark.createDataFrame(
            counts.items(), "item_id string, events bigint"
        )
        summary = merge_counters(counters_df, batch_df, capacity).toArrow()
        counters_df = spark.createDataFrame(summary)

        total, estimates = sum(exact.values()), {
            row[0]: row[1] for row in collect_sorted_rows(counters_df)
        }
        assert len(estimates) <= capacity
        assert counters_df.filter(col("total_events") != total).isEmpty()
        assert all(
            0 <= n - estimates.get(item, 0) <= total / capacity
            for item, n in exact.items()
        )
