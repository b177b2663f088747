"""Tests for streaming jobs that maintain state across micro-batches."""

import random
from collections import Counter

import pytest

from clicktide.operators.codec import decode_events, decode_purchases
from clicktide.plans import replays, session_streams
from clicktide.schema import CATALOG_SCHEMA, MESSAGE_SCHEMA
from clicktide.sinks.results import CATEGORY
from clicktide.sinks.store import ResultTable
from clicktide.streaming import leaderboards, outcomes, sales, visits
from clicktide.streaming.closed_windows import CLOSED_WINDOWS, start_closed_windows
from clicktide.streaming.landing import read_landed, start_landing
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.made_up import at, event, create_dataframe, message
from tests.streams import parametrize_run_modes, StreamHarness

pytestmark = pytest.mark.usefixtures("few_partitions")


def to_message_batches(batches):
    offsets = iter(range(1000))
    return [[message(row, next(offsets)) for row in rows] for rows in batches]


@parametrize_run_modes
def test_landing_writes_each_message_once_to_its_date_partition(spark, tmp_path, run):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)
    landing_dir = tmp_path / "landed"

    def start(runner, messages):
        start_landing(runner, decode_events(messages), str(landing_dir))

    run(
        harness,
        to_message_batches([[event(0), event(86400)], [event(None), event(-1)]]),
        start,
    )
    assert_rows_equal(
        read_landed(spark, str(landing_dir)).selectExpr(
            "msg_offset", "string(event_date)"
        ),
        [(0, "2024-01-01"), (1, "2024-01-02"), (2, None), (3, "2023-12-31")],
    )
    assert len(list(landing_dir.glob("*/event_date=2023-12-31"))) == 1
    assert_rows_equal(
        read_landed(spark, str(landing_dir), at(86400).date()).select("msg_offset"),
        [(1,)],
    )


@parametrize_run_modes
def test_purchases_are_deduplicated_regardless_of_lateness(spark, tmp_path, run):
    def make_purchase(time, event_id, price, category="books"):
        return event(
            time, "purchase", price=price, event_id=event_id, category=category
        )

    batches = [
        [
            make_purchase(5, "1", "9.00"),
            make_purchase(0, "1", "1.00"),
            make_purchase(6, None, "0.10"),
        ],
        [
            make_purchase(9e6, "1", "7.00", "toys"),
            make_purchase(9e6, None, "0.10"),
            make_purchase(9e6, "2", None),
        ],
    ]
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)
    table = harness.store.table(CATEGORY)

    def start(runner, messages):
        sales.start_deduplicated_sales(runner, decode_purchases(messages), table)

    run(harness, to_message_batches(batches), start)
    assert_rows_equal(table.read(), [("books", 4, 1.20)])
    harness.checkpoints = str(tmp_path / "another")
    with pytest.raises(ValueError, match="not written from this checkpoint"):
        harness.resume(start)


@parametrize_run_modes
def test_catalog_sales_accumulate_across_batches(spark, tmp_path, run):
    catalog_df = create_dataframe(
        spark, [event(item="A", price="3.00", category="toys")], CATALOG_SCHEMA
    )
    batches = [
        [event(0, "purchase")],
        [event(9, "purchase"), event(9, "purchase", item="gone")],
    ]
    harness = StreamHarness(spark, tmp_path)
    table = harness.store.table(sales.CATALOG_SALES)
    run(
        harness,
        batches,
        lambda runner, events: sales.start_catalog_sales(
            runner, events, catalog_df, table
        ),
    )
    assert_rows_equal(
        table.read(), [(at(0), "toys", 2, 2.0, 4.0), (at(0), "unknown", 1, 1.0, 0.0)]
    )


@parametrize_run_modes
def test_item_outside_top_n_can_later_rank_first(spark, tmp_path, run):
    batches = [
        [event(1, item=item) for item in items] for items in ("AAABBCCD", "DDDE")
    ]
    harness = StreamHarness(spark, tmp_path)
    table = harness.store.table(leaderboards.TRENDING)
    run(
        harness,
        batches,
        lambda runner, events: leaderboards.start_trending_items(runner, events, table),
    )
    top_items = [(1, "D", 4), (2, "A", 3), (3, "B", 2)]
    assert_rows_equal(
        table.read(), [(at(-900 * n), *entry) for n in range(4) for entry in top_items]
    )


@parametrize_run_modes
def test_heavy_hitters_are_found_with_bounded_counters(spark, tmp_path, run):
    rng = random.Random(2)
    min_share = 0.2
    max_counters = 20
    batches = [
        [
            event(item=item)
            for item in [
                *frequent_items,
                *(str(rng.randrange(300)) for _ in range(120)),
            ]
        ]
        for frequent_items in (
            ["fading"] * 50 + ["steady"] * 50,
            ["rising"] * 130 + ["steady"] * 50,
        )
    ]
    harness = StreamHarness(spark, tmp_path)
    table = harness.store.table(leaderboards.HEAVY_HITTERS)

    def start(runner, events):
        leaderboards.start_heavy_hitters(runner, events, table, min_share, max_counters)
        return runner.side_table(leaderboards.ITEM_COUNTERS)

    assert run(harness, batches, start).read().count() <= max_counters
    exact_counts = Counter(row["item_id"] for rows in batches for row in rows)
    heavy_hitters = collect_sorted_rows(table.read())
    assert [row[0] for row in heavy_hitters] == ["rising", "steady"]
    for item, estimated_count, total in heavy_hitters:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[item] - estimated_count <= total / max_counters


@parametrize_run_modes
def test_abandoned_carts_are_detected_across_batches(spark, tmp_path, run):
    def make_add_to_cart(time, session):
        return event(time, "add_to_cart", session=session)

    def make_purchase(time, session):
        return event(time, "purchase", session=session)

    batches = [
        [
            make_add_to_cart(0, "saved"),
            make_add_to_cart(0, "too slow"),
            make_add_to_cart(10, "reordered"),
            make_purchase(9, "early"),
        ],
        [
            make_purchase(1800, "saved"),
            make_add_to_cart(5, "reordered"),
            make_add_to_cart(10, "early"),
        ],
        [
            make_purchase(1800.000001, "too slow"),
            make_add_to_cart(5000, "open"),
            make_add_to_cart(5000, "too slow"),
        ],
    ]
    harness = StreamHarness(spark, tmp_path)
    alerts = harness.store.table(outcomes.ABANDONED_CARTS)
    job = run(
        harness,
        batches,
        lambda runner, events: outcomes.start_cart_alerts(runner, events, alerts),
    )

    expected_alerts = [("too slow", at(0)), ("reordered", at(5)), ("early", at(10))]
    assert_rows_equal(alerts.read().select("session_id", "cart_time"), expected_alerts)
    assert_rows_equal(job.carried().select("session_id"), [("open",)])
    job.finish()
    job.finish()
    assert_rows_equal(
        alerts.read().select("session_id", "cart_time"),
        [*expected_alerts, ("open", at(5000))],
    )


@parametrize_run_modes
def test_purchases_are_attributed_to_clicks_regardless_of_arrival_order(
    spark, tmp_path, run
):
    batches = [
        [event(0, "click"), event(170, "purchase", session="click comes later")],
        [event(180, "purchase"), event(165, "click", session="click comes later")],
        [
            event(180.000001, "purchase"),
            event(180, "purchase"),
            event(9000, "purchase"),
        ],
    ]
    harness = StreamHarness(spark, tmp_path)
    table = harness.store.table(outcomes.ATTRIBUTED_PURCHASES)
    job = run(
        harness,
        batches,
        lambda runner, events: outcomes.start_attribution(runner, events, table),
    )

    assert_rows_equal(job.carried().select("event_time"), [(at(9000),)])
    job.finish()
    assert_rows_equal(
        table.read(),
        [
            ("click comes later", at(170), at(165), 5.0),
            ("s", at(180), at(0), 180.0),
            ("s", at(180.000001), None, None),
            ("s", at(9000), None, None),
        ],
    )


def test_late_events_are_logged(spark, tmp_path, caplog):
    harness = StreamHarness(spark, tmp_path)
    table = harness.store.table(outcomes.ATTRIBUTED_PURCHASES)
    batches = [[event(9000, "click")], [event(0, "purchase"), event(8990, "purchase")]]
    harness.run_through(
        batches,
        lambda runner, events: outcomes.start_attribution(runner, events, table),
    )
    assert "batch 1: 1 events arrived behind the horizon" in caplog.messages


@parametrize_run_modes
def test_event_between_two_open_visits_merges_them(spark, tmp_path, run):
    batches = [[event(0), event(1830)], [event(1800, "purchase"), event(9000)]]
    harness = StreamHarness(spark, tmp_path)
    table = harness.store.table(visits.VISITS)

    def start(runner, events):
        visits.start_visits(runner, events, table)
        return runner

    runner = run(harness, batches, start)
    closed_visit = ("u", at(0), at(1830), 3, 1, 1.0)
    assert_rows_equal(table.read(), [closed_visit])
    visits.signal_end_of_stream(runner)
    harness.resume(start)
    assert_rows_equal(
        table.read(), [closed_visit, ("u", at(9000), at(9000), 1, 0, 0.0)]
    )


@parametrize_run_modes
def test_window_is_written_once_on_close(spark, tmp_path, run):
    batches = [
        [event(0), event(359, user=None)],
        [event(1), event(2, user="v"), event(360)],
    ]
    harness = StreamHarness(spark, tmp_path)
    table = harness.store.table(CLOSED_WINDOWS)
    run(
        harness,
        batches,
        lambda runner, events: start_closed_windows(runner, events, table),
    )
    assert_rows_equal(table.read(), [(at(0), 3, 2)])


@pytest.mark.parametrize(
    "plan, statement",
    [
        (
            replays.latest_batch_item_throughput,
            replays.LATEST_BATCH_ITEM_THROUGHPUT_SQL,
        ),
        (replays.latest_batch_user_totals, replays.LATEST_BATCH_USER_TOTALS_SQL),
        (replays.replay_json_files, replays.REPLAY_JSON_FILES_SQL),
        (replays.stream_closed_windows, replays.STREAM_CLOSED_WINDOWS_SQL),
        (
            session_streams.stream_abandoned_carts,
            session_streams.STREAM_ABANDONED_CARTS_SQL,
        ),
    ],
    ids=["throughput", "user_totals", "json_files", "closed_windows", "carts"],
)
def test_plan_resumes_after_mid_run_failure(
    spark, odd_dir, tmp_path, monkeypatch, plan, statement
):
    original_write = ResultTable.write
    write_counter = iter(range(1000))

    def fail_after_second_write(table, *args):
        original_write(table, *args)
        if next(write_counter) == 1:
            raise OSError("made-up outage")

    monkeypatch.setattr(ResultTable, "write", fail_after_second_write)
    with pytest.raises(Exception, match="made-up outage"):
        plan(spark, odd_dir, str(tmp_path))
    assert_matches_sql(plan(spark, odd_dir, str(tmp_path)), odd_dir, statement)
