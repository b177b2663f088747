"""Tests for the KPI service: late data, state, restarts, failures and settings."""

import logging
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.functions.time import HOUR, SECOND
from clicktide.maintenance.backfill import backfill
from clicktide.operators import kpis
from clicktide.schema import MESSAGE_SCHEMA
from clicktide.sinks.results import AVERAGE, CATEGORY, EVENT_RATE, ITEM, REVENUE, USER
from clicktide.sinks.store import ResultStore
from clicktide.sources.topics import EARLIEST, LATEST
from clicktide.streaming.kpis import BATCH, KpiSettings, start_kpis
from clicktide.streaming.progress import count_late_groups, progress_log
from clicktide.streaming.runner import STREAM_DEFAULTS, StreamRunner
from clicktide.streaming.service import (
    ServiceSettings,
    run_service,
    seed_service,
    start_service,
)
from clicktide.streaming.throughput import ITEM_WINDOW_SIZES
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import add_parquet_file, at, event, create_dataframe, message
from tests.streams import parametrize_run_modes, StreamHarness

pytestmark = pytest.mark.usefixtures("few_partitions")


def make_kpi_starter(harness, *results, **settings):
    kpi_settings = KpiSettings(results, **settings)
    return lambda runner, events: start_kpis(
        runner, events, harness.store, kpi_settings
    )


def test_late_events_are_dropped_from_windows_only(spark, tmp_path, caplog):
    harness = StreamHarness(spark, tmp_path)
    batches = [[event(0)], [event(210)], [event(1)], [event(2), event(180)]]
    with progress_log(spark):
        harness.run_through(batches, make_kpi_starter(harness, EVENT_RATE, USER))

    assert_rows_equal(
        harness.store.read(EVENT_RATE), [(at(second), 1) for second in (0, 1, 180, 210)]
    )
    assert_rows_equal(harness.store.read(USER), [("u", 5)])
    reports = [
        report
        for report in harness.queries["counts"].recentProgress
        if report.numInputRows
    ]
    assert [count_late_groups(report) for report in reports] == [0, 0, 0, 1]
    assert sum(report.stateOperators[0].numRowsRemoved for report in reports) == 2
    (warning,) = [
        record for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert "batch 3: 2 rows" in warning.getMessage()


def test_longer_watermark_delay_keeps_late_event(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    batches = [[event(210)], [event(211)], [event(2)]]
    harness.run_through(batches, make_kpi_starter(harness, EVENT_RATE, lateness=HOUR))
    assert_rows_equal(
        harness.store.read(EVENT_RATE), [(at(2), 1), (at(210), 1), (at(211), 1)]
    )


@pytest.mark.parametrize(
    "max_clock_lead, seconds", [(None, [0, 1, 2, 1e7]), (HOUR, [0, 1, 2])]
)
def test_clock_skew_does_not_close_windows_early(
    spark, tmp_path, max_clock_lead, seconds
):
    harness = StreamHarness(spark, tmp_path)
    batches = [[event(0), event(1e7, arrived_at=at(0))], [event(1)], [event(2)]]
    harness.run_through(
        batches, make_kpi_starter(harness, EVENT_RATE, max_clock_lead=max_clock_lead)
    )
    assert_rows_equal(
        harness.store.read(EVENT_RATE), [(at(second), 1) for second in seconds]
    )


def test_empty_results_and_null_keys_are_not_written(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    null_key_event = event(None, "purchase", None, None, category=None)
    results = (ITEM, USER, AVERAGE, CATEGORY, REVENUE)
    harness.run_through(
        [[null_key_event, null_key_event], []], make_kpi_starter(harness, *results)
    )
    assert [path.name for path in (tmp_path / "results").iterdir()] == [AVERAGE.name]
    assert len(harness.store.table(AVERAGE).live_paths()) == 1
    assert_rows_equal(harness.store.read(AVERAGE), [("global", 2.0)])


@parametrize_run_modes
def test_throughput_stays_exact_with_one_state_row_per_item(spark, tmp_path, run):
    rng = random.Random(5)
    batches = [
        [
            event(rng.uniform(-3, 10) + 10 * batch_index, item=rng.choice("AAABC"))
            for _ in range(150)
        ]
        for batch_index in range(5)
    ]
    batches[0] += [event(0, item="returns")] * 2
    batches[4] += [event(40, item="returns")]
    harness = StreamHarness(spark, tmp_path)

    def start(runner, events):
        make_kpi_starter(harness, ITEM, lateness=4 * SECOND)(runner, events)
        return runner.side_table(ITEM_WINDOW_SIZES)

    state_table = run(harness, batches, start)
    all_events_df = create_dataframe(spark, sum(batches, []))
    assert_rows_equal(
        harness.store.read(ITEM),
        collect_sorted_rows(kpis.item_throughput(all_events_df)),
    )
    assert state_table.read().count() == 4


class Shop:
    """Test harness with a file-backed topic and settings for a service that processes its backlog."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.offset = 0
        self.topic = base_dir / "clicks.parquet"
        self.store = ResultStore(spark, str(base_dir / "results"))
        self.settings = ServiceSettings(
            checkpoint_root=str(base_dir / "checkpoints"),
            source=str(base_dir),
            topic=" clicks ",
            target=str(base_dir / "results"),
            start=EARLIEST,
            interval=None,
            kpis=KpiSettings((USER,)),
        )

    def send(self, *events):
        events_with_offsets = enumerate(events, self.offset)
        add_parquet_file(
            self.topic,
            [message(row, offset) for offset, row in events_with_offsets],
            MESSAGE_SCHEMA,
        )
        self.offset += len(events)

    def serve(self, **changes):
        run_service(self.spark, replace(self.settings, **changes))


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path)


def test_new_consumer_skips_backlog_only_on_first_start(shop):
    shop.send(event(0, user="before"))
    shop.serve(start=LATEST)
    shop.send(event(1, user="while down"))
    shop.serve(start=LATEST)
    assert_rows_equal(shop.store.read(USER), [("while down", 1)])


def test_redeliveries_are_deduplicated_across_restarts(shop, tmp_path):
    settings = {"landing": str(tmp_path / "landed"), "deduplicate_within": HOUR}
    event_with_id = event(0, event_id="1")
    event_without_id = event(0, user="anonymous")
    shop.send(event_with_id, event_with_id, event_without_id, event_without_id)
    shop.serve(**settings)
    shop.send(
        event_with_id | {"arrived_at": at(600)},
        event(600, event_id="1", session="other"),
    )
    shop.serve(**settings)
    assert_rows_equal(shop.store.read(USER), [("u", 2), ("anonymous", 2)])


def test_deduplicated_events_are_cleaned_up_after_aggregation(spark, shop, tmp_path):
    shop.topic.mkdir()
    with StreamRunner(spark, shop.settings.checkpoint_root, timedelta(0)) as runner:
        start_service(runner, replace(shop.settings, deduplicate_within=HOUR))
        for i in range(8):
            shop.send(event(i, event_id=str(i)), event(i, event_id="0"))
            for query in runner.queries.values():
                query.processAllAvailable()
    assert_rows_equal(shop.store.read(USER), [("u", 8)])
    assert len(list(tmp_path.glob("checkpoints/kept_events/*"))) <= 4


def test_stamp_option_adds_write_timestamp(shop):
    shop.send(event())
    shop.serve(stamp=True)
    stored_df = shop.store.read(USER.with_columns("written_at timestamp"))
    assert (
        stored_df.filter(
            "written_at between now() - interval 5 minutes and now()"
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "chosen", [KpiSettings((USER,)), KpiSettings((EVENT_RATE,), BATCH)]
)
def test_rejects_target_written_from_another_checkpoint(shop, tmp_path, chosen):
    shop.send(event())
    shop.serve(kpis=chosen)
    with pytest.raises(ValueError, match="not written from this checkpoint"):
        shop.serve(kpis=chosen, checkpoint_root=str(tmp_path / "another"))


def test_checkpoint_rejects_changed_input_scope_or_target(shop, tmp_path):
    shop.send(event())
    shop.serve()
    changes = {
        "landing": {"landing": str(tmp_path / "landed")},
        "source": {"source": str(tmp_path / ("elsewhere/" * 40))},
        "topic": {"topic": "taps"},
        "target": {"target": str(tmp_path / "other results")},
        "deduplicate_within": {"deduplicate_within": HOUR},
        "scope": {"kpis": KpiSettings((USER,), BATCH)},
    }
    paths_before = set(tmp_path.rglob("*"))
    for setting, change in changes.items():
        with pytest.raises(ValueError, match=f"made with {setting}="):
            shop.serve(**change)
    assert set(tmp_path.rglob("*")) == paths_before


def test_rejects_backfill_and_seeding_after_streaming(spark, shop):
    shop.send(event())
    shop.serve()
    with pytest.raises(ValueError, match="a stream writes 'user'"):
        backfill(create_dataframe(spark, [event()] * 3), shop.store)
    with pytest.raises(ValueError, match="not been streamed yet"):
        seed_service(create_dataframe(spark, [event()] * 3), shop.settings)
    assert shop.store.names() == [USER.name]


def test_seeded_service_continues_from_history(spark, shop):
    history = [event(0), event(0), event(5)]
    kpi_settings = KpiSettings((ITEM, AVERAGE))
    shop.send(history[-1])
    for arrival in (6, 7):
        seed_service(
            create_dataframe(spark, history), replace(shop.settings, kpis=kpi_settings)
        )
        shop.send(event(5, user="new", arrived_at=at(arrival)))
        shop.serve(kpis=kpi_settings)
    assert_rows_equal(shop.store.read(ITEM), [("A", 3, 2, 5)])
    assert_rows_equal(shop.store.read(AVERAGE), [("global", 2.5)])


def test_windows_close_only_after_backlog_is_processed(shop, monkeypatch):
    original_wait = StreamRunner.wait

    def wait_for_three_live_batches(runner):
        if runner.is_catching_up:
            return original_wait(runner)
        for batch in ([event(1000)], [event(1001)], [event(3, arrived_at=at(1002))]):
            shop.send(*batch)
            runner.queries["counts"].processAllAvailable()

    monkeypatch.setattr(StreamRunner, "wait", wait_for_three_live_batches)
    for second in (900, 901, 1, 2):
        shop.send(event(second, arrived_at=at(950)))
    options = {"maxFilesPerTrigger": "1"}
    shop.serve(
        interval=timedelta(0), kpis=KpiSettings((EVENT_RATE,)), source_options=options
    )
    assert_rows_equal(
        shop.store.read(EVENT_RATE), [(at(s), 1) for s in (1, 2, 900, 901, 1000, 1001)]
    )


def test_rejects_settings_incompatible_with_existing_state(shop):
    shop.send(event())
    shop.serve(kpis=KpiSettings((USER, EVENT_RATE)))
    with pytest.raises(ValueError, match="made with event_rate_window=1.0, not 3600.0"):
        shop.serve(kpis=KpiSettings((EVENT_RATE,), event_rate_window=HOUR))
    with pytest.raises(ValueError, match="made with totals=user, not user.avg"):
        shop.serve(kpis=KpiSettings((USER, AVERAGE)))


def test_single_kpi_failure_stops_service(spark, shop, tmp_path):
    shop.send(event())
    (tmp_path / "results").mkdir()
    (tmp_path / "results" / EVENT_RATE.name).write_text(
        "a file where the folder should be"
    )
    with pytest.raises(StreamingQueryException):
        shop.serve(interval=timedelta(0), kpis=KpiSettings((USER, EVENT_RATE)))
    assert not spark.streams.active


def test_stream_defaults_do_not_leak_into_session_config(spark, shop):
    shop.send(event())
    shop.serve()
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


@pytest.mark.parametrize(
    "changes",
    [
        {"topic": " \t"},
        {"checkpoint_root": ""},
        {"start": "yesterday"},
        {"deduplicate_within": -HOUR},
    ],
)
def test_rejects_invalid_service_settings(changes):
    with pytest.raises(ValueError):
        ServiceSettings(**{"checkpoint_root": "checkpoints"} | changes)


@pytest.mark.parametrize(
    "changes",
    [
        {"scope": "weekly"},
        {"results": ()},
        {"results": (ITEM_WINDOW_SIZES,)},
        {"lateness": -SECOND},
        {"item_window": timedelta(0)},
    ],
)
def test_rejects_invalid_kpi_settings(changes):
    with pytest.raises(ValueError):
        KpiSettings(**changes)
