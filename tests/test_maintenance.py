"""Test that maintenance jobs are idempotent and that their checks detect bad data."""

import pytest
from pyspark.sql.functions import col, expr

from clicktide.files import Folder
from clicktide.functions.time import SECOND
from clicktide.maintenance import retention
from clicktide.maintenance.backfill import backfill
from clicktide.maintenance.merge import (
    MERGED_EVENTS,
    REJECTED,
    merge_messages,
    seed_events,
)
from clicktide.maintenance.quarantine import (
    ACCEPTED,
    QUARANTINE,
    validate_and_store_messages,
)
from clicktide.maintenance.reconcile import (
    ADDITIVE_RESULTS,
    ReconciliationError,
    reconcile,
)
from clicktide.maintenance.repair import repair_revenue
from clicktide.maintenance.revisions import (
    REVISION_LOG,
    active_user_revisions,
    compact_revisions,
)
from clicktide.plans import upkeep
from clicktide.schema import MESSAGE_SCHEMA, SchemaMismatch
from clicktide.sinks.results import CATEGORY, EVENT_RATE, REVENUE
from clicktide.sinks.store import ResultStore
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import GOLDEN_EVENTS, at, event, create_dataframe, message

# Synthetic payload that is not valid UTF-8.
MALFORMED_PAYLOAD = b"\xff\x00junk"


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path))


def test_backfill_writes_nothing_on_schema_mismatch(spark, store):
    with pytest.raises(SchemaMismatch):
        backfill(create_dataframe(spark, GOLDEN_EVENTS).drop("category"), store)
    assert store.names() == []


def test_reconciliation_fails_on_one_cent_mismatch(spark, store):
    history_df = create_dataframe(spark, GOLDEN_EVENTS)
    backfill(history_df, store, ADDITIVE_RESULTS)
    books_df = store.read(CATEGORY).filter("category = 'books'")
    store.table(CATEGORY).write(
        books_df.withColumn("total_revenue", expr("total_revenue + 0.01"))
    )
    with pytest.raises(
        ReconciliationError, match="^category holds 20.21 instead of 20.20$"
    ):
        reconcile(history_df, store)


def test_quarantine_preserves_raw_payload(spark, store):
    messages = [
        message(event(), 0),
        message(event(), 1) | {"payload": MALFORMED_PAYLOAD},
    ]
    for _ in range(2):
        validate_and_store_messages(
            create_dataframe(spark, messages, MESSAGE_SCHEMA), store
        )
    assert_rows_equal(store.read(ACCEPTED).select("msg_offset", "user_id"), [(0, "u")])
    assert_rows_equal(
        store.read(QUARANTINE).select("payload", "reason"),
        [(MALFORMED_PAYLOAD, "not_json")],
    )


def test_merge_is_idempotent(spark, store):
    existing = event(event_id="1", user="held")
    incoming = [
        existing,
        event(9, event_id="2", user="copy"),
        event(5, event_id="2", user="new"),
        event(),
    ]
    messages_df = create_dataframe(
        spark,
        [message(row, offset) for offset, row in enumerate(incoming)],
        MESSAGE_SCHEMA,
    )
    for _ in range(2):
        seed_events(create_dataframe(spark, [existing, existing]), store)
        merge_messages(messages_df, store)
    assert_rows_equal(
        store.read(MERGED_EVENTS).select("user_id"), [("held",), ("held",), ("new",)]
    )
    assert_rows_equal(store.read(REJECTED).select("msg_offset"), [(3,)])


def test_revenue_repair_is_idempotent_and_writes_only_affected_windows(spark, store):
    backfill(create_dataframe(spark, GOLDEN_EVENTS), store, [REVENUE])
    revenue_table = store.table(REVENUE)
    late_df = create_dataframe(spark, [event(70, "purchase", price="1.00")])
    for _ in range(2):
        assert_rows_equal(
            repair_revenue(revenue_table, late_df, "monday"), [(at(60), 1, 5.05, 6.05)]
        )
    assert_rows_equal(revenue_table.read(), [(at(0), 15.15), (at(60), 6.05)])
    assert_rows_equal(
        spark.read.parquet(revenue_table.live_paths()[-1]), [(at(60), 6.05)]
    )


def test_revision_compaction_is_idempotent(spark, store):
    log_table = store.table(REVISION_LOG)
    revisions_df = active_user_revisions(create_dataframe(spark, GOLDEN_EVENTS))
    for batch_no in (0, 1, 2):
        log_table.write(revisions_df.filter(col("batch_no") == batch_no))
        compact_revisions(log_table)
    assert_rows_equal(log_table.read(), [(at(0), 1, 4, 2, 3), (at(300), 1, 1, 1, 0)])


def test_incremental_upsert_skips_already_applied_batches(spark, odd_dir, tmp_path):
    upkeep.stamped_incremental_upsert(spark, odd_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    rerun_df = upkeep.stamped_incremental_upsert(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, odd_dir, upkeep.STAMPED_INCREMENTAL_UPSERT_SQL)
    assert set(tmp_path.rglob("*")) == files_before


def test_retention_rolls_up_old_windows_incrementally(
    spark, store, tmp_path, monkeypatch
):
    day = 86400
    event_times = [-day, 0, 0, 3599, 3600, day - 1, day, 2 * day]
    backfill(create_dataframe(spark, map(event, event_times)), store, [EVENT_RATE])
    retained_mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("rps/*/*=2024-01-0[23]/*")
    }
    hourly_rollups = [
        (-day, 1, 1, 1),
        (0, 2, 3, 2),
        (3600, 1, 1, 1),
        (day - 3600, 1, 1, 1),
    ]
    expected = [(at(start), 3600, *metrics) for start, *metrics in hourly_rollups]
    expected += [(at(start), 1, 1, 1, 1) for start in (day, 2 * day)]

    retention.summarize_before(store, EVENT_RATE, at(0).date())
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "discard")
        retention.summarize_before(store, EVENT_RATE, at(day).date())
    for cutoff in (day, day, 0):
        assert_rows_equal(retention.read_series(store, EVENT_RATE, SECOND), expected)
        retention.summarize_before(store, EVENT_RATE, at(cutoff).date())
    assert_rows_equal(retention.read_series(store, EVENT_RATE, SECOND), expected)
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("rps/*/*=*/*")
    } == retained_mtimes


def test_partitions_from_previous_run_are_reported_instead_of_deleted(
    spark, store, monkeypatch
):
    backfill(create_dataframe(spark, [event(0)]), store, [EVENT_RATE])
    monkeypatch.setattr("clicktide.files._made", set())
    (skipped_path,) = store.table(EVENT_RATE).remove_dates_before(at(86400).date())
    assert spark.read.parquet(skipped_path).count() == 1
