"""Tests that backlog results are independent of micro-batch boundaries, even with far-future event times."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicktide.functions.time import MINUTE
from clicktide.plans import history_kpis, session_streams, sql, topic_streams
from clicktide.schema import CATALOG_SCHEMA, HISTORY_SCHEMA, MESSAGE_SCHEMA
from clicktide.sinks.store import ResultTable
from clicktide.streaming.redelivery import RECENT_ARRIVALS
from clicktide.streaming.runner import StreamRunner
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.made_up import (
    add_parquet_file,
    create_arrow_table,
    at,
    event,
    message,
    generate_edge_case_tables,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

NUM_FILES = 4

DEDUPLICATED_MESSAGES_CTE = f"""{sql.TOPIC.replace("e AS (", "m AS (")}, e AS (
    FROM m QUALIFY session_id IS NULL OR event_id IS NULL OR coalesce(arrived - lag(arrived) OVER (
        PARTITION BY session_id, event_id ORDER BY arrived, partition_no, msg_offset
    ) > {10 * sql.MINUTE}, true))"""

HISTORY_THEN_TOPIC_CTE = f"""
{sql.HISTORY.replace("e AS (", "h AS (")}, {sql.TOPIC.replace("e AS (", "m AS (")}, e AS (
    FROM h UNION ALL BY NAME
    FROM m WHERE coalesce(arrived > (SELECT max(arrived) FROM h), true))"""


def history_in_arrival_order():
    rng = random.Random(3)
    rows = generate_edge_case_tables(seed=2, size=400)["history"]
    interaction_types = ("click", "add_to_cart", "purchase")
    rows += [
        event(4e7, kind, session="ahead", arrived_at=at(-1))
        for kind in interaction_types
    ]
    arrival_seconds = 0
    for _ in range(300):
        arrival_seconds += rng.choice([0, 1, 599, 600, 600, 600.000001, 1200])
        rows.append(
            event(rng.randrange(99), event_id="resent", arrived_at=at(arrival_seconds))
        )
    return sorted(rows, key=lambda row: row["arrived_at"])


def write_ordered_files(table_dir, rows, schema, parts=range(NUM_FILES)):
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in parts:
        part_rows = rows[
            part * len(rows) // NUM_FILES : (part + 1) * len(rows) // NUM_FILES
        ]
        pq.write_table(
            create_arrow_table(part_rows, schema), table_dir / f"{part}.parquet"
        )
        os.utime(table_dir / f"{part}.parquet", (1e9 + part, 1e9 + part))


ROWS = history_in_arrival_order()
MESSAGES = [message(row, offset) for offset, row in enumerate(ROWS)]


@pytest.fixture
def backlog_dir(tmp_path):
    write_ordered_files(tmp_path / "data/interactions.parquet", ROWS, HISTORY_SCHEMA)
    write_ordered_files(
        tmp_path / "data/topic_messages.parquet", MESSAGES, MESSAGE_SCHEMA
    )
    add_parquet_file(
        tmp_path / "data/item_catalog.parquet", [event(item="i0")], CATALOG_SCHEMA
    )
    return str(tmp_path / "data")


def compute_expected_metrics(data_dir, events_cte):
    with connect_duckdb(data_dir) as connection:
        rows = connection.sql(
            history_kpis.KPI_BACKFILL_SQL.replace(sql.HISTORY, events_cte)
        ).fetchall()
    return {row[:3]: row[3] for row in rows}


def assert_metrics_match(actual_df, expected):
    """Assert that metrics match exactly; approximate user counts are exact at this low cardinality."""
    metrics_df = actual_df.selectExpr(
        "kpi", "doc_key", "metric", "coalesce(amount, estimate)"
    )
    assert_rows_equal(metrics_df, [(*key, amount) for key, amount in expected.items()])


def test_kpi_service_processes_backlog_without_data_loss(spark, backlog_dir):
    actual_df = topic_streams.kpi_service(spark, backlog_dir, files_per_batch=1)
    assert_metrics_match(actual_df, compute_expected_metrics(backlog_dir, sql.TOPIC))


@pytest.mark.parametrize(
    "module, name",
    [
        (topic_streams, "stream_enriched_sales"),
        (topic_streams, "stream_trending_items"),
        (session_streams, "stream_abandoned_carts"),
        (session_streams, "stream_click_to_purchase"),
        (session_streams, "stream_user_visits"),
    ],
)
def test_streaming_plans_process_backlog_without_data_loss(
    spark, backlog_dir, module, name
):
    actual_df = getattr(module, name)(spark, backlog_dir, files_per_batch=1)
    assert_matches_sql(actual_df, backlog_dir, getattr(module, f"{name.upper()}_SQL"))


def test_deduplicated_kpis_match_backfill_of_deduplicated_messages(spark, data_dir):
    actual_df = topic_streams.stream_deduplicated_kpis(spark, data_dir)
    assert_metrics_match(
        actual_df, compute_expected_metrics(data_dir, DEDUPLICATED_MESSAGES_CTE)
    )


def test_deduplicates_across_batches_and_crash_recovery(spark, tmp_path, monkeypatch):
    def run_stream():
        return topic_streams.stream_deduplicated_kpis(
            spark, str(tmp_path), f"{tmp_path}/work", 1
        )

    write_ordered_files(
        tmp_path / "topic_messages.parquet", MESSAGES, MESSAGE_SCHEMA, [0]
    )
    run_stream()
    write_ordered_files(
        tmp_path / "topic_messages.parquet",
        MESSAGES,
        MESSAGE_SCHEMA,
        range(1, NUM_FILES),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(ResultTable, "replace")
        run_stream()
    assert_metrics_match(
        run_stream(), compute_expected_metrics(tmp_path, DEDUPLICATED_MESSAGES_CTE)
    )

    dedup_state = StreamRunner(spark, f"{tmp_path}/work/checkpoints").side_table(
        RECENT_ARRIVALS
    )
    arrival_times = dedup_state.read().toArrow()["arrived_at"].to_pylist()
    ages = [ROWS[-1]["arrived_at"] - arrived_at for arrived_at in arrival_times]
    assert min(ages) == timedelta(0) and max(ages) <= 10 * MINUTE


def test_handover_matches_backfill_of_history_and_topic(spark, data_dir):
    actual_df = topic_streams.backfill_handover(spark, data_dir)
    final_metrics = compute_expected_metrics(data_dir, HISTORY_THEN_TOPIC_CTE)
    backfill_metrics = compute_expected_metrics(data_dir, sql.HISTORY)
    assert_metrics_match(actual_df, final_metrics)
    expected = [
        (*key, None if key[0] == "active_users" else backfill_metrics.get(key))
        for key in final_metrics
    ]
    assert_rows_equal(actual_df.drop("amount", "estimate"), expected)


@pytest.mark.parametrize("known", [0, 500])
def test_handover_resumes_without_reprocessing_history(
    spark, tmp_path, monkeypatch, known
):
    add_parquet_file(tmp_path / "interactions.parquet", ROWS[:known])
    add_parquet_file(
        tmp_path / "topic_messages.parquet", MESSAGES[400:700], MESSAGE_SCHEMA
    )
    original_write = ResultTable.write

    def fail_on_second_batch(table, rows, tag=None, count=None):
        original_write(table, rows, tag, count)
        if tag.endswith(".1"):
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(ResultTable, "write", fail_on_second_batch)
        topic_streams.backfill_handover(spark, str(tmp_path), f"{tmp_path}/work", 150)
    add_parquet_file(
        tmp_path / "topic_messages.parquet", MESSAGES[700:], MESSAGE_SCHEMA
    )
    expected = compute_expected_metrics(tmp_path, HISTORY_THEN_TOPIC_CTE)
    add_parquet_file(tmp_path / "interactions.parquet", ROWS)
    resumed_df = topic_streams.backfill_handover(
        spark, str(tmp_path), f"{tmp_path}/work", 150
    )
    assert_metrics_match(resumed_df, expected)
