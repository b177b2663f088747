"""Tests for the Kafka and Elasticsearch connectors."""

import json

import pytest
from pyspark import cloudpickle

from clicktide.functions.time import timestamp_literal
from clicktide.maintenance.dashboard import PANELS, refresh_dashboard
from clicktide.plans.end_to_end import (
    BROKER_TO_SEARCH_INDEX_SQL,
    broker_to_search_index,
)
from clicktide.sinks import search_index
from clicktide.sinks.publish import publish_to_topic
from clicktide.sinks.results import EVENT_RATE, FUNNEL, USER, TimestampedTarget
from clicktide.sinks.search_index import BulkFiles, SearchIndices, documents
from clicktide.sinks.store import ResultStore
from clicktide.sources.topics import FolderTopic, KafkaTopic, open_topic
from clicktide.streaming.kpis import to_batch_scope
from tests import stand_ins
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import GOLDEN_EVENTS, at, create_dataframe, message, write_tables


@pytest.fixture
def services(spark, tmp_path, monkeypatch):
    """Register fake Kafka and Elasticsearch connectors and return their backing directory."""
    cloudpickle.register_pickle_by_value(stand_ins)
    spark.dataSource.register(stand_ins.FakeKafkaDataSource)
    spark.dataSource.register(stand_ins.FakeElasticsearchDataSource)
    monkeypatch.setattr(KafkaTopic, "connector", stand_ins.FakeKafkaDataSource.name())
    monkeypatch.setattr(
        search_index, "CONNECTOR", stand_ins.FakeElasticsearchDataSource.name()
    )
    return tmp_path / "services"


def test_kafka_to_elasticsearch_to_dashboard_end_to_end(
    spark, few_partitions, services, tmp_path
):
    messages = [message(row, offset) for offset, row in enumerate(GOLDEN_EVENTS)]
    data_dir = write_tables(tmp_path / "data", messages=messages)
    nodes = f"http://{services}"
    report_df = broker_to_search_index(
        spark, data_dir, brokers=str(services), nodes=nodes
    )
    assert_matches_sql(report_df, data_dir, BROKER_TO_SEARCH_INDEX_SQL)

    options, _ = stand_ins.writes(services, "interaction-agg_item")[0]
    assert options["es.write.operation"] == "upsert"
    assert options["es.mapping.id"] == options["es.mapping.exclude"]

    panels = ResultStore(spark, str(tmp_path / "panels")).table(PANELS)
    refresh_dashboard(SearchIndices(spark, nodes), panels, at(300))
    assert_rows_equal(
        panels.read()
        .filter("position = 1 or panel = 'active_users'")
        .select("panel", "amount"),
        [
            ("engagement", 3),
            ("peak", 3),
            ("items", 3),
            ("categories", 10.1),
            ("active_users", 5),
        ],
    )


def test_publish_sends_unkeyed_json_with_producer_settings(spark, services):
    topic = KafkaTopic(str(services), "clicks", {"kafka.linger.ms": "5"})
    publish_to_topic(create_dataframe(spark, GOLDEN_EVENTS).coalesce(1), topic)
    ((options, rows),) = stand_ins.writes(services, "clicks")
    assert (options["kafka.acks"], options["kafka.linger.ms"]) == ("all", "5")
    assert all(row.keys() == {"value"} for row in rows)
    assert [json.loads(row["value"])["user_id"] for row in rows] == [
        e["user_id"] for e in GOLDEN_EVENTS
    ]


def test_write_is_skipped_when_all_keys_are_null(spark, services):
    null_key_df = spark.sql("SELECT string(null) AS user_id, 1 AS total_interactions")
    SearchIndices(spark, f"http://{services}").table(USER).write(null_key_df, "tag")
    assert not services.exists()


def test_is_written_is_true_only_after_first_index_write(spark, services):
    user_index = SearchIndices(spark, f"http://{services}").table(USER)
    assert not user_index.is_written()
    user_index.write(spark.sql("SELECT 'u' AS user_id, 1 AS total_interactions"), "tag")
    assert user_index.is_written()


def test_open_topic_infers_topic_type_from_address():
    assert open_topic("kafka://a:1,b:2", " clicks\n") == KafkaTopic("a:1,b:2", "clicks")
    assert open_topic("/data", "clicks") == FolderTopic("/data", "clicks")


def test_invalid_document_ids_are_hashed(spark):
    users_df = spark.sql("VALUES ('ann', 1), ('', 1), (repeat('x', 513), 1)").toDF(
        *USER.schema.names
    )
    ids = [row.document_id for row in documents(USER, users_df, "tag").collect()]
    assert ids[0] == "ann"
    assert [len(digest) for digest in set(ids[1:])] == [64, 64]


def test_revision_id_is_stable_on_batch_replay(spark):
    df = spark.sql(
        "SELECT timestamp_seconds(5) AS window_start, 1 AS rps, 0 AS batch_id"
    )
    original_id, replayed_id, other_id = (
        documents(to_batch_scope(EVENT_RATE), df, tag).first().document_id
        for tag in "aab"
    )
    assert original_id == replayed_id != other_id


def test_bulk_files_contain_bulk_api_upsert_requests(spark, tmp_path):
    target = TimestampedTarget(
        BulkFiles(spark, str(tmp_path)), lambda: timestamp_literal(at(1.5))
    )
    df = spark.sql("VALUES ('A', 2, 0, 0, 0, 0.0, null)").toDF(*FUNNEL.schema.names)
    target.table(FUNNEL).write(df, "tag")
    (path,) = tmp_path.rglob("part-*")
    action, body = map(json.loads, path.read_text().splitlines())
    assert action == {"update": {"_index": "interaction-agg_funnel", "_id": "A"}}
    assert body["doc_as_upsert"] is True
    assert body["doc"]["cr_click_purchase"] is None
    assert body["doc"]["@timestamp"] == "2024-01-01T00:00:01.500000+00:00"
