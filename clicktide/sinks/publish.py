"""Publish events as wire-format messages for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktide.operators.codec import encode_events
from clicktide.schema import MESSAGE_SCHEMA, conform_to_schema
from clicktide.sources.topics import FolderTopic, KafkaTopic

# Producer defaults: batch messages for up to 300 ms or 16 KiB, and wait for all in-sync replicas.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "300",
    "kafka.batch.size": "16384",
    "kafka.acks": "all",
}


def publish_to_folder(events_df: DataFrame, output_dir: str) -> None:
    """Write one UTF-8 JSON line per event to ``output_dir``, which must not already exist."""
    encode_events(events_df).write.text(output_dir)


def publish_to_topic(events_df: DataFrame, topic: KafkaTopic) -> None:
    """Publish one unkeyed Kafka message per event, in parallel across executors.

    The topic's options override ``PRODUCER_OPTIONS``. Delivery is at-least-once: a retried task
    resends its events.
    """
    _send(encode_events(events_df), topic)


def forward_messages(messages_df: DataFrame, topic: KafkaTopic | FolderTopic) -> None:
    """Append recorded messages to a topic byte for byte, including malformed ones."""
    if isinstance(topic, KafkaTopic):
        _send(messages_df.select(col("payload").alias("value")), topic)
    else:
        conform_to_schema(messages_df, MESSAGE_SCHEMA).write.mode("append").parquet(
            topic.path
        )


def _send(df: DataFrame, topic: KafkaTopic) -> None:
    options = {**PRODUCER_OPTIONS, **topic.connection(), "topic": topic.name}
    df.write.save(format=topic.connector, mode="append", **options)
