"""The event topic, backed by Kafka or by a Parquet table appended to in arrival order.

Both stream the same columns: ``partition_no``, ``msg_offset``, ``arrived_at`` and ``payload``.
``start`` sets the starting position of a new consumer; one with a checkpoint always resumes.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from clicktide.files import Folder
from clicktide.schema import MESSAGE_SCHEMA
from clicktide.sources.file_streams import stream_parquet
from clicktide.sources.tables import table_path

# The default broker and topic.
DEFAULT_BROKERS = "localhost:9092"
DEFAULT_TOPIC = "rt_interactions"

KAFKA_SCHEME = "kafka://"
EARLIEST, LATEST = "earliest", "latest"

_START_MARKER = "start-after_"


def validate_topic_name(name: str) -> str:
    """Return ``name`` without surrounding whitespace. Raise ``ValueError`` if it is blank."""
    if not name.strip():
        raise ValueError("the topic name is blank")
    return name.strip()


def validate_start_position(start: str) -> None:
    """Raise ``ValueError`` unless ``start`` is ``earliest`` or ``latest``."""
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")


@dataclass
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed."""

    connector: ClassVar[str] = "kafka"

    brokers: str = DEFAULT_BROKERS
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.name = validate_topic_name(self.name)

    def connection(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def stream(
        self, spark: SparkSession, checkpoint_root: str, start: str = LATEST
    ) -> DataFrame:
        """Stream the topic. The connector stores starting offsets in each query's checkpoint."""
        validate_start_position(start)
        read_options = {
            "subscribe": self.name,
            "startingOffsets": start,
            # Split hot partitions into offset ranges to spread the parsing across all cores.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        records = spark.readStream.load(
            format=self.connector, **read_options | self.connection()
        )
        return records.select(
            col("partition").cast("long").alias("partition_no"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("arrived_at"),
            col("value").alias("payload"),
        )


@dataclass
class FolderTopic:
    """A topic backed by ``<folder>/<name>.parquet``. ``options`` configure Spark's file source."""

    folder: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.name = validate_topic_name(self.name)

    @property
    def path(self) -> str:
        return table_path(self.folder, self.name)

    def stream(
        self, spark: SparkSession, checkpoint_root: str, start: str = LATEST
    ) -> DataFrame:
        validate_start_position(start)
        messages = stream_parquet(spark, self.path, MESSAGE_SCHEMA, **self.options)
        position = self._starting_position(spark, Folder(spark, checkpoint_root), start)
        if position is None:
            return messages
        return messages.filter(col("arrived_at") > timestamp_micros(lit(position)))

    def _starting_position(
        self, spark: SparkSession, root: Folder, start: str
    ) -> int | None:
        """Return the exclusive lower bound on arrival time, persisted on the first start."""
        markers = root.glob(f"{_START_MARKER}*")
        if not markers:
            last_arrival = None
            if start == LATEST:
                backlog = (
                    spark.read.schema(MESSAGE_SCHEMA)
                    .options(**self.options)
                    .parquet(self.path)
                )
                last_arrival = backlog.agg(unix_micros(F.max("arrived_at"))).first()[0]
            markers = [
                _START_MARKER
                + ("nothing" if last_arrival is None else str(last_arrival))
            ]
            root.touch(markers[0])
        position = markers[0].removeprefix(_START_MARKER)
        return None if position == "nothing" else int(position)


def open_topic(
    source: str, name: str, options: Mapping[str, str] | None = None
) -> KafkaTopic | FolderTopic:
    """Open topic ``name`` at ``source``: ``kafka://host:port[,host:port]`` or a directory."""
    if source.startswith(KAFKA_SCHEME):
        return KafkaTopic(source.removeprefix(KAFKA_SCHEME), name, options or {})
    return FolderTopic(source, name, options or {})
