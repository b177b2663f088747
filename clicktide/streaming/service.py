"""The KPI service, which computes eight stored results from the raw topic using one config."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.codec import decode_events
from clicktide.schema import EVENT_KEY_COLUMNS
from clicktide.sinks.results import TimestampedTarget, Target
from clicktide.sinks.search_index import DEFAULT_NODES
from clicktide.sinks.store import SUPERSEDED_RETENTION
from clicktide.sinks.targets import open_target
from clicktide.sources.topics import (
    DEFAULT_BROKERS,
    DEFAULT_TOPIC,
    KAFKA_SCHEME,
    LATEST,
    validate_start_position,
    open_topic,
    validate_topic_name,
)
from clicktide.streaming.kpis import (
    KpiSettings,
    claim_sinks,
    make_decoding_feed,
    get_input_columns,
    seed_kpis,
    start_kpis,
)
from clicktide.streaming.landing import start_landing
from clicktide.streaming.redelivery import start_deduplication
from clicktide.streaming.runner import StreamRunner

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServiceSettings:
    """Service configuration, validated on construction before any query starts.

    Attributes:
        checkpoint_root: Durable directory from which the service resumes.
        source: ``kafka://host:port``, or a directory that stores the topic as a table.
        topic: Name of the topic.
        target: ``http(s)://`` address of a search cluster, ``bulk:`` followed by a directory for
            its unsent requests, or a directory for Parquet results.
        start: ``latest`` or ``earliest``; the starting offsets when there is no checkpoint.
        interval: Trigger interval. ``None`` processes the backlog and terminates.
        catch_up: Whether windows stay open until the backlog is processed, so none of it is late.
            Disable it for scheduled runs, whose windows would otherwise never close.
        landing: Landing directory that also receives every decoded message, for downstream jobs.
        deduplicate_within: Don't count a message whose previous delivery was within this interval.
        stamp: Whether to add a write timestamp to stored rows.
        keep_superseded: How long superseded Parquet results are retained for in-flight readers.
        source_options, target_options: Passed to the source and target connectors.
    """

    checkpoint_root: str
    source: str = KAFKA_SCHEME + DEFAULT_BROKERS
    topic: str = DEFAULT_TOPIC
    target: str = DEFAULT_NODES
    start: str = LATEST
    interval: timedelta | None = timedelta(0)
    catch_up: bool = True
    kpis: KpiSettings = KpiSettings()
    landing: str | None = None
    deduplicate_within: timedelta | None = None
    stamp: bool = False
    keep_superseded: timedelta = SUPERSEDED_RETENTION
    source_options: Mapping[str, str] = field(default_factory=dict)
    target_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        validate_topic_name(self.topic)
        validate_start_position(self.start)
        if not self.checkpoint_root.strip():
            raise ValueError("the checkpoint root is blank")
        if self.deduplicate_within and self.deduplicate_within < timedelta(0):
            raise ValueError("deduplicate_within cannot be negative")


def _build_target(spark: SparkSession, settings: ServiceSettings) -> Target:
    target = open_target(
        spark, settings.target, settings.target_options, settings.keep_superseded
    )
    return TimestampedTarget(target) if settings.stamp else target


def seed_service(history: DataFrame, settings: ServiceSettings) -> None:
    """Backfill the target from ``history`` so that the service continues from those totals."""
    spark = history.sparkSession
    runner = StreamRunner(spark, settings.checkpoint_root)
    seed_kpis(runner, history, _build_target(spark, settings), settings.kpis)


def start_service(runner: StreamRunner, settings: ServiceSettings) -> None:
    """Start or resume the service's queries on ``runner``.

    A checkpoint's offsets and totals are valid for only one source and target. Resuming with
    different ones would double-count or miss events, so it is rejected before any query starts.
    """
    spark = runner.spark
    dedup_window = settings.deduplicate_within
    topic = open_topic(settings.source, settings.topic, settings.source_options)
    target = _build_target(spark, settings)
    runner.pin("topic", topic.name)
    for name in ("source", "target", "landing", "deduplicate_within"):
        runner.pin(name, str(getattr(settings, name)).rstrip("/"))

    messages = topic.stream(spark, settings.checkpoint_root, settings.start)
    events = make_decoding_feed(messages)
    if settings.landing or dedup_window is not None:
        claim_sinks(runner, target, settings.kpis)
    if settings.landing:
        start_landing(runner, decode_events(messages), settings.landing)
    if dedup_window is not None:
        input_columns = get_input_columns(settings.kpis.results)
        decoded = decode_events(messages, [*EVENT_KEY_COLUMNS, *input_columns])
        events = start_deduplication(
            runner, decoded, dedup_window, input_columns, settings.kpis.queries
        )
    start_kpis(runner, events, target, settings.kpis)
    log.info("reading %s with the queries %s", topic.name, ", ".join(runner.queries))


def run_service(spark: SparkSession, settings: ServiceSettings) -> None:
    """Process the backlog, then, if an interval is set, consume the topic until a query stops.

    If any KPI query fails, the whole service stops.
    """
    root = settings.checkpoint_root
    catch_up = settings.catch_up
    for interval in dict.fromkeys(
        [None, settings.interval] if catch_up else [settings.interval]
    ):
        with StreamRunner(spark, root, interval, catch_up=catch_up) as runner:
            start_service(runner, settings)
            runner.wait()
