"""Recovery drills that replay the recorded topic while stopping and restarting the consumer.

Run them to validate a new cluster, file system or Spark version before consuming the live topic.
*Now* is the latest arrival time in the topic.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from clicktide.functions.measures import is_purchase
from clicktide.functions.time import EPOCH, HOUR, MICROSECOND, timestamp_literal
from clicktide.operators.codec import decode_events
from clicktide.operators.frames import latest
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.sinks.results import CATEGORY, USER, Result, Sink, Target
from clicktide.sinks.store import ResultStore
from clicktide.sources.deliveries import INBOX, READ_OPTIONS, Deliveries
from clicktide.sources.tables import read_messages
from clicktide.sources.topics import EARLIEST, LATEST, FolderTopic
from clicktide.streaming.kpis import KpiSettings, make_decoding_feed, start_kpis
from clicktide.streaming.landing import read_landed, start_landing

_CRASH_MESSAGE = "drill: stopping between a batch's write and its commit"

_WITH_AGED_EVENTS = f"""
WITH {sql.TOPIC}, aged AS (SELECT *, max(arrived) OVER () - arrived AS age FROM e)"""


@dataclass(frozen=True)
class CrashAfterWrite:
    """A target whose sinks raise after writing, before Spark can commit the batch."""

    target: Target

    def table(self, result: Result) -> Sink:
        return _CrashingSink(self.target.table(result))


@dataclass(frozen=True)
class _CrashingSink:
    sink: Sink

    def write(self, df: DataFrame, tag: str, count: int | None = None) -> None:
        self.sink.write(df, tag, count)
        raise RuntimeError(_CRASH_MESSAGE)

    def is_written(self) -> bool:
        return self.sink.is_written()


def _split_into_phases(
    messages: DataFrame, path: str, *cutoff_ages: timedelta
) -> tuple[Deliveries, FolderTopic]:
    """Split messages into zero-indexed phases at ``cutoff_ages``, given in descending order."""
    now = latest(messages, "arrived_at") or EPOCH
    phase = sum(
        (col("arrived_at") > timestamp_literal(now - age)).cast("int")
        for age in cutoff_ages
    )
    phases = Deliveries(messages.withColumn("phase", phase), "phase", path)
    return phases, FolderTopic(path, INBOX, READ_OPTIONS)


def _read_totals(store: ResultStore, total_col: str) -> DataFrame:
    users = store.read(USER).select(lit(USER.name), "user_id", "total_interactions")
    categories = store.read(CATEGORY).select(
        lit(CATEGORY.name), "category", "total_units"
    )
    return users.union(categories).toDF("kpi", "doc_key", total_col)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash between a batch's write and commit, then return totals before and after the restart.

    Messages at least 96 hours old are consumed and committed. The remaining messages over 72 hours
    old are written in a second batch, which crashes before it commits. The restart must skip the
    first batch, replay the second without double counting, and consume the rest.
    """
    work = WorkFolder(spark, None)
    messages = read_messages(spark, data_dir)
    phases, topic = _split_into_phases(
        messages, work / "topic", 96 * HOUR, 72 * HOUR + MICROSECOND
    )
    events = make_decoding_feed(topic.stream(spark, work.checkpoints, EARLIEST))

    def consume(phase: int, target: Target) -> None:
        phases.deliver(phase)
        with work.runner() as runner:
            start_kpis(runner, events, target, KpiSettings((USER, CATEGORY)))
            for query in runner.queries.values():
                try:
                    query.awaitTermination()
                except StreamingQueryException as error:
                    if _CRASH_MESSAGE not in str(error):
                        raise

    initial_phases = [phase for phase in phases.numbers if phase < 2]
    for phase in initial_phases:
        consume(
            phase,
            CrashAfterWrite(work.store) if phase == initial_phases[-1] else work.store,
        )
    totals_at_stop = _read_totals(work.store, "total_at_stop")
    consume(2, work.store)
    return totals_at_stop.join(
        _read_totals(work.store, "total"), ["kpi", "doc_key"], "right"
    )


RESTART_AFTER_STOP_SQL = f"""{_WITH_AGED_EVENTS}, counted AS (
    SELECT 'user' AS kpi, user_id AS doc_key, age FROM aged
    UNION ALL SELECT 'category', category, age FROM aged WHERE interaction_type = 'purchase'
)
SELECT kpi, doc_key, nullif(count(*) FILTER (age > {72 * sql.HOUR}), 0) AS total_at_stop,
       count(*) AS total
FROM counted WHERE doc_key IS NOT NULL GROUP BY kpi, doc_key"""


def start_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new consumer at the latest offset, restart it, and summarize what it consumed.

    The consumer starts 24 hours before now and must skip the backlog. It stops 12 hours later and,
    on restart, must not skip messages that arrived during the downtime.
    """
    work = WorkFolder(spark, None)
    phases, topic = _split_into_phases(
        read_messages(spark, data_dir), work / "topic", 24 * HOUR, 12 * HOUR
    )
    backlog_phase, uptime_phase, downtime_phase = range(3)

    def subscribe() -> DataFrame:
        return decode_events(topic.stream(spark, work.checkpoints, LATEST))

    def consume(events: DataFrame) -> None:
        with work.runner() as runner:
            start_landing(runner, events, work / "events")
            runner.wait()

    phases.deliver(backlog_phase)
    initial_stream = subscribe()
    phases.deliver(uptime_phase)
    consume(initial_stream)
    phases.deliver(downtime_phase)
    consume(subscribe())

    return (
        read_landed(spark, work / "events")
        .groupBy("partition_no")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("messages"),
            count_if(is_purchase()).alias("purchases"),
        )
    )


START_FROM_LATEST_SQL = f"""{_WITH_AGED_EVENTS}
SELECT partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, count(*) FILTER (interaction_type = 'purchase') AS purchases
FROM aged WHERE age < {sql.DAY} GROUP BY partition_no"""
