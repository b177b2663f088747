"""Landing table: topic messages decoded once and stored as Parquet, partitioned by event date.

Parsing JSON costs far more than computing any KPI. Jobs that read this table instead of the topic
skip parsing, read only the columns they need and can prune by date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.time import utc_date
from clicktide.schema import LANDED_EVENT_SCHEMA, to_ddl
from clicktide.sinks.results import Result
from clicktide.sinks.store import ResultTable
from clicktide.streaming.runner import StreamRunner

LANDED = Result("landing", to_ddl(LANDED_EVENT_SCHEMA), time="event_time")


def start_landing(runner: StreamRunner, events: DataFrame, path: str) -> StreamingQuery:
    """Start a query that appends every decoded message exactly once, even if late or malformed.

    There is no shuffle, so writes stay spread across all tasks even when events are skewed to one
    date. Small batches are compacted as they accumulate, and there is no unbounded file metadata log.
    """
    return runner.start_into(
        LANDED.name, events, ResultTable(runner.spark, path, LANDED), "append"
    )


def read_landed(
    spark: SparkSession, path: str, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Read events from completed batches, optionally limited to the date range ``[since, until)``."""
    events = ResultTable(spark, path, LANDED).read(since=since, until=until)
    return events.withColumn("event_date", utc_date("event_time"))
