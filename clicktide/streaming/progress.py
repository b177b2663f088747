"""Log the progress of every micro-batch to surface slow batches and dropped events."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)

_DRAIN_SECONDS = 30


def count_late_groups(progress: StreamingQueryProgress) -> int:
    """Return the number of groups dropped by the watermark in a batch.

    Spark counts them after aggregation, so each group represents one or more events.
    """
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


@contextmanager
def progress_log(spark: SparkSession) -> Iterator[None]:
    """Log batch progress for queries that run inside the block, warning on dropped events."""
    listener = _ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.drain()
        spark.streams.removeListener(listener)


class _ProgressLogger(StreamingQueryListener):
    def __init__(self):
        self._ended = {}

    def drain(self) -> None:
        """Wait for the final listener events, which arrive asynchronously after a query ends."""
        for terminated in list(self._ended.values()):
            terminated.wait(_DRAIN_SECONDS)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._ended[event.runId] = threading.Event()
        log.info("%s started as query %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        late_count = count_late_groups(progress)
        log.log(
            logging.WARNING if late_count else logging.INFO,
            "%s batch %d: %d rows in %d ms, %d late groups dropped, watermark %s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            late_count,
            progress.eventTime.get("watermark", "none"),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("query %s failed: %s", event.id, event.exception)
        else:
            log.info("query %s ended", event.id)
        if event.runId in self._ended:
            self._ended[event.runId].set()
