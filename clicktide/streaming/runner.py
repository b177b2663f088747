"""Start, monitor and stop a group of streaming queries."""

import threading
import zlib
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide.files import Folder
from clicktide.functions.time import to_interval_string
from clicktide.operators.windows import EVENT_TIME_SHIFT
from clicktide.session import LOCAL_CHECKPOINT_SETTINGS
from clicktide.sinks.results import Result, Sink
from clicktide.sinks.store import STREAM_TAG_PREFIX, ResultTable

# Applied to every query unless already set on the session.
STREAM_DEFAULTS = {
    # State grows with users, items and sessions, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows before the shuffle to avoid skew from bot traffic.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# In update mode a no-data batch emits nothing, and the next batch with data evicts the same state.
UPDATE_MODE_DEFAULTS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# A lateness that spans all event times, which keeps the watermark from advancing.
UNLIMITED_LATENESS = 6 * EVENT_TIME_SHIFT

_POLL_SECONDS = 0.1
_LONGEST_PIN = 180
_HAS_WATERMARKS_MARKER = "settings/has-watermarks"
_start_lock = threading.Lock()


class MicroBatch(NamedTuple):
    """One micro-batch. ``tag`` is stable across replays and unique across checkpoints."""

    rows: DataFrame
    id: int
    tag: str


class StreamRunner:
    """Manages queries that share a checkpoint root and a trigger, and that stop together.

    Without an ``interval``, each query processes the available data and terminates. With one, they
    run until stopped; a zero interval starts each batch as soon as the previous one completes.
    ``after_batch`` is called with the id of each processed batch. Exiting a ``with`` block stops
    all queries.

    A run without an ``interval`` is in *catch-up mode* unless ``catch_up`` is false: watermarks do
    not advance, so nothing in the backlog is late, regardless of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_root: str,
        interval: timedelta | None = None,
        after_batch: Callable[[int], None] | None = None,
        catch_up: bool = True,
    ):
        self.spark = spark
        self.root = Folder(spark, checkpoint_root)
        self.interval = interval
        self.is_catching_up = catch_up and interval is None
        self.queries: dict[str, StreamingQuery] = {}
        self._after_batch = after_batch

    def __enter__(self) -> "StreamRunner":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def lateness(
        self, allowed_lateness: timedelta, mode: str = "update"
    ) -> timedelta | None:
        """Return the watermark delay this run's queries must use in place of ``allowed_lateness``.

        With a watermark, every batch scans all state for closed windows. The initial backlog may
        be very large, so it runs without a watermark if the output ``mode`` allows it.
        """
        if not self.is_catching_up:
            self.root.touch(_HAS_WATERMARKS_MARKER)
            return allowed_lateness
        return (
            UNLIMITED_LATENESS
            if mode == "append" or self.root.holds(_HAS_WATERMARKS_MARKER)
            else None
        )

    def start(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start or resume the query ``name``, passing each batch of ``stream`` to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(
                MicroBatch(
                    batch_df, batch_id, f"{STREAM_TAG_PREFIX}{query_id}.{batch_id}"
                )
            )
            if self._after_batch:
                self._after_batch(batch_id)

        return self.start_writer(
            name, stream.writeStream.foreachBatch(process_batch), mode
        )

    def start_into(
        self, name: str, stream: DataFrame, sink: Sink, mode: str = "update"
    ) -> StreamingQuery:
        """Start or resume a query that writes each batch to ``sink`` unchanged."""
        self.claim(name, sink)
        return self.start(
            name, stream, lambda batch: sink.write(batch.rows, batch.tag), mode
        )

    def start_writer(
        self, name: str, writer: DataStreamWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start or resume a query whose sink is already configured on ``writer``."""
        writer = writer.outputMode(mode)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self.interval))
        query_name = f"{name}-{zlib.crc32(self.root.path.encode()):08x}"
        writer = writer.queryName(query_name).option(
            "checkpointLocation", self.root / name
        )

        # A query copies the session config on start, so the config can be restored immediately.
        with _start_lock:
            conf = self.spark.conf
            missing_defaults = {
                k: v
                for k, v in self._defaults(mode).items()
                if conf.get(k, None) is None
            }
            try:
                for key, value in missing_defaults.items():
                    conf.set(key, value)
                self.queries[name] = writer.start()
            finally:
                for key in missing_defaults:
                    conf.unset(key)
        return self.queries[name]

    def _defaults(self, mode: str) -> dict[str, str]:
        defaults = dict(STREAM_DEFAULTS)
        if mode == "update":
            defaults.update(UPDATE_MODE_DEFAULTS)
        if self.root.is_local:
            defaults.update(LOCAL_CHECKPOINT_SETTINGS)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Stateful queries cannot coalesce partitions, and the default 200 is slow locally.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        return defaults

    def claim(self, name: str, sink: Sink) -> None:
        """Raise if ``sink`` already has data but the query ``name`` has no checkpoint to resume.

        Restarting from scratch would overwrite its totals with smaller ones or append duplicates.
        """
        if not self.root.holds(name) and sink.is_written():
            raise ValueError(
                f"the result of {name!r} was not written from this checkpoint; "
                "restore the checkpoint or choose a new target"
            )

    def pin(self, setting: str, value: object) -> None:
        """Record a setting that the state depends on, and raise if it differs on resume."""
        encoded = quote(str(value), safe="")
        if len(encoded) > _LONGEST_PIN:
            encoded = f"{zlib.crc32(encoded.encode()):08x}...{encoded[-_LONGEST_PIN:]}"
        marker = f"settings/{setting}={encoded}"
        existing_markers = self.root.glob(f"settings/{setting}=*")
        if not existing_markers:
            self.root.touch(marker)
        elif existing_markers != [marker]:
            pinned_value = unquote(existing_markers[0].partition("=")[2])
            raise ValueError(
                f"this checkpoint was made with {setting}={pinned_value}, not {value}"
            )

    def side_table(self, result: Result) -> ResultTable:
        """Return a table under the checkpoint root for persisting state between batches."""
        path = self.root / f"tables/{result.name}"
        return ResultTable(self.spark, path, result, keep_superseded=timedelta(0))

    def wait(self) -> None:
        """Block until all queries terminate or, with a trigger interval, until any one stops.

        If a query fails, the others are stopped and its error is raised.
        """
        running = list(self.queries.values())
        try:
            while running:
                still_running = [
                    q for q in running if not q.awaitTermination(_POLL_SECONDS)
                ]
                if self.interval is not None and len(still_running) < len(running):
                    break
                running = still_running
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()
