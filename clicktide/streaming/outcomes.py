"""Streaming purchase attribution and cart abandonment, emitted once each outcome is final.

A stream-stream join would put all rows of a session in one task and compare every pair, which is
quadratic for a hot session id. Instead, recent events are buffered in a state table between
batches and processed with the skew-resistant operators in ``clicktide.operators.conversions``.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from clicktide.functions.measures import all_not_null, is_purchase
from clicktide.functions.time import timestamp_literal, shift_timestamp
from clicktide.operators import conversions
from clicktide.operators.frames import latest, union_all
from clicktide.operators.windows import ALLOWED_LATENESS
from clicktide.schema import CLICK, PRICE_TYPE, PURCHASE
from clicktide.sinks.results import Result, Sink
from clicktide.sinks.store import ResultTable
from clicktide.streaming.runner import MicroBatch, StreamRunner
from clicktide.workspace import cached

log = logging.getLogger(__name__)

_CART_DETAILS = f"user_id string, item_id string, price_usd {PRICE_TYPE.simpleString()}"
_SESSION_EVENT = "session_id string, event_time timestamp, interaction_type string"
_END = "end"

ABANDONED_CARTS = Result(
    "abandoned_carts", f"session_id string, cart_time timestamp, {_CART_DETAILS}"
)
ATTRIBUTED_PURCHASES = Result(
    "attributed_purchases",
    "session_id string, purchase_time timestamp, click_time timestamp, delay_seconds double",
)
RECENT_CARTS = Result("recent_carts", f"{_SESSION_EVENT}, {_CART_DETAILS}")
RECENT_CLICKS = Result("recent_clicks", _SESSION_EVENT)


@dataclass(frozen=True)
class OutcomeWriter:
    """Appends each row of ``decide(events)`` to ``sink`` once, when the watermark passes ``due``.

    The writer tracks its own watermark (the horizon), which trails the maximum event time by
    ``lateness`` and does not advance during catch-up. An outcome depends only on events up to
    ``reach`` before it is due, so older events are evicted. Events that arrive behind the
    watermark may be too late to affect an outcome, and are logged.
    """

    decide: Callable[[DataFrame], DataFrame]
    due: Column
    reach: timedelta
    lateness: timedelta
    recent: ResultTable
    sink: Sink
    is_catching_up: bool

    def __call__(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as incoming:
            batch_max_time = latest(incoming, "event_time")
            if batch_max_time is None or self.recent.has(batch.tag):
                return
            if self.recent.has(_END):
                raise RuntimeError(
                    "events arrived after the end of the stream was declared"
                )
            buffered, prev_max_time = self._carried()
            is_late = ~self._is_after_horizon(col("event_time"), prev_max_time)
            if prev_max_time and (late_count := incoming.filter(is_late).count()):
                log.warning(
                    "batch %d: %d events arrived behind the horizon",
                    batch.id,
                    late_count,
                )
            incoming = incoming.filter(self._still_matters(prev_max_time))
            if self.is_catching_up:
                return self.recent.write(incoming, batch.tag)

            max_time = max(batch_max_time, prev_max_time or batch_max_time)
            events = buffered.unionByName(incoming)
            outcomes = self.decide(events).filter(
                self._is_open(prev_max_time) & ~self._is_open(max_time)
            )
            max_time_row = events.sparkSession.sql("SELECT 1").select(
                timestamp_literal(max_time).alias("event_time")
            )
            # Write the sink first, so a crash between the writes replays from the same state.
            self.sink.write(outcomes, batch.tag)
            retained = events.filter(self._still_matters(max_time)).distinct()
            self.recent.replace(union_all([retained, max_time_row]), batch.tag)

    def finish(self) -> None:
        """Flush all pending outcomes. Call this after the query has processed its last batch."""
        if self.recent.is_written():
            buffered, max_time = self._carried()
            self.sink.write(self.decide(buffered).filter(self._is_open(max_time)), _END)
            self.recent.replace(buffered.limit(0), _END)

    def carried(self) -> DataFrame:
        """Return the buffered events that may still affect an outcome."""
        return self.recent.read().filter("session_id is not null")

    def _carried(self) -> tuple[DataFrame, datetime | None]:
        """Return the buffered events and the event time that last advanced the watermark.

        That time is stored in a sentinel row with a null ``session_id``.
        """
        max_time_row = self.recent.read().filter("session_id is null")
        return self.carried(), (
            latest(max_time_row, "event_time") if self.recent.is_written() else None
        )

    def _is_after_horizon(self, timestamp: Column, max_time: datetime | None) -> Column:
        return (
            lit(True)
            if max_time is None
            else shift_timestamp(timestamp, self.lateness) > timestamp_literal(max_time)
        )

    def _is_open(self, max_time: datetime | None) -> Column:
        return self._is_after_horizon(self.due, max_time)

    def _still_matters(self, max_time: datetime | None) -> Column:
        return self._is_after_horizon(
            shift_timestamp("event_time", self.reach), max_time
        )


def start_attribution(
    runner: StreamRunner,
    events: DataFrame,
    sink: Sink,
    lookback: timedelta = conversions.CLICK_ATTRIBUTION_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> OutcomeWriter:
    """Append each purchase to ``sink`` with the session's last prior click within ``lookback``."""
    writer = OutcomeWriter(
        decide=lambda df: conversions.attribute_purchases(df, lookback),
        due=col("purchase_time"),
        reach=lookback,
        lateness=lateness,
        recent=runner.side_table(RECENT_CLICKS),
        sink=sink,
        is_catching_up=runner.is_catching_up,
    )
    clicks_and_purchases = events.filter(
        all_not_null("session_id", "event_time")
        & col("interaction_type").isin(CLICK, PURCHASE)
    )
    stream = clicks_and_purchases.select(*RECENT_CLICKS.schema.names)
    runner.claim(ATTRIBUTED_PURCHASES.name, sink)
    runner.start(ATTRIBUTED_PURCHASES.name, stream, writer, mode="append")
    return writer


def start_cart_alerts(
    runner: StreamRunner,
    events: DataFrame,
    sink: Sink,
    timeout: timedelta = conversions.CART_ABANDONMENT_TIMEOUT,
    lateness: timedelta = ALLOWED_LATENESS,
) -> OutcomeWriter:
    """Append an alert to ``sink`` when no purchase follows a session's first cart in ``timeout``.

    Spark's state store tracks each session's first cart, so later carts never raise another alert.
    """
    writer = OutcomeWriter(
        decide=lambda df: conversions.abandoned_carts(df, timeout),
        due=shift_timestamp("cart_time", timeout),
        reach=timeout,
        lateness=lateness,
        recent=runner.side_table(RECENT_CARTS),
        sink=sink,
        is_catching_up=runner.is_catching_up,
    )
    purchases = events.filter(all_not_null("session_id", "event_time") & is_purchase())
    stream = conversions.first_carts(events).unionByName(
        purchases.select(*RECENT_CLICKS.schema.names), allowMissingColumns=True
    )
    runner.claim(ABANDONED_CARTS.name, sink)
    runner.start(ABANDONED_CARTS.name, stream, writer)
    return writer
