"""Each item's maximum and minimum event count per window over the whole stream.

Spark keeps the count of every open window, but cannot aggregate those counts again in update mode.
A running minimum does not work either, because an open window's count can still grow. Instead, a
state table stores one histogram per item: the number of windows with each event count. An updated
window moves from its old count to its new one. The table does not track individual windows, so it
does not grow with time or with a backlog.
"""

from functools import partial

from pyspark.sql.functions import expr

from clicktide.operators.skew import prefilter_by_keys
from clicktide.session import run_concurrently
from clicktide.sinks.results import ITEM, Result, Sink
from clicktide.streaming.runner import MicroBatch, StreamRunner
from clicktide.streaming.tallies import ITEM_IN_BATCH
from clicktide.workspace import counted

ITEM_WINDOW_SIZES = Result(
    "item_window_sizes",
    "item_id string, sizes array<struct<events: bigint, windows: bigint>>",
    ("item_id",),
)


class ThroughputWriter:
    """Upserts throughput statistics into ``sink`` for items whose windows changed in a batch."""

    def __init__(self, runner: StreamRunner, sink: Sink):
        self._ledger = runner.side_table(ITEM_WINDOW_SIZES)
        self._sink = sink

    def update(self, batch: MicroBatch, num_changed_windows: int) -> None:
        aggregates, tag = batch.rows, batch.tag
        updates = aggregates.filter(
            f"kpi in ('{ITEM.name}', '{ITEM_IN_BATCH}')"
        ).selectExpr("key as item_id", "window_start", "events")
        # Each window has two counts: the max is its running total, the min is this batch's delta.
        histogram = (
            updates.groupBy("item_id", "window_start")
            .agg(expr("max(events) as now"), expr("min(events) as added"))
            .selectExpr(
                "item_id", "stack(2, now, 1L, now - added, -1L) as (events, windows)"
            )
            .selectExpr("*", "true as changed")
        )
        if self._ledger.is_written():
            stored = prefilter_by_keys(
                self._ledger.read(before=tag), updates, ["item_id"], num_changed_windows
            )
            histogram = histogram.union(
                stored.selectExpr("item_id", "inline(sizes)", "false")
            )
        agg_exprs = [
            "max(events) as max_per_sec",
            "min(events) as min_per_sec",
            "sum(events * windows) as total_interactions",
            "collect_list(struct(events, windows)) as sizes",
            "bool_or(changed) as changed",
        ]
        item_stats = (
            histogram.groupBy("item_id", "events")
            .agg(expr("sum(windows) as windows"), expr("bool_or(changed) as changed"))
            .filter("windows > 0")
            .groupBy("item_id")
            .agg(*map(expr, agg_exprs))
            .filter("changed")
        )
        with counted(item_stats) as row_count:
            writes = (
                partial(sink.write, item_stats, tag, row_count)
                for sink in (self._sink, self._ledger)
            )
            run_concurrently(aggregates.sparkSession, writes)
