"""Streaming top items by event count: per sliding window and over all time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.measures import all_not_null, zero_if_null
from clicktide.functions.time import HOUR, MINUTE
from clicktide.operators.ranking import top_n_per_group
from clicktide.operators.windows import ALLOWED_LATENESS, group_by_window
from clicktide.sinks.results import Result
from clicktide.sinks.store import ResultTable
from clicktide.streaming.runner import MicroBatch, StreamRunner
from clicktide.workspace import cached

TRENDING = Result(
    "trending",
    "window_start timestamp, rank int, item_id string, events bigint",
    ("window_start", "rank"),
)
HEAVY_HITTERS = Result(
    "heavy_hitters", "item_id string, events bigint, total_events bigint", ("item_id",)
)
ITEM_COUNTERS = Result("item_counters", HEAVY_HITTERS.columns, HEAVY_HITTERS.keys)


def start_trending_items(
    runner: StreamRunner,
    events: DataFrame,
    leaderboard: ResultTable,
    top_n: int = 3,
    window_duration: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain the ``top_n`` items by event count per sliding window in ``leaderboard``.

    Counts only increase, so an item can enter a window's top N only in a batch that updates its
    count. Ranking the updated counts together with the stored leaderboard is therefore exact.
    """

    def update_leaderboard(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates:
            stored = leaderboard.read().join(
                updates.select("window_start").distinct(), "window_start"
            )
            candidates = (
                updates.unionByName(stored.drop("rank"))
                .groupBy("window_start", "item_id")
                .agg(F.max("events").alias("events"))
            )
            top_items = top_n_per_group(
                candidates, ["window_start"], "item_id", "events", top_n
            )
            if updates.count():
                leaderboard.write(top_items, batch.tag)

    items = events.filter(all_not_null("item_id"))
    lateness = runner.lateness(lateness)
    counts = group_by_window(
        items, window_duration, "item_id", slide=slide, lateness=lateness
    ).count()
    counts = counts.select("window_start", "item_id", col("count").alias("events"))
    runner.claim(TRENDING.name, leaderboard)
    return runner.start(TRENDING.name, counts, update_leaderboard)


def merge_counters(
    counters: DataFrame, batch_counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact per-item counts into a Misra-Gries summary of at most ``capacity`` counters.

    When the summary is full, its minimum count is subtracted from every counter. Each such step
    removes ``capacity`` times that count in total, so no counter underestimates by more than
    ``total_events / capacity`` (Agarwal et al., "Mergeable Summaries", 2012).
    """
    previous_total = counters.agg(zero_if_null(F.max("total_events"))).scalar()
    batch_total = batch_counts.agg(zero_if_null(F.sum("events"))).scalar()
    top_counters = (
        batch_counts.unionByName(counters.drop("total_events"))
        .groupBy("item_id")
        .agg(F.sum("events").alias("events"))
        .orderBy(col("events").desc(), "item_id")
        .limit(capacity)
    )
    window = Window.partitionBy()
    decrement = when(
        count("*").over(window) == capacity, F.min("events").over(window)
    ).otherwise(0)
    decremented = top_counters.withColumn("events", col("events") - decrement)
    return decremented.withColumn("total_events", previous_total + batch_total)


def start_heavy_hitters(
    runner: StreamRunner,
    events: DataFrame,
    output_table: ResultTable,
    min_share: float = 0.005,
    capacity: int = 2000,
) -> StreamingQuery:
    """Maintain the items with at least ``min_share`` of all events in ``output_table``.

    Uses ``capacity`` counters. There are no false negatives, and no item with a share below
    ``min_share - 1 / capacity`` is reported.
    """
    if min_share * capacity <= 1:
        raise ValueError(
            f"{capacity} counters cannot tell a share of {min_share} from nothing"
        )
    counters = runner.side_table(ITEM_COUNTERS)

    def update_heavy_hitters(batch: MicroBatch) -> None:
        with cached(
            batch.rows.groupBy("item_id").agg(count("*").alias("events"))
        ) as counts:
            if not counts.count():
                return
            counters.replace(
                merge_counters(counters.read(), counts, capacity), batch.tag
            )
        meets_threshold = col("events") >= col("total_events") * (
            min_share - 1 / capacity
        )
        output_table.replace(counters.read().filter(meets_threshold), batch.tag)

    items = events.filter(all_not_null("item_id")).select("item_id")
    runner.claim(HEAVY_HITTERS.name, output_table)
    return runner.start(HEAVY_HITTERS.name, items, update_heavy_hitters, mode="append")
