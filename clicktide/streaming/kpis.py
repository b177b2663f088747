"""Streaming queries that maintain the eight KPIs.

In *cumulative* scope, every stored value covers the whole stream, and a window's row is upserted as
events arrive. In *batch* scope, keyed results reflect only the last batch that updated the key, and
every update to a window is appended; all rows then include their ``batch_id``.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from clicktide.functions.time import EPOCH, timestamp_literal, to_interval_string
from clicktide.operators import kpis
from clicktide.operators.codec import decode_events, decode_purchases
from clicktide.operators.frames import latest
from clicktide.operators.windows import ALLOWED_LATENESS, nullify_future_event_times
from clicktide.session import run_concurrently
from clicktide.sinks.results import (
    ACTIVE_USERS,
    AVERAGE,
    CATEGORY,
    EVENT_RATE,
    FUNNEL,
    ITEM,
    KPI_RESULTS,
    REVENUE,
    USER,
    Result,
    Sink,
    Target,
)
from clicktide.streaming import tallies
from clicktide.streaming.engagement import EngagementWriter
from clicktide.streaming.handover import HANDOVER, Handover
from clicktide.streaming.runner import MicroBatch, StreamRunner
from clicktide.streaming.throughput import ThroughputWriter
from clicktide.workspace import cached

CUMULATIVE, BATCH = "cumulative", "batch"

# The event columns that each KPI reads.
KPI_INPUTS = {
    ITEM: ("item_id", "event_time"),
    USER: ("user_id",),
    AVERAGE: ("user_id",),
    FUNNEL: ("item_id", "interaction_type"),
    ACTIVE_USERS: ("user_id", "event_time"),
    REVENUE: ("interaction_type", "price_usd", "event_time"),
    CATEGORY: ("interaction_type", "price_usd", "category"),
    EVENT_RATE: ("event_time",),
}

Kpi = Callable[[DataFrame], DataFrame]

# Returns the event stream for a query that computes the given KPIs.
Feed = Callable[[Collection[Result]], DataFrame]

# Each windowed KPI's aggregation function and the name of its window duration setting.
_WINDOWED_KPIS = {
    ITEM: (kpis.item_window_counts, "item_window"),
    ACTIVE_USERS: (kpis.active_users, "active_users_window"),
    REVENUE: (kpis.revenue_by_window, "revenue_window"),
    EVENT_RATE: (kpis.event_rate, "event_rate_window"),
}

# Cumulative-scope queries. They are separate because a watermark would force a scan of the totals
# state in every batch, sketches would slow plain counts, and only purchases close revenue windows.
_KPIS_BY_QUERY = {
    "totals": (USER, AVERAGE, FUNNEL, CATEGORY),
    "counts": (ITEM, EVENT_RATE),
    "sketches": (ACTIVE_USERS,),
    "purchases": (REVENUE,),
}

# Non-windowed KPIs. They are stateless in batch scope.
_TOTALS_KPIS: dict[Result, Kpi] = {
    USER: kpis.user_totals,
    AVERAGE: lambda events: kpis.avg_interactions(events).dropna(),
    FUNNEL: kpis.item_funnel,
    CATEGORY: kpis.category_sales,
}


@dataclass(frozen=True)
class KpiSettings:
    """The KPIs to compute, their scope and their window durations.

    If ``max_clock_lead`` is set, windows exclude events whose event time is more than that far
    ahead of their arrival time.
    """

    results: tuple[Result, ...] = KPI_RESULTS
    scope: str = CUMULATIVE
    lateness: timedelta = ALLOWED_LATENESS
    max_clock_lead: timedelta | None = None
    item_window: timedelta = kpis.ITEM_WINDOW
    active_users_window: timedelta = kpis.ACTIVE_USERS_WINDOW
    revenue_window: timedelta = kpis.REVENUE_WINDOW
    event_rate_window: timedelta = kpis.EVENT_RATE_WINDOW

    def __post_init__(self):
        if self.scope not in (CUMULATIVE, BATCH):
            raise ValueError(
                f"scope must be {CUMULATIVE!r} or {BATCH!r}, not {self.scope!r}"
            )
        if not self.results or not set(self.results) <= set(KPI_RESULTS):
            raise ValueError("results must be one or more of the eight KPI results")
        if self.lateness < timedelta(0):
            raise ValueError("lateness cannot be negative")
        for _, setting in _WINDOWED_KPIS.values():
            if getattr(self, setting) <= timedelta(0):
                raise ValueError(f"{setting} must be longer than zero")

    @property
    def widths(self) -> dict[Result, timedelta]:
        """The window duration of each selected windowed KPI."""
        return {
            r: getattr(self, _WINDOWED_KPIS[r][1])
            for r in self.results
            if r in _WINDOWED_KPIS
        }

    @property
    def queries(self) -> dict[str, list[Result]]:
        """The selected KPIs, grouped by the name of the streaming query that computes them."""
        groups = _KPIS_BY_QUERY
        if self.scope == BATCH:
            groups = {"batch_totals": _TOTALS_KPIS} | {
                f"batch_{r.name}": (r,) for r in _WINDOWED_KPIS
            }
        selected = {
            name: [r for r in group if r in self.results]
            for name, group in groups.items()
        }
        return {name: results for name, results in selected.items() if results}


def get_input_columns(results: Iterable[Result]) -> list[str]:
    """Return the distinct event columns required by these KPIs."""
    return sorted({column for result in results for column in KPI_INPUTS[result]})


def to_batch_scope(result: Result) -> Result:
    """Return the table definition of ``result`` for batch scope."""
    keys = () if result.time else result.keys
    return replace(result.with_columns("batch_id bigint"), keys=keys, time=None)


def make_decoding_feed(messages: DataFrame) -> Feed:
    """Return a feed that decodes raw ``messages``, parsing only what each query's KPIs need."""

    def decode_for_kpis(results: Collection[Result]) -> DataFrame:
        decode = (
            decode_purchases if set(results) <= {REVENUE, CATEGORY} else decode_events
        )
        return decode(messages, get_input_columns(results))

    return decode_for_kpis


def start_kpis(
    runner: StreamRunner,
    events: DataFrame | Feed,
    target: Target,
    settings: KpiSettings = KpiSettings(),
) -> None:
    """Start or resume the queries that write each selected KPI to its own sink in ``target``."""
    feed = (lambda results: events) if isinstance(events, DataFrame) else events
    sinks = claim_sinks(runner, target, settings)
    start = _start_cumulative if settings.scope == CUMULATIVE else _start_per_batch
    for name, results in settings.queries.items():
        query_sinks = {result: sinks[result] for result in results}
        start(
            runner,
            name,
            _apply_max_clock_lead(feed(results), settings),
            query_sinks,
            settings,
        )


def claim_sinks(
    runner: StreamRunner, target: Target, settings: KpiSettings
) -> dict[Result, Sink]:
    """Return each KPI's sink, rejecting settings or stored rows that don't match the checkpoint."""
    runner.pin("scope", settings.scope)
    for result, duration in settings.widths.items():
        runner.pin(_WINDOWED_KPIS[result][1], duration.total_seconds())
    sinks = {}
    for name, results in settings.queries.items():
        runner.pin(name, "+".join(result.name for result in results))
        for result in results:
            sinks[result] = target.table(
                to_batch_scope(result) if settings.scope == BATCH else result
            )
            if not runner.root.holds(f"{HANDOVER}/{name}"):
                runner.claim(name, sinks[result])
    return sinks


def seed_kpis(
    runner: StreamRunner,
    history: DataFrame,
    target: Target,
    settings: KpiSettings = KpiSettings(),
) -> None:
    """Backfill the KPIs from ``history`` so that ``start_kpis`` continues from those values.

    The stream will skip events that arrived at or before the history's last arrival time. Seeding
    is idempotent and can be repeated at any time.
    """
    if Handover.find(runner):
        return
    if settings.scope == BATCH or any(map(runner.root.holds, settings.queries)):
        raise ValueError(
            "only cumulative KPIs that have not been streamed yet can be seeded"
        )
    sinks = claim_sinks(runner, target, settings)
    events = _apply_max_clock_lead(history, settings)
    for name in settings.queries:
        runner.root.touch(f"{HANDOVER}/{name}")

    def backfill_kpi(result: Result) -> None:
        duration = settings.widths.get(result)
        df = (
            _WINDOWED_KPIS[result][0](events, duration)
            if duration
            else _TOTALS_KPIS[result](events)
        )
        sinks[result].write(
            kpis.throughput_of_counts(df) if result == ITEM else df, HANDOVER
        )

    run_concurrently(runner.spark, [partial(backfill_kpi, result) for result in sinks])
    increments = {
        name: tallies.pre_aggregate_increments(
            tallies.build_increments(events, results, settings.widths)
        )
        for name, results in settings.queries.items()
    }
    Handover.record(runner, increments, latest(history, "arrived_at"))


def _apply_max_clock_lead(events: DataFrame, settings: KpiSettings) -> DataFrame:
    max_lead = settings.max_clock_lead
    if max_lead is None or "event_time" not in events.columns:
        return events
    return nullify_future_event_times(events, max_lead)


def _start_cumulative(
    runner: StreamRunner,
    name: str,
    events: DataFrame,
    sinks: Mapping[Result, Sink],
    settings: KpiSettings,
) -> None:
    if handover := Handover.find(runner):
        events = handover.after_cutover(events)
    elif runner.root.holds(HANDOVER):
        raise ValueError("seeding this checkpoint stopped midway; seed it again")
    watermark_metadata = {}
    lateness = runner.lateness(settings.lateness)
    if lateness is not None and sinks.keys() <= _WINDOWED_KPIS.keys():
        # Cap the watermark column at arrival time so that clock skew cannot close windows early.
        clock = greatest("event_time", timestamp_literal(EPOCH))
        clock = least(clock, "arrived_at") if "arrived_at" in events.columns else clock
        events = events.withColumn("clock", clock).withWatermark(
            "clock", to_interval_string(lateness)
        )
        watermark_metadata = events.schema["clock"].metadata
    increments = tallies.build_increments(events, sinks, settings.widths)
    if handover:
        increments = handover.with_history(increments, name)
    # Propagate the watermark metadata, as ``window`` does, so Spark evicts state by this column.
    increments = increments.withMetadata("closes_at", watermark_metadata)
    runner.start(
        name,
        tallies.build_running_aggregates(increments, sinks),
        _AggregateWriter(runner, sinks),
    )


class _AggregateWriter:
    """Writes each micro-batch of updated aggregates to the sinks concurrently."""

    def __init__(self, runner: StreamRunner, sinks: Mapping[Result, Sink]):
        self._direct = {
            r: sink for r, sink in sinks.items() if r not in (ITEM, AVERAGE)
        }
        self._ledger = ThroughputWriter(runner, sinks[ITEM]) if ITEM in sinks else None
        self._engagement = (
            EngagementWriter(runner, sinks[AVERAGE]) if AVERAGE in sinks else None
        )

    def __call__(self, batch: MicroBatch) -> None:
        writes = [partial(self._write, batch, result) for result in self._direct]
        if len(writes) == 1 and not (self._ledger or self._engagement):
            return writes[0](None)
        with cached(batch.rows) as updates_df:
            item_row_count, event_count, new_user_count, *row_counts = (
                updates_df.selectExpr(
                    f"count_if({tallies.build_result_predicate(ITEM)})",
                    f"max(events) filter (where kpi = '{AVERAGE.name}')",
                    (
                        f"count_if(kpi = '{USER.name}' and is_new)"
                        if self._engagement
                        else "0"
                    ),
                    *(
                        f"count_if({tallies.build_result_predicate(result)})"
                        for result in self._direct
                    ),
                ).first()
            )
            jobs = (
                [partial(self._ledger.update, batch, item_row_count)]
                if item_row_count
                else []
            )
            jobs += (
                [partial(self._engagement.update, batch, event_count, new_user_count)]
                if event_count
                else []
            )
            jobs += [partial(write, count) for write, count in zip(writes, row_counts)]
            run_concurrently(updates_df.sparkSession, jobs)

    def _write(self, batch: MicroBatch, result: Result, count: int | None) -> None:
        self._direct[result].write(
            tallies.select_result_rows(batch.rows, result), batch.tag, count
        )


def _start_per_batch(
    runner: StreamRunner,
    name: str,
    events: DataFrame,
    sinks: Mapping[Result, Sink],
    settings: KpiSettings,
) -> None:
    result, sink = next(iter(sinks.items()))
    if result in _TOTALS_KPIS:
        # Select explicitly because column pruning does not cross the foreachBatch boundary.
        runner.start(
            name,
            events.select(*get_input_columns(sinks)),
            partial(_store_totals, sinks),
        )
        return
    aggregate, _ = _WINDOWED_KPIS[result]
    windowed_df = aggregate(
        events, settings.widths[result], runner.lateness(settings.lateness)
    )
    batch_handler = partial(_store_batch, sink)
    if result == ITEM:
        batch_handler = partial(batch_handler, kpi=kpis.throughput_of_counts)
    runner.start(name, windowed_df, batch_handler)


def _store_batch(sink: Sink, batch: MicroBatch, kpi: Kpi = lambda df: df) -> None:
    # A plain literal would be inlined by codegen, forcing a recompile for every batch.
    batch_id_expr = f"explode(array({batch.id})) as batch_id"
    sink.write(kpi(batch.rows).selectExpr("*", batch_id_expr), batch.tag)


def _store_totals(sinks: Mapping[Result, Sink], batch: MicroBatch) -> None:
    writes = [
        partial(_store_batch, sinks[result], batch, _TOTALS_KPIS[result])
        for result in sinks
    ]
    shared_df = (
        kpis.user_totals(batch.rows) if sinks.keys() == {USER, AVERAGE} else batch.rows
    )
    with cached(shared_df) if len(writes) > 1 else nullcontext():
        run_concurrently(batch.rows.sparkSession, writes)
