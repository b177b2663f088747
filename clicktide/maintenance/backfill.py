"""Backfill stored KPIs from the event history, including late events."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import TimestampType

from clicktide.operators import kpis
from clicktide.operators.frames import union_all
from clicktide.schema import EVENT_SCHEMA, conform_to_schema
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
)
from clicktide.sinks.store import STREAM_TAG_PREFIX, ResultStore

_BACKFILL_TRANSFORMS = {
    ITEM: kpis.item_throughput,
    USER: kpis.user_totals,
    AVERAGE: lambda events: kpis.avg_interactions(events).dropna(),
    FUNNEL: kpis.item_funnel,
    ACTIVE_USERS: partial(kpis.active_users, exact=True),
    REVENUE: kpis.revenue_by_window,
    CATEGORY: kpis.category_sales,
    EVENT_RATE: kpis.event_rate,
}


def backfill(
    history: DataFrame, store: ResultStore, results: Sequence[Result] = KPI_RESULTS
) -> None:
    """Recompute and overwrite ``results`` in ``store``. Nothing is written on a schema mismatch.

    KPIs are computed concurrently, and each scans only the one to three columns it needs.

    Results written by a stream are rejected, because the stream would continue from its own state
    and overwrite the backfill. To rebuild those, seed a new service with ``seed_service``.
    """
    events = conform_to_schema(history, EVENT_SCHEMA)
    for result in results:
        if any(tag.startswith(STREAM_TAG_PREFIX) for tag in store.table(result).tags()):
            raise ValueError(
                f"a stream writes {result.name!r}; seed a new service instead"
            )

    def rebuild(result: Result) -> None:
        store.table(result).replace(_BACKFILL_TRANSFORMS[result](events))

    run_concurrently(
        history.sparkSession, [partial(rebuild, result) for result in results]
    )


def list_metrics(
    store: ResultStore, results: Sequence[Result] = KPI_RESULTS
) -> DataFrame:
    """Unpivot stored KPIs into a single DataFrame of ``kpi, doc_key, metric, amount``.

    Windowed KPIs are keyed by window start in epoch seconds.
    """

    def unpivot_metrics(result: Result) -> DataFrame:
        (key,) = result.keys
        is_windowed = result.schema[key].dataType == TimestampType()
        wide_df = store.read(result).select(
            lit(result.name).alias("kpi"),
            (unix_seconds(key) if is_windowed else col(key))
            .cast("string")
            .alias("doc_key"),
            *(col(name).cast("double") for name in result.values),
        )
        return wide_df.unpivot(["kpi", "doc_key"], result.values, "metric", "amount")

    return union_all(map(unpivot_metrics, results))
