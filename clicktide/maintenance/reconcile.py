"""Reconcile stored KPI totals against their source events."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from clicktide.functions.measures import all_not_null, is_purchase, zero_if_null
from clicktide.operators.frames import union_all
from clicktide.sinks.results import (
    CATEGORY,
    EVENT_RATE,
    FUNNEL,
    ITEM,
    REVENUE,
    USER,
    Result,
)
from clicktide.sinks.store import ResultStore
from clicktide.workspace import materialize

# KPIs whose stored values can be summed and compared with the source total.
ADDITIVE_RESULTS = (ITEM, USER, EVENT_RATE, FUNNEL, REVENUE, CATEGORY)

_DECIMAL_TYPE = "decimal(38,2)"


class ReconciliationError(RuntimeError):
    """Raised when a stored KPI total does not match its source data."""


class _ReconciliationRule(NamedTuple):
    per_event: Column
    stored_column: str
    needed_to_store: tuple[str, ...]


def _build_reconciliation_rules() -> dict[Result, _ReconciliationRule]:
    event_count = lit(1)
    purchase_count = when(is_purchase(), 1)
    revenue = when(is_purchase(), col("price_usd"))
    return {
        ITEM: _ReconciliationRule(
            event_count, "total_interactions", ("item_id", "event_time")
        ),
        USER: _ReconciliationRule(event_count, "total_interactions", ("user_id",)),
        EVENT_RATE: _ReconciliationRule(event_count, "rps", ("event_time",)),
        FUNNEL: _ReconciliationRule(purchase_count, "purchase", ("item_id",)),
        REVENUE: _ReconciliationRule(revenue, "sum_price_usd", ("event_time",)),
        CATEGORY: _ReconciliationRule(revenue, "total_revenue", ("category",)),
    }


def _decimal_sum(column: Column | str, alias: str) -> Column:
    return zero_if_null(F.sum(column)).cast(_DECIMAL_TYPE).alias(alias)


def reconcile(history: DataFrame, store: ResultStore) -> DataFrame:
    """Return ``source_total``, ``left_out`` and ``stored_total`` for each additive KPI.

    ``left_out`` is the amount excluded because a required column is null. Raises
    ``ReconciliationError`` unless ``stored_total + left_out`` equals ``source_total`` to the cent.
    """
    rules = _build_reconciliation_rules()
    source_aggregates = [
        struct(
            lit(result.name).alias("kpi"),
            _decimal_sum(rule.per_event, "source_total"),
            _decimal_sum(
                when(~all_not_null(*rule.needed_to_store), rule.per_event), "left_out"
            ),
        )
        for result, rule in rules.items()
    ]
    source_df = history.agg(array(*source_aggregates).alias("kpis")).select(
        inline("kpis")
    )
    stored_df = union_all(
        store.read(result).agg(
            lit(result.name).alias("kpi"),
            _decimal_sum(rule.stored_column, "stored_total"),
        )
        for result, rule in rules.items()
    )
    report_df = materialize(source_df.join(stored_df, "kpi"))
    mismatches = report_df.filter("stored_total + left_out != source_total").collect()
    if mismatches:
        raise ReconciliationError(
            "; ".join(
                f"{row.kpi} holds {row.stored_total} instead of {row.source_total - row.left_out}"
                for row in mismatches
            )
        )
    return report_df
