"""Streaming sales aggregations beyond the basic category KPI."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.measures import is_purchase
from clicktide.functions.time import HOUR
from clicktide.operators.catalog import sales_by_catalog_category
from clicktide.operators.windows import ALLOWED_LATENESS
from clicktide.sinks.results import MONEY_TYPE, Result, Sink
from clicktide.sinks.store import ResultTable
from clicktide.streaming.redelivery import keep_first_occurrences
from clicktide.streaming.runner import MicroBatch, StreamRunner

CATALOG_SALES = Result(
    "catalog_sales",
    "window_start timestamp, category string, "
    f"total_units bigint, total_revenue {MONEY_TYPE}, discount {MONEY_TYPE}",
    ("window_start", "category"),
)

_DEDUPLICATED_SALES_NAME = "deduplicated_sales"


def start_deduplicated_sales(
    runner: StreamRunner, events: DataFrame, sales_table: ResultTable
) -> StreamingQuery:
    """Maintain units and revenue per category in ``sales_table``, deduplicating redeliveries.

    Spark's state store tracks the purchases seen. Each batch adds new ones to the stored totals.
    """

    def upsert_totals(batch: MicroBatch) -> None:
        increments = batch.rows.selectExpr(
            "category",
            "1L as total_units",
            "price_usd as total_revenue",
            "true as changed",
        )
        totals = (
            increments.unionByName(sales_table.read(), allowMissingColumns=True)
            .groupBy("category")
            .agg(
                F.sum("total_units").alias("total_units"),
                F.sum("total_revenue").alias("total_revenue"),
                bool_or("changed").alias("changed"),
            )
        )
        sales_table.write(totals.filter("changed"), batch.tag)

    purchases = keep_first_occurrences(
        events.filter(is_purchase()), "category", "price_usd"
    )
    runner.claim(_DEDUPLICATED_SALES_NAME, sales_table)
    return runner.start(_DEDUPLICATED_SALES_NAME, purchases, upsert_totals)


def start_catalog_sales(
    runner: StreamRunner,
    events: DataFrame,
    catalog: DataFrame,
    sink: Sink,
    window_duration: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain sales and discount per window and catalog category in ``sink``."""
    sales = sales_by_catalog_category(
        events, catalog, window_duration, runner.lateness(lateness)
    )
    return runner.start_into(CATALOG_SALES.name, sales, sink)
