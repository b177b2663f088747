"""Repair stored revenue by adding the late purchases that a stream dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from clicktide.functions.measures import all_not_null, is_purchase
from clicktide.operators.kpis import REVENUE_WINDOW, revenue_by_window
from clicktide.operators.lateness import is_late, with_watermark
from clicktide.operators.windows import ALLOWED_LATENESS, group_by_window
from clicktide.schema import HISTORY_SCHEMA, to_ddl
from clicktide.session import run_concurrently
from clicktide.sinks.results import REVENUE, Result
from clicktide.sinks.store import ResultStore, ResultTable

LATE_PURCHASES = Result("late_purchases", to_ddl(HISTORY_SCHEMA))


def separate_late_purchases(
    history: DataFrame, store: ResultStore, lateness: timedelta = ALLOWED_LATENESS
) -> None:
    """Simulate streaming ``history`` and store the on-time revenue and the dropped late purchases.

    Each table is written only once, so reruns are no-ops.
    """
    watermarked_df = with_watermark(history, lateness, moved_by=is_purchase())
    purchases = watermarked_df.filter(is_purchase() & all_not_null("event_time"))
    is_late_event = is_late(REVENUE_WINDOW)
    tag = "streamed"
    run_concurrently(
        history.sparkSession,
        [
            lambda: store.table(REVENUE).replace(
                revenue_by_window(purchases.filter(~is_late_event)), tag
            ),
            lambda: store.table(LATE_PURCHASES).replace(
                purchases.filter(is_late_event), tag
            ),
        ],
    )


def repair_revenue(
    revenue_table: ResultTable, late_purchases: DataFrame, repair_id: str
) -> DataFrame:
    """Add ``late_purchases`` to their one-minute windows and return the revenue before and after.

    Only affected windows are written and returned. ``repair_id`` is the idempotency key for this set
    of purchases, so reusing it is a no-op. Sums ignore null prices and are null if all prices are.
    """
    tag = f"repair.{repair_id}"
    revenue_before = col("revenue_before")
    late_revenue = col("missed")
    stored_df = revenue_table.read(before=tag).withColumnRenamed(
        "sum_price_usd", "revenue_before"
    )
    affected_windows_df = (
        group_by_window(late_purchases, REVENUE_WINDOW)
        .agg(count("*").alias("late_purchases"), F.sum("price_usd").alias("missed"))
        .join(stored_df, "window_start", "left")
    )
    corrected_revenue = coalesce(
        revenue_before + late_revenue, revenue_before, late_revenue
    )
    revenue_table.write(
        affected_windows_df.withColumn("sum_price_usd", corrected_revenue), tag
    )

    repaired_df = revenue_table.read().withColumnRenamed(
        "sum_price_usd", "revenue_after"
    )
    return affected_windows_df.drop("missed").join(repaired_df, "window_start")
