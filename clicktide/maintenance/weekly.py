"""Store item throughput as one result per week and aggregate it across weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from clicktide.functions.time import week_start_date, utc_date
from clicktide.operators.kpis import (
    combined_throughput,
    item_window_counts,
    throughput_of_counts,
)
from clicktide.sinks.results import ITEM
from clicktide.sinks.store import ResultStore


def store_weekly_throughput(events: DataFrame, store: ResultStore) -> None:
    """Overwrite the ``item_<Monday>`` result for each UTC week that has item events."""
    week_start = week_start_date(utc_date("window_start")).cast("string")
    result_name = concat(lit(f"{ITEM.name}_"), week_start)
    counts_df = item_window_counts(events).withColumn("result", result_name)
    store.replace_each(throughput_of_counts(counts_df, "result"), like=ITEM)


def aggregate_stored_throughput(
    store: ResultStore, pattern: str = f"{ITEM.name}*"
) -> DataFrame:
    """Aggregate throughput per item across all results matching ``pattern``.

    ``peak_result`` is the first result, by name, in which the item reached its peak.
    """
    peak_result = F.min(struct(-col("max_per_sec"), "result"))["result"]
    grouped_by_item = store.scan(pattern, like=ITEM).groupBy("item_id")
    return grouped_by_item.agg(
        count("*").alias("results"),
        *combined_throughput(),
        peak_result.alias("peak_result"),
    )
