"""Catalog enrichment and reports. The catalog can grow large, so joins use ``join_dimension``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from clicktide.functions.measures import (
    all_not_null,
    conversion_ratios,
    is_purchase,
    zero_if_null,
    stage_counts,
)
from clicktide.functions.time import HOUR, floor_div
from clicktide.operators.skew import join_dimension, with_group_value, with_running_sums
from clicktide.operators.windows import ALLOWED_LATENESS, group_by_window
from clicktide.schema import CLICK, PURCHASE, VIEW
from clicktide.workspace import materialize

UNKNOWN_CATEGORY = "unknown"


def _join_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the catalog to add ``list_category``, ``list_price`` and ``in_catalog``."""
    listings = catalog.selectExpr(
        "item_id",
        "category as list_category",
        "price_usd as list_price",
        "true as in_catalog",
    )
    return join_dimension(events, listings, ["item_id"]).fillna({"in_catalog": False})


def enrich(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Set category and price from the catalog (null for unknown items) and add ``in_catalog``.

    Supports batch and streaming DataFrames.
    """
    enriched = _join_catalog(events, catalog).withColumns(
        {"category": col("list_category"), "price_usd": col("list_price")}
    )
    return enriched.select(
        *dict.fromkeys([*events.columns, "category", "price_usd", "in_catalog"])
    )


def sales_by_catalog_category(
    events: DataFrame,
    catalog: DataFrame,
    window_size: timedelta = HOUR,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate units, revenue and discount from list price per window and catalog category."""
    purchases = events.filter(is_purchase()).select(
        "item_id", "price_usd", "event_time"
    )
    enriched = _join_catalog(purchases, catalog).withColumn(
        "category", coalesce("list_category", lit(UNKNOWN_CATEGORY))
    )
    sales = group_by_window(enriched, window_size, "category", lateness=lateness).agg(
        count("*").alias("total_units"),
        zero_if_null(F.sum("price_usd")).alias("total_revenue"),
        zero_if_null(F.sum(col("list_price") - col("price_usd"))).alias("discount"),
    )
    return sales.drop("window")


def audit_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each item the first matching status: unlisted, unseen, mismatch or ok."""
    # Items have few distinct categories and prices, so pre-aggregating greatly shrinks the join.
    event_counts = (
        events.filter(all_not_null("item_id"))
        .groupBy("item_id", "category", "price_usd")
        .count()
    )

    def count_mismatches(event_column: str, catalog_column: str) -> Column:
        return zero_if_null(
            F.sum(when(col(event_column) != col(catalog_column), col("count")))
        )

    item_stats = (
        _join_catalog(materialize(event_counts), catalog)
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("events"),
            count_mismatches("category", "list_category").alias("category_mismatches"),
            count_mismatches("price_usd", "list_price").alias("price_mismatches"),
        )
    )
    items = item_stats.join(
        catalog.select("item_id", lit(True).alias("listed")), "item_id", "full"
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("events").isNull(), "unseen")
        .when(col("category_mismatches") + col("price_mismatches") > 0, "mismatch")
        .otherwise("ok")
    )
    counts = [zero_if_null(name).alias(name) for name in item_stats.columns[1:]]
    return items.select("item_id", status.alias("status"), *counts)


def conversion_by_price_band(
    events: DataFrame, catalog: DataFrame, num_bands: int = 4
) -> DataFrame:
    """Compute the conversion funnel per catalog category and price band; band 1 is the cheapest.

    Bands within a category have roughly equal item counts, but equal prices always share a band.
    """
    stages = (VIEW, CLICK, PURCHASE)
    stage_sums = [zero_if_null(F.sum(stage)).alias(stage) for stage in stages]
    per_price = (
        catalog.filter(all_not_null("category", "price_usd"))
        .join(events.groupBy("item_id").agg(*stage_counts(stages)), "item_id", "left")
        .groupBy("category", "price_usd")
        .agg(count("*").alias("items"), *stage_sums)
    )
    item_count = col("items")
    ranked = with_running_sums(
        per_price, ["category"], [col("price_usd")], {"up_to": item_count}
    )
    ranked = with_group_value(
        ranked, "category", "in_category", F.sum, item_count, "price_usd"
    )
    band = 1 + floor_div(num_bands * (col("up_to") - item_count), col("in_category"))
    return (
        ranked.groupBy("category", band.cast("int").alias("band"))
        .agg(
            F.sum(item_count).alias("items"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            *stage_sums,
        )
        .withColumns(conversion_ratios())
    )
