"""Item popularity and revenue concentration metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from clicktide.functions.measures import all_not_null, is_purchase, zero_if_null
from clicktide.operators.ranking import top_n
from clicktide.operators.skew import with_running_sums


def _events_per_item(events: DataFrame) -> DataFrame:
    return events.groupBy("item_id").agg(count("*").alias("events"))


def item_popularity(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` items by event count plus an "Other" row, each with its share."""
    return top_n(_events_per_item(events), "item_id", "events", n, F.sum, share=True)


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Rank all sold items by revenue and compute the cumulative share of total revenue."""
    revenue = col("total_revenue")
    item_sales = (
        events.filter(is_purchase() & all_not_null("item_id"))
        .groupBy("item_id")
        .agg(
            count("*").alias("total_units"),
            zero_if_null(F.sum("price_usd")).alias("total_revenue"),
        )
    )
    ranked = with_running_sums(
        item_sales,
        [],
        [revenue.desc(), col("item_id")],
        {"rank": lit(1), "earned": revenue},
    )
    grand_total = ranked.agg(F.sum(revenue).cast("double")).scalar()
    share = try_divide(col("earned").cast("double"), grand_total)
    return ranked.select(*item_sales.columns, "rank", share.alias("cumulative_share"))


def popularity_curves(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit ``ln(events) = intercept - exponent * ln(rank)`` by least squares per catalog category.

    Categories with fewer than two items with events are excluded. ``r_squared`` is null if all
    items have the same event count.
    """
    categories = catalog.filter(all_not_null("category")).select("item_id", "category")
    item_counts = _events_per_item(events).join(categories, "item_id")
    order_by = [col("events").desc(), col("item_id")]
    ranked = with_running_sums(item_counts, ["category"], order_by, {"rank": lit(1)})
    y, x = log("events"), log("rank")
    has_variance = F.min("events") < F.max("events")
    curves = ranked.groupBy("category").agg(
        count("*").alias("items"),
        when(has_variance, -regr_slope(y, x)).otherwise(0.0).alias("exponent"),
        regr_intercept(y, x).alias("intercept"),
        when(has_variance, regr_r2(y, x)).alias("r_squared"),
    )
    return curves.filter(col("items") >= 2)
