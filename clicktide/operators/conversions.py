"""Conversion analysis: cart abandonment, click attribution and purchase lead time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from clicktide.functions.measures import (
    all_not_null,
    is_purchase,
    is_stage,
    nulls_last_sort_key,
    zero_if_null,
)
from clicktide.functions.time import (
    MINUTE,
    SECOND,
    seconds_between,
    shift_timestamp,
    window_index,
)
from clicktide.operators.skew import join_dimension, with_preceding_max
from clicktide.schema import ADD_TO_CART, CLICK, PURCHASE, VIEW
from clicktide.workspace import materialize

CART_ABANDONMENT_TIMEOUT = 30 * MINUTE
CLICK_ATTRIBUTION_WINDOW = 180 * SECOND


def first_carts(events: DataFrame) -> DataFrame:
    """Return each session's first cart event; ties sort by user, item and price, nulls last."""
    cart_columns = ("event_time", "user_id", "item_id", "price_usd")
    carts = events.filter(
        all_not_null("session_id", "event_time") & is_stage(ADD_TO_CART)
    )
    earliest = carts.groupBy("session_id").agg(
        F.min(nulls_last_sort_key(*cart_columns)).alias("cart")
    )
    interaction_type = lit(ADD_TO_CART).alias("interaction_type")
    return earliest.select(
        "session_id", *(f"cart.{name}" for name in cart_columns), interaction_type
    )


def abandoned_carts(
    events: DataFrame, timeout: timedelta = CART_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Return first carts not followed by a purchase in their session within ``timeout``, inclusive.

    That period covers the end of one tumbling window of the same size and the start of the next, so
    the join needs only the first and last purchase per window, however many a session has.
    """
    purchases = (
        events.filter(all_not_null("session_id", "event_time") & is_purchase())
        .withColumn("n", window_index("event_time", timeout))
        .groupBy(col("session_id").alias("buyer"), "n")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .selectExpr(
            "buyer", "stack(2, n, last, n - 1, first) as (cart_window, purchase_time)"
        )
    )
    carts = first_carts(events).withColumnRenamed("event_time", "cart_time")
    join_condition = (
        (col("session_id") == col("buyer"))
        & (window_index("cart_time", timeout) == col("cart_window"))
        & col("purchase_time").between(
            col("cart_time"), shift_timestamp("cart_time", timeout)
        )
    )
    return carts.join(purchases, join_condition, "left_anti").drop("interaction_type")


def attribute_purchases(
    events: DataFrame, lookback: timedelta = CLICK_ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each distinct purchase time in a session to the last click within ``lookback``."""
    distinct_events = (
        events.filter(all_not_null("session_id", "event_time"))
        .filter(col("interaction_type").isin(CLICK, PURCHASE))
        .select("session_id", "event_time", "interaction_type")
        .distinct()
    )
    # On equal timestamps, a click sorts alphabetically before a purchase.
    order_by = ["event_time", "interaction_type"]
    clicked_at = when(is_stage(CLICK), col("event_time"))
    matched = with_preceding_max(
        distinct_events, "session_id", order_by, "last_click", clicked_at, lookback
    )
    click_time = when(
        col("last_click") >= shift_timestamp("event_time", -lookback), col("last_click")
    )
    return matched.filter(is_purchase()).select(
        "session_id",
        col("event_time").alias("purchase_time"),
        click_time.alias("click_time"),
        seconds_between(click_time, "event_time").alias("delay_seconds"),
    )


def purchase_lead_time(events: DataFrame) -> DataFrame:
    """Compute view counts and lead times up to each user's first purchase of each item."""
    join_keys = ["user_id", "item_id"]
    valid_events = events.filter(all_not_null(*join_keys, "event_time"))
    purchases = materialize(
        valid_events.filter(is_purchase())
        .groupBy(*join_keys)
        .agg(F.min("event_time").alias("purchase_time"))
    )
    views = valid_events.filter(is_stage(VIEW)).select(
        *join_keys, "session_id", "event_time"
    )
    view_stats = (
        join_dimension(views, purchases, join_keys, "inner")
        .filter(col("event_time") <= col("purchase_time"))
        .groupBy(*join_keys)
        .agg(
            count_distinct("event_time").alias("views"),
            count_distinct("session_id").alias("sessions"),
            F.min("event_time").alias("first_view"),
            F.max("event_time").alias("last_view"),
        )
    )
    return purchases.join(view_stats, join_keys, "left").select(
        *join_keys,
        "purchase_time",
        zero_if_null("views").alias("views"),
        zero_if_null("sessions").alias("sessions"),
        seconds_between("first_view", "purchase_time").alias("lead_seconds"),
        seconds_between("last_view", "purchase_time").alias("last_view_seconds"),
    )
