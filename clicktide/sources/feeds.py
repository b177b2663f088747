"""Adapters that map external event feeds to the event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, lpad, when
from pyspark.sql.types import TimestampNTZType

from clicktide.functions.time import utc_date
from clicktide.operators.codec import with_json_fields
from clicktide.schema import ADD_TO_CART, PRICE_TYPE

_LAST_ITEM_NUMBER = 999
_CATEGORIES = 8


def _event_time(df: DataFrame) -> Column:
    if isinstance(df.schema["ts"].dataType, TimestampNTZType):
        return concat(col("ts").cast("string"), lit("Z")).cast("timestamp")
    return col("ts")


def adapt_activity_feed(df: DataFrame) -> DataFrame:
    """Map rows of ``event_id, ts, user_id, event_type, value, props`` to the event schema.

    The feed has no items, categories, sessions or carts, so they are derived. The item number is
    the JSON field ``k`` in ``props`` (0 to 999), and the category is that number modulo eight. A
    session is one user's UTC day, and a signup maps to an add-to-cart. Timestamps without a time
    zone are treated as UTC.
    """
    parsed_df = with_json_fields(df, "props", ["k"], "fields")
    typed_df = parsed_df.withColumn("k", col("fields.k").try_cast("int"))
    item_number = when(col("k").between(0, _LAST_ITEM_NUMBER), col("k"))
    user_id = col("user_id").cast("string")
    event_type = col("event_type")
    ts = _event_time(df)
    return typed_df.select(
        col("event_id").cast("string"),
        concat(user_id, lit("-"), utc_date(ts).cast("string")).alias("session_id"),
        user_id.alias("user_id"),
        concat(lit("item_"), lpad(item_number.cast("string"), 3, "0")).alias("item_id"),
        concat(lit("cat_"), (item_number % _CATEGORIES).cast("string")).alias(
            "category"
        ),
        col("value").try_cast(PRICE_TYPE).alias("price_usd"),
        when(event_type == "signup", ADD_TO_CART)
        .otherwise(event_type)
        .alias("interaction_type"),
        ts.alias("event_time"),
    )
