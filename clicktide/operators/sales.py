"""Sales reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id, lit

from clicktide.functions.measures import is_purchase
from clicktide.functions.time import utc_date

# Cube level names, indexed by grouping ID.
_LEVELS = ["category_day", "category", "day", "all"]


def sales_rollup(events: DataFrame) -> DataFrame:
    """Aggregate units, revenue and distinct buyers over a cube of category and UTC day.

    ``level`` distinguishes nulls in the data from the nulls in subtotal rows. Purchases are
    pre-aggregated per buyer, so that the cube expands those totals rather than the raw events.
    """
    per_buyer = (
        events.filter(is_purchase())
        .groupBy("category", utc_date("event_time").alias("event_date"), "user_id")
        .agg(count("*").alias("units"), F.sum("price_usd").alias("revenue"))
    )
    cube = per_buyer.cube("category", "event_date").agg(
        lit(_LEVELS)[grouping_id()].alias("level"),
        F.sum("units").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
        count_distinct("user_id").alias("buyers"),
    )
    return cube.select(
        "level", "category", "event_date", "total_units", "total_revenue", "buyers"
    )
