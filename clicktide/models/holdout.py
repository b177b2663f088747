"""Time-based train/test split for model evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktide.functions.time import DAY, timestamp_literal
from clicktide.operators.frames import latest


def last_week_start(history: DataFrame) -> datetime | None:
    """Return midnight UTC six days before the latest arrival date, or ``None`` if there is none."""
    latest_arrival = latest(history, "arrived_at")
    if latest_arrival is None:
        return None
    return latest_arrival.replace(hour=0, minute=0, second=0, microsecond=0) - 6 * DAY


def before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows whose event time is before ``cutoff``."""
    return events.filter(col("event_time") < timestamp_literal(cutoff))
