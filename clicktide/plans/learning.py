"""Machine learning plans. Predictive models hold out the last week of history as a test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.time import EPOCH, timestamp_literal
from clicktide.models.forecast import forecast_week
from clicktide.models.holdout import before, last_week_start
from clicktide.models.propensity import (
    score_sessions,
    train_propensity,
    viewed_sessions,
)
from clicktide.models.recommendations import recommend_items
from clicktide.models.segments import segment_users
from clicktide.plans.work import WorkFolder
from clicktide.sources.tables import read_history
from clicktide.workspace import materialize


def purchase_propensity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a propensity model, then score holdout sessions as of their first view."""
    history = read_history(spark, data_dir)
    work = WorkFolder(spark, work_dir)
    cutoff = last_week_start(history) or EPOCH
    model_path = work / work.new_name("propensity")
    sessions = materialize(viewed_sessions(history))
    train_propensity(sessions, cutoff, model_path)
    scored = score_sessions(
        sessions.filter(col("event_time") >= timestamp_literal(cutoff)), model_path
    )
    return scored.selectExpr(
        "session_id", "purchased_at is not null as purchased", "score"
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unseen items to each user."""
    history = read_history(spark, data_dir)
    return recommend_items(before(history, last_week_start(history) or EPOCH))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by all-time views, clicks, cart adds and purchases."""
    return segment_users(read_history(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly event counts with a forecast from the prior three weeks."""
    history = read_history(spark, data_dir)
    cutoff = last_week_start(history)
    forecast = forecast_week(history, cutoff or EPOCH)
    return forecast if cutoff else forecast.limit(0)
