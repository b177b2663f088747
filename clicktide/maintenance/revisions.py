"""Build and compact the revision log for active-user windows.

A chart that sums the raw log counts each window once per revision. Compaction keeps the latest
revision and records the overcount that the superseded revisions would have caused.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from clicktide.functions.measures import all_not_null, zero_if_null
from clicktide.functions.time import window_start
from clicktide.operators.kpis import ACTIVE_USERS_WINDOW
from clicktide.sinks.results import Result
from clicktide.sinks.store import ResultTable

# ``revisions`` and ``overcount`` summarize the rows merged by compaction; both are null until then.
REVISION_LOG = Result(
    "active_user_revisions",
    "window_start timestamp, batch_no bigint, active_users bigint, "
    "revisions bigint, overcount bigint",
)


def active_user_revisions(
    history: DataFrame, window_duration: timedelta = ACTIVE_USERS_WINDOW
) -> DataFrame:
    """Return each window's exact cumulative distinct user count after each batch with events in it."""
    activity_df = history.filter(all_not_null("event_time")).select(
        window_start("event_time", window_duration).alias("window_start"),
        "batch_no",
        "user_id",
    )
    first_batch = F.min("batch_no").alias("batch_no")
    first_seen_df = activity_df.groupBy("window_start", "user_id").agg(first_batch)
    new_users_df = (
        first_seen_df.unionByName(activity_df.drop("user_id"), allowMissingColumns=True)
        .groupBy("window_start", "batch_no")
        .agg(count("user_id").alias("new_users"))
    )
    cumulative_window = Window.partitionBy("window_start").orderBy("batch_no")
    return new_users_df.select(
        "window_start",
        "batch_no",
        F.sum("new_users").over(cumulative_window).alias("active_users"),
        lit(None).alias("revisions"),
        lit(None).alias("overcount"),
    )


def latest_revisions(log: DataFrame) -> DataFrame:
    """Return the latest revision per window. Accepts compacted rows, new revisions or both."""
    latest_count = max_by("active_users", "batch_no")
    return log.groupBy("window_start").agg(
        F.max("batch_no").alias("batch_no"),
        latest_count.alias("active_users"),
        F.sum(coalesce("revisions", lit(1))).alias("revisions"),
        (F.sum(col("active_users") + zero_if_null("overcount")) - latest_count).alias(
            "overcount"
        ),
    )


def compact_revisions(log: ResultTable) -> None:
    """Compact the stored log. Readers see the old log until the new version is committed."""
    log.compact(latest_revisions)
