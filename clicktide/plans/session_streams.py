"""Stateful streaming jobs that track sessions and users over the event history.

The history is a bounded backlog, so no events are dropped as late regardless of
``files_per_batch``, and pending state is flushed at the end of the input. An interrupted run can
resume from its ``work_dir``; a completed run accepts no further events.
"""

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.sources.tables import stream_history
from clicktide.streaming.outcomes import (
    ABANDONED_CARTS,
    ATTRIBUTED_PURCHASES,
    start_attribution,
    start_cart_alerts,
)
from clicktide.streaming.visits import VISITS, signal_end_of_stream, start_visits

_WITH_SESSION_EVENTS = f"""
WITH {sql.HISTORY}, s AS (SELECT * FROM e WHERE session_id IS NOT NULL AND t IS NOT NULL)"""


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert for each session with no purchase within 30 minutes of its first cart add."""
    work = WorkFolder(spark, work_dir)
    events = stream_history(spark, data_dir, files_per_batch)
    with work.runner() as runner:
        sink = work.store.table(ABANDONED_CARTS)
        alert_job = start_cart_alerts(runner, events, sink)
        runner.wait()
    alert_job.finish()
    return work.report(ABANDONED_CARTS)


STREAM_ABANDONED_CARTS_SQL = f"""{_WITH_SESSION_EVENTS}, carts AS (
    SELECT * FROM s WHERE interaction_type = 'add_to_cart'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY t, user_id, item_id, price_usd) = 1
)
SELECT session_id, make_timestamp(t) AS cart_time, user_id, item_id, price_usd::DOUBLE AS price_usd
FROM carts c WHERE NOT EXISTS (
    FROM s WHERE s.session_id = c.session_id AND s.interaction_type = 'purchase'
             AND s.t BETWEEN c.t AND c.t + {30 * sql.MINUTE})"""


def stream_click_to_purchase(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Attribute each purchase to its session's last click within a three-minute lookback window."""
    work = WorkFolder(spark, work_dir)
    events = stream_history(spark, data_dir, files_per_batch)
    with work.runner() as runner:
        sink = work.store.table(ATTRIBUTED_PURCHASES)
        attribution_job = start_attribution(runner, events, sink)
        runner.wait()
    attribution_job.finish()
    return work.report(ATTRIBUTED_PURCHASES)


STREAM_CLICK_TO_PURCHASE_SQL = f"""{_WITH_SESSION_EVENTS}
SELECT p.session_id, make_timestamp(p.t) AS purchase_time, make_timestamp(max(c.t)) AS click_time,
       (p.t - max(c.t)) / {sql.SECOND} AS delay_seconds
FROM (FROM s WHERE interaction_type = 'purchase') p
LEFT JOIN (FROM s WHERE interaction_type = 'click') c
       ON c.session_id = p.session_id AND c.t BETWEEN p.t - {180 * sql.SECOND} AND p.t
GROUP BY p.session_id, p.t"""


def stream_user_visits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    work = WorkFolder(spark, work_dir)
    events = stream_history(spark, data_dir, files_per_batch)
    with work.runner() as runner:
        start_visits(runner, events, work.store.table(VISITS)).awaitTermination()
        signal_end_of_stream(runner)
        start_visits(runner, events, work.store.table(VISITS)).awaitTermination()
    return work.report(VISITS)


STREAM_USER_VISITS_SQL = f"""
WITH {sql.HISTORY}, pauses AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause
    FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > {30 * sql.MINUTE}) OVER timeline AS visit
    FROM pauses WINDOW timeline AS (PARTITION BY user_id ORDER BY t)
)
SELECT user_id, make_timestamp(min(t)) AS visit_start, make_timestamp(max(t)) AS visit_end,
       count(*) AS events, count(*) FILTER (interaction_type = 'purchase') AS purchases,
       {sql.PURCHASE_REVENUE}::DOUBLE AS revenue
FROM numbered GROUP BY user_id, visit"""
