"""Reports on sessions and conversion paths."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import conversions, sessions
from clicktide.plans import sql
from clicktide.sources.tables import read_history

_WITH_SESSION_EVENTS = f"""
WITH {sql.HISTORY}, s AS (SELECT * FROM e WHERE session_id IS NOT NULL AND t IS NOT NULL)"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each funnel stage in order, with conversion rate and mean delay."""
    return sessions.session_funnel(read_history(spark, data_dir))


SESSION_FUNNEL_SQL = f"""{_WITH_SESSION_EVENTS}, firsts AS (
    SELECT min(t) FILTER (interaction_type = 'view') AS v,
           min(t) FILTER (interaction_type = 'click') AS c,
           min(t) FILTER (interaction_type = 'add_to_cart') AS a,
           min(t) FILTER (interaction_type = 'purchase') AS p
    FROM s GROUP BY session_id
), stages(stage_no, stage, sessions, delay) AS (
    SELECT 1, 'view', count(v), NULL FROM firsts
    UNION ALL SELECT 2, 'click', count(*), avg(c - v) FROM firsts WHERE v <= c
    UNION ALL SELECT 3, 'add_to_cart', count(*), avg(a - c) FROM firsts WHERE v <= c AND c <= a
    UNION ALL SELECT 4, 'purchase', count(*), avg(p - a) FROM firsts
              WHERE v <= c AND c <= a AND a <= p
)
SELECT stage_no, stage, sessions,
       sessions / nullif(lag(sessions) OVER (ORDER BY stage_no), 0) AS step_rate,
       delay / {sql.SECOND} AS avg_delay_seconds
FROM stages"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions by their observed sequence of interactions."""
    return sessions.session_paths(read_history(spark, data_dir))


SESSION_PATHS_SQL = f"""{_WITH_SESSION_EVENTS}, steps AS (
    SELECT DISTINCT session_id, t, interaction_type AS kind,
           list_position(['view', 'click', 'add_to_cart', 'purchase'], interaction_type) AS stage
    FROM s WHERE interaction_type IS NOT NULL
), paths AS (
    SELECT string_agg(kind, '>' ORDER BY t, stage NULLS LAST, kind) AS path, max(t) - min(t) AS took
    FROM steps GROUP BY session_id
)
SELECT path, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share,
       avg(took) / {sql.SECOND} AS avg_seconds
FROM paths GROUP BY path"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return sessions.concurrent_sessions(read_history(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""{_WITH_SESSION_EVENTS},
spans AS (SELECT min(t) AS opens, max(t) AS closes FROM s GROUP BY session_id),
starts AS (
    SELECT opens AS t, count(*) AS started, sum(count(*)) OVER (ORDER BY opens) AS opened
    FROM spans GROUP BY opens
),
ends AS (SELECT closes, sum(count(*)) OVER (ORDER BY closes) AS closed FROM spans GROUP BY closes),
counts AS (
    SELECT t, started, opened - coalesce(closed, 0) AS n
    FROM starts ASOF LEFT JOIN ends ON t > closes
)
SELECT make_timestamp({sql.floor_to(sql.HOUR)}) AS hour_start,
       sum(started)::BIGINT AS sessions_started, max(n)::BIGINT AS peak_open,
       make_timestamp(first(t ORDER BY n DESC, t)) AS peak_time
FROM counts GROUP BY 1"""


def purchase_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first purchase and prior view count per user and item, across sessions."""
    return conversions.purchase_lead_time(read_history(spark, data_dir))


PURCHASE_LEAD_TIME_SQL = f"""
WITH {sql.HISTORY}, p AS (
    SELECT user_id, item_id, min(t) AS bought FROM e
    WHERE interaction_type = 'purchase' AND user_id IS NOT NULL AND item_id IS NOT NULL
      AND t IS NOT NULL
    GROUP BY ALL
)
SELECT p.user_id, p.item_id, make_timestamp(bought) AS purchase_time,
       count(DISTINCT t) AS views, count(DISTINCT session_id) AS sessions,
       (bought - min(t)) / {sql.SECOND} AS lead_seconds,
       (bought - max(t)) / {sql.SECOND} AS last_view_seconds
FROM p LEFT JOIN (FROM e WHERE interaction_type = 'view') v
       ON v.user_id = p.user_id AND v.item_id = p.item_id AND t <= bought
GROUP BY p.user_id, p.item_id, bought"""
