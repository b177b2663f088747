"""User activity, retention and reach reports."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import audience, reach
from clicktide.operators.frames import cast_decimals_to_double
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.sinks.results import Result
from clicktide.sources.tables import read_catalog, read_history, read_shoppers

DAILY_AUDIENCES = Result(
    "daily_audiences",
    "event_date date, category string, audience binary",
    ("event_date", "category"),
)


def active_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of active and new users per five-minute window."""
    return audience.active_and_new_users(read_history(spark, data_dir))


ACTIVE_USERS_EXACT_SQL = f"""
WITH {sql.HISTORY}, timed AS (
    SELECT user_id, {sql.floor_to(5 * sql.MINUTE)} AS w,
           min({sql.floor_to(5 * sql.MINUTE)}) OVER (PARTITION BY user_id) AS first_w
    FROM e WHERE t IS NOT NULL
)
SELECT make_timestamp(w) AS window_start, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (w = first_w) AS new_users
FROM timed GROUP BY w"""


def shopper_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity with the average for every user in the shoppers table or event history."""
    history = read_history(spark, data_dir)
    shoppers = read_shoppers(spark, data_dir)
    return cast_decimals_to_double(audience.shopper_profiles(history, shoppers))


SHOPPER_ENGAGEMENT_SQL = f"""
WITH {sql.HISTORY}, {sql.KPIS}, users AS (
    SELECT user_id FROM shoppers UNION SELECT user_id FROM e WHERE user_id IS NOT NULL
)
SELECT user_id, user_id IN (SELECT user_id FROM shoppers) AS listed,
       count(arrived) AS total_interactions, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (interaction_type = 'purchase') AS purchases,
       {sql.PURCHASE_REVENUE}::DOUBLE AS revenue, make_timestamp(max(t)) AS last_seen,
       count(arrived) / (SELECT avg_interactions_per_user FROM avg_kpi) AS vs_average
FROM users LEFT JOIN e USING (user_id) GROUP BY user_id"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first-seen week."""
    return audience.retention_cohorts(read_history(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH {sql.HISTORY}, weeks AS (
    SELECT DISTINCT user_id, {sql.monday_of()} AS week
    FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL
), users AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN users USING (user_id) GROUP BY cohort_week, week_no, cohort_size"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts for each day."""
    return audience.rolling_active_users(read_history(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.HISTORY}, active AS (
    SELECT DISTINCT user_id, {sql.date_of()} AS day
    FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date GROUP BY event_date"""


def reach_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily user sketches per category, then estimate daily, weekly and total reach."""
    sketches = WorkFolder(spark, work_dir).store.table(DAILY_AUDIENCES)
    sketches.replace(reach.daily_audiences(read_history(spark, data_dir)))
    return reach.reach_by_period(sketches.read())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of catalog categories."""
    return reach.audience_overlap(
        read_history(spark, data_dir), read_catalog(spark, data_dir)
    )
