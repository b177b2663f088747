"""Reports on traffic volume over time."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.time import EPOCH
from clicktide.operators import traffic
from clicktide.operators.frames import latest, cast_decimals_to_double
from clicktide.plans import sql
from clicktide.sources.tables import read_history


def item_throughput_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's maximum and minimum event counts per second, minute and hour."""
    return traffic.throughput_by_width(read_history(spark, data_dir))


ITEM_THROUGHPUT_BY_WIDTH_SQL = f"""
WITH {sql.HISTORY}, counts AS (
    SELECT width_seconds, item_id, count(*) AS n
    FROM (SELECT *, unnest([1, 60, 3600]) AS width_seconds FROM e WHERE t IS NOT NULL)
    GROUP BY width_seconds, item_id, {sql.floor_to(f"(width_seconds::BIGINT * {sql.SECOND})")}
)
SELECT width_seconds, item_id, count(*) AS windows, max(n) AS max_per_window,
       min(n) AS min_per_window, sum(n)::BIGINT AS total_interactions
FROM counts GROUP BY ALL"""


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak events per second for any single item and for the whole site."""
    return traffic.daily_peaks(read_history(spark, data_dir))


PEAK_THROUGHPUT_SQL = f"""
WITH {sql.HISTORY}, {sql.KPIS},
item AS (
    SELECT DISTINCT ON (event_date) {sql.date_of("w")} AS event_date, n AS item_peak, item_id,
           make_timestamp(w) AS item_second
    FROM item_seconds WHERE item_id IS NOT NULL ORDER BY n DESC, w, item_id
), site AS (
    SELECT DISTINCT ON (event_date) window_start::DATE AS event_date, rps AS site_peak,
           window_start AS site_second
    FROM rps_kpi ORDER BY rps DESC, window_start
)
SELECT * FROM item RIGHT JOIN site USING (event_date)"""


def last_day_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and revenue for each of the 1,440 minutes up to the latest arrival."""
    history_df = read_history(spark, data_dir)
    latest_arrival = latest(history_df, "arrived_at")
    timeline_df = cast_decimals_to_double(
        traffic.minute_timeline(history_df, latest_arrival or EPOCH)
    )
    return timeline_df if latest_arrival else timeline_df.limit(0)


LAST_DAY_TIMELINE_SQL = f"""
WITH {sql.HISTORY}, minutes AS (
    SELECT {sql.floor_to(sql.MINUTE, "newest")} - unnest(range(1440)) * {sql.MINUTE} AS w
    FROM (SELECT max(arrived) AS newest FROM e) WHERE newest IS NOT NULL
), seconds AS (
    SELECT {sql.floor_to(sql.MINUTE)} AS w, count(*) AS n, {sql.PURCHASE_REVENUE} AS amount
    FROM e GROUP BY w, {sql.floor_to(sql.SECOND)}
)
SELECT make_timestamp(w) AS window_start, coalesce(sum(n), 0)::BIGINT AS events,
       coalesce(max(n), 0) AS peak_rps, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       (sum(coalesce(sum(amount), 0)) OVER (ORDER BY w))::DOUBLE AS running_revenue
FROM minutes LEFT JOIN seconds USING (w) GROUP BY w"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes when an item's event rate is at least 10x its previous-hour average."""
    return traffic.traffic_spikes(read_history(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH {sql.HISTORY}, minutes AS (
    SELECT item_id, {sql.floor_to(sql.MINUTE)} AS w, count(*) AS events,
           count(DISTINCT user_id) AS users
    FROM e WHERE item_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL
)
SELECT item_id, make_timestamp(w) AS window_start, events,
       coalesce(sum(events) OVER (
           PARTITION BY item_id ORDER BY w RANGE BETWEEN {sql.HOUR} PRECEDING AND 1 PRECEDING
       ), 0)::BIGINT AS previous_hour, users
FROM minutes QUALIFY events >= 5 AND 6 * events >= previous_hour"""


def user_burst_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's peak 60-second event count, to detect bots that inflate the KPIs."""
    return traffic.user_burst_rates(read_history(spark, data_dir))


USER_BURST_RATES_SQL = f"""
WITH {sql.HISTORY}, bursts AS (
    SELECT user_id, t, count(*) OVER (
        PARTITION BY user_id ORDER BY t RANGE BETWEEN CURRENT ROW AND {sql.MINUTE - 1} FOLLOWING
    ) AS n
    FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL
)
SELECT user_id, count(*) AS events, max(n) AS peak_60s,
       make_timestamp(first(t ORDER BY n DESC, t)) AS peak_start, max(n) >= 20 AS is_robot
FROM bursts GROUP BY user_id"""
