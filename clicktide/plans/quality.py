"""Reports on the quality and timeliness of the feed."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import lateness, quality
from clicktide.operators.codec import decode_events
from clicktide.plans import sql
from clicktide.sources.tables import read_history, read_messages


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events dropped by the watermark, per batch and window duration."""
    return lateness.dropped_per_batch(read_history(spark, data_dir))


LATE_EVENT_REPORT_SQL = f"""
WITH {sql.HISTORY}
SELECT batch_no, count(*) AS events, count(*) - count(t) AS untimed,
       make_timestamp({sql.floor_to(1000, "any_value(m.watermark)")}) AS watermark,
       count(*) FILTER ({sql.is_late(sql.SECOND)}) AS dropped_1s,
       count(*) FILTER ({sql.is_late(sql.MINUTE)}) AS dropped_1m,
       count(*) FILTER ({sql.is_late(5 * sql.MINUTE)}) AS dropped_5m
FROM {sql.with_watermark()} m GROUP BY batch_no"""


def watermark_poisoning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated events that advance a watermark and count on-time events lost to each."""
    columns = ["event_id", "session_id", "item_id", "interaction_type", "event_time"]
    return lateness.find_watermark_poisoning_events(
        decode_events(read_messages(spark, data_dir), columns)
    )


WATERMARK_POISONING_REPORT_SQL = f"""
WITH {sql.TOPIC}, batched AS (
    SELECT *, dense_rank() OVER (ORDER BY {sql.floor_to(sql.SECOND, "arrived")}) AS batch FROM e
), widths(kpi, width) AS (
    VALUES ('rps', {sql.SECOND}), ('item', {sql.SECOND}), ('revenue', {sql.MINUTE}),
           ('active_users', {5 * sql.MINUTE})
), seen AS (
    SELECT *, CASE WHEN t IS NOT NULL AND (kpi != 'revenue' OR interaction_type = 'purchase')
              THEN row_number() OVER (
                  PARTITION BY kpi ORDER BY t DESC, arrived, partition_no, msg_offset) END AS place
    FROM batched, widths
), marked AS (
    SELECT *, min(place) OVER (
        PARTITION BY kpi ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS setter
    FROM seen
)
SELECT s.kpi, s.partition_no, s.msg_offset, s.session_id, s.event_id,
       make_timestamp(s.t) AS event_time, (s.t - s.arrived) / {sql.SECOND} AS lead_seconds,
       count(DISTINCT m.batch) AS batches,
       count(*) FILTER (
           m.place IS NOT NULL AND abs(m.t - m.arrived) <= {sql.MINUTE}
           AND (m.kpi != 'item' OR m.item_id IS NOT NULL)
           AND {sql.floor_to("m.width", "m.t")} + m.width <= s.t - {sql.MINUTE}) AS events_lost
FROM marked m JOIN seen s ON s.kpi = m.kpi AND s.place = m.setter
WHERE s.t - s.arrived > {sql.MINUTE} GROUP BY ALL"""


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay percentiles to help tune the watermark delay."""
    return lateness.arrival_delays(read_history(spark, data_dir))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily data quality issues by type. The KPIs do not check for these issues."""
    return quality.defects_per_day(read_history(spark, data_dir))


FEED_QUALITY_PROFILE_SQL = f"""
WITH {sql.HISTORY}, copies AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, event_id ORDER BY arrived) AS copy FROM e
)
SELECT {sql.date_of("arrived")} AS arrival_date, count(*) AS events,
       count(*) FILTER (coalesce('' IN (event_id, session_id, user_id, item_id), true))
           AS missing_ids,
       count(*) FILTER (coalesce(interaction_type, '')
           NOT IN ('view', 'click', 'add_to_cart', 'purchase')) AS unknown_type,
       count(*) FILTER (coalesce(price_usd, 0) <= 0) AS bad_price,
       count(*) - count(t) AS untimed,
       count(*) FILTER (arrived - t > {60 * sql.SECOND}) AS delayed,
       count(*) FILTER (t > arrived) AS ahead,
       count(*) FILTER (copy > 1 AND session_id IS NOT NULL AND event_id IS NOT NULL) AS redelivered
FROM copies GROUP BY 1"""


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, skew and peak input throughput for each topic partition."""
    return quality.topic_health(read_messages(spark, data_dir))


TOPIC_HEALTH_SQL = f"""
WITH sized AS (
    SELECT *, coalesce(octet_length(payload), 0) AS bytes, epoch_us(arrived_at) AS t
    FROM topic_messages
), spaced AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (
               PARTITION BY partition_no ORDER BY msg_offset) - 1 AS missing,
           sum(bytes) OVER (PARTITION BY partition_no, {sql.floor_to(sql.SECOND)}) AS in_second
    FROM sized
)
SELECT partition_no, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (missing > 0) AS gaps, coalesce(max(missing), 0) AS longest_gap,
       sum(bytes)::BIGINT AS payload_bytes, max(in_second)::BIGINT AS peak_bytes_per_sec
FROM spaced GROUP BY partition_no"""
