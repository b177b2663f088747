"""Event ingestion and export: decoding, validation, landing, merging, enrichment and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length

from clicktide.functions.measures import is_purchase, zero_if_null, purchase_revenue
from clicktide.functions.time import utc_date
from clicktide.maintenance.merge import MERGED_EVENTS, merge_messages, seed_events
from clicktide.maintenance.quarantine import QUARANTINE, validate_and_store_messages
from clicktide.operators.catalog import enrich
from clicktide.operators.codec import (
    WIRE_FIELDS,
    decode_events,
    parse_event_column,
    with_json_fields,
)
from clicktide.operators.frames import cast_decimals_to_double
from clicktide.operators.quality import deduplicate
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.schema import EVENT_SCHEMA
from clicktide.sinks.publish import publish_to_folder
from clicktide.sources.tables import read_catalog, read_history, read_messages
from clicktide.streaming.landing import read_landed, start_landing

_EVENT_FIELDS = """event_id, session_id, user_id, item_id, category,
       price_usd::DOUBLE AS price_usd, interaction_type"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message into a typed event, with nulls for unparseable fields."""
    events = decode_events(read_messages(spark, data_dir))
    return cast_decimals_to_double(events.drop("arrived_at"))


DECODE_MESSAGES_SQL = f"""
WITH {sql.TOPIC}
SELECT partition_no, msg_offset, {_EVENT_FIELDS}, make_timestamp(t) AS event_time FROM e"""


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store valid topic events, quarantine invalid messages and return the quarantined rows."""
    work = WorkFolder(spark, work_dir)
    validate_and_store_messages(read_messages(spark, data_dir), work.store)
    payload_bytes = (
        zero_if_null(octet_length("payload")).cast("long").alias("payload_bytes")
    )
    return work.report(QUARANTINE).select(
        "partition_no", "msg_offset", "reason", payload_bytes
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {sql.TOPIC}
SELECT partition_no, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN j IS NULL THEN 'not_json'
            WHEN (j ->> 'price_usd') IS NOT NULL AND price_usd IS NULL THEN 'bad_price'
            WHEN (j ->> 'timestamp') IS NOT NULL AND t IS NULL THEN 'bad_timestamp' END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM e WHERE reason IS NOT NULL"""


def land_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into a typed table partitioned by event date and return daily summaries."""
    work = WorkFolder(spark, work_dir)
    with work.runner() as runner:
        start_landing(runner, decode_events(work.subscribe(data_dir)), work / "events")
        runner.wait()
    daily_summary = (
        read_landed(spark, work / "events")
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("revenue"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    return cast_decimals_to_double(daily_summary)


LAND_EVENTS_SQL = f"""
WITH {sql.TOPIC}
SELECT {sql.date_of()} AS event_date, count(*) AS events,
       count(*) FILTER (interaction_type = 'purchase') AS purchases,
       {sql.PURCHASE_REVENUE}::DOUBLE AS revenue,
       make_timestamp(min(t)) AS first_time, make_timestamp(max(t)) AS last_time
FROM e GROUP BY 1"""


def merge_new_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the topic into a copy of the history and count existing and inserted rows per date."""
    store = WorkFolder(spark, work_dir).store
    seed_events(read_history(spark, data_dir), store)
    merge_messages(read_messages(spark, data_dir), store)
    # Inserted rows do not belong to a history batch, so their batch_no is null.
    daily_summary = (
        store.read(MERGED_EVENTS)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            count("batch_no").alias("rows_before"),
            count_if(col("batch_no").isNull()).alias("rows_inserted"),
            count("*").alias("rows_after"),
            purchase_revenue().alias("revenue_after"),
        )
    )
    return cast_decimals_to_double(daily_summary)


MERGE_NEW_EVENTS_SQL = f"""
WITH {sql.TOPIC}, merged AS (
    SELECT epoch_us(event_time) AS t, interaction_type, price_usd, false AS is_new FROM interactions
    UNION ALL
    SELECT t, interaction_type, price_usd, true
    FROM e ANTI JOIN interactions USING (session_id, event_id)
    WHERE session_id IS NOT NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id, event_id ORDER BY arrived, partition_no, msg_offset) = 1
)
SELECT {sql.date_of()} AS event_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_inserted, count(*) AS rows_after,
       {sql.PURCHASE_REVENUE}::DOUBLE AS revenue_after
FROM merged GROUP BY 1"""


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping each event's earliest arrival and counting its copies."""
    return cast_decimals_to_double(deduplicate(read_history(spark, data_dir)))


DEDUPLICATE_EVENTS_SQL = f"""
WITH {sql.HISTORY}
SELECT {_EVENT_FIELDS}, make_timestamp(t) AS event_time, make_timestamp(arrived) AS arrived_at,
       if(session_id IS NULL OR event_id IS NULL, 1, count(*) OVER same) AS copies
FROM e
WINDOW same AS (PARTITION BY session_id, event_id)
QUALIFY copies = 1 OR 1 = row_number() OVER (
    same ORDER BY arrived, t, e.price_usd, user_id, item_id, category, interaction_type)"""


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each event's category and price with the catalog values."""
    events = read_history(spark, data_dir).select(*EVENT_SCHEMA.names)
    return cast_decimals_to_double(enrich(events, read_catalog(spark, data_dir)))


ENRICH_EVENTS_SQL = f"""
WITH {sql.HISTORY}
SELECT event_id, session_id, user_id, e.item_id, c.category, c.price_usd::DOUBLE AS price_usd,
       interaction_type, make_timestamp(t) AS event_time, c.item_id IS NOT NULL AS in_catalog
FROM e LEFT JOIN item_catalog c ON e.item_id = c.item_id"""


def publish_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the history as JSON Lines and return each message with its parsed fields."""
    work = WorkFolder(spark, work_dir)
    output_dir = work / work.new_name("published")
    publish_to_folder(read_history(spark, data_dir), output_dir)
    lines = with_json_fields(spark.read.text(output_dir), "value", WIRE_FIELDS, "wire")
    parsed_events = lines.select(
        *(
            parse_event_column(lines.wire, name, "value").alias(name)
            for name in EVENT_SCHEMA.names[:-1]
        ),
        lines.wire["timestamp"].alias("timestamp_text"),
        lines.value.alias("message"),
    )
    return cast_decimals_to_double(parsed_events)
