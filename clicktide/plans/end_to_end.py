"""End-to-end pipeline from a topic, through the streaming service, to the search indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicktide.operators.frames import union_all
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.sinks.publish import forward_messages
from clicktide.sinks.results import KPI_RESULTS
from clicktide.sinks.search_index import INDEX_PREFIX
from clicktide.sinks.targets import BULK_SCHEME, open_target
from clicktide.sources.tables import read_messages
from clicktide.sources.topics import DEFAULT_TOPIC, EARLIEST, KAFKA_SCHEME, open_topic
from clicktide.streaming.service import ServiceSettings, run_service

_PUBLISHED = "published"


def broker_to_search_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    nodes: str | None = None,
) -> DataFrame:
    """Publish the recorded messages to a topic, index the eight KPIs and count the documents.

    ``brokers`` is the Kafka ``host:port`` and ``nodes`` is the search cluster's ``http(s)://`` URL.
    If either is omitted, it is simulated in ``work_dir``: without ``brokers`` the topic is a
    directory, and without ``nodes`` bulk requests are written to files instead of being sent.
    """
    work = WorkFolder(spark, work_dir)
    settings = ServiceSettings(
        checkpoint_root=work.checkpoints,
        source=KAFKA_SCHEME + brokers if brokers else work / "topics",
        topic=topic,
        target=nodes or BULK_SCHEME + work.results,
        start=EARLIEST,
        interval=None,
        landing=work / "events",
    )
    if not work.holds(_PUBLISHED):
        forward_messages(
            read_messages(spark, data_dir), open_topic(settings.source, topic)
        )
        work.touch(_PUBLISHED)
    run_service(spark, settings)

    indices = open_target(spark, settings.target)
    return union_all(
        indices.size(result).select(
            lit(INDEX_PREFIX + result.name).alias("index"), "documents"
        )
        for result in KPI_RESULTS
    )


BROKER_TO_SEARCH_INDEX_SQL = f"WITH {sql.TOPIC}, {sql.KPIS}" + " UNION ALL ".join(f"""
    SELECT '{INDEX_PREFIX}{result.name}' AS "index", count({result.keys[0]}) AS documents
    FROM {result.name}_kpi WHERE EXISTS (FROM e)""" for result in KPI_RESULTS)
