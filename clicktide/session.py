"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results; the library also works with an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps min/max statistics for this type, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a call site for every column expression slows each micro-batch callback.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, the service's queries far exceed the default codegen cache size of 100 classes,
    # forcing recompilation in every batch. Disabling isolation also lets them share cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_CHECKPOINT_SETTINGS = {
    # On file: paths, the default manager spawns several shell processes for each file it commits.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop's local file system already writes a checksum for every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("clicktide")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode, listing date partitions on the driver is faster than launching a job.
            discovery_conf = {
                "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
            }
            builder = builder.config(map=LOCAL_CHECKPOINT_SETTINGS | discovery_conf)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        _drop_yarn_defaults(spark)
    return spark


def _drop_yarn_defaults(spark: SparkSession) -> None:
    """Unset YARN keys to halve the Hadoop config, which each micro-batch serializes repeatedly."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for key in list(hadoop_conf.getValByRegex(r"^yarn\.")):
        hadoop_conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle."""
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]

    @inheritable_thread_target(spark)
    def run_in_session(job: Callable[[], Result]) -> Result:
        # New threads have no active session, which Spark needs to resolve Python data sources.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return job()

    with ThreadPoolExecutor(max_workers=len(jobs) - 1) as pool:
        futures = [pool.submit(run_in_session, job) for job in jobs[1:]]
        return [jobs[0](), *(future.result() for future in futures)]
