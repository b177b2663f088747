"""Spark session configuration for tests."""

from contextlib import contextmanager

# Simulate a large cluster: dimension tables are too big to broadcast, and shuffle partitions are not coalesced.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# For small test streams, where extra state store partitions only add overhead.
FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}

DATASET_CONFS = {"shop": {}, "odd": LARGE_DATA_CONF, "empty": {}}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
