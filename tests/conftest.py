import os

import pytest

from clicktide.session import build_session
from tests.made_up import generate_edge_case_tables, write_tables
from tests.sessions import LARGE_DATA_CONF, DATASET_CONFS, FEW_PARTITIONS_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with a half-hour offset and DST exposes any logic that does not use UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def few_partitions(spark):
    with settings(spark, FEW_PARTITIONS_CONF):
        yield


@pytest.fixture(scope="session")
def shop_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATASET_CONFS)
def data_dir(request, spark):
    """Yield each dataset's directory with its Spark configuration applied."""
    with settings(spark, DATASET_CONFS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
