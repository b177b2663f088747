import pytest

from clicktide.llm.vocabulary import Vocabulary
from tests.llm.corpora import read_table_rows
from tests.sessions import settings


@pytest.fixture(autouse=True)
def three_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def sample_rows(shop_dir):
    return read_table_rows(shop_dir, "documents", "doc_id", "text", "source")
