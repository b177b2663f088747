"""Compare the text queries with their DuckDB reference SQL on full tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicktide.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_rows, generate_text

QUERIES_WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write edge-case documents with unique IDs, plus lines at and just below the site threshold."""
    rows = [(text, source) for _, text, source in edge_case_rows()]
    rows += [
        (f"{generate_text(i, 60)}\non ten sites\non nine sites", f"site{i}")
        for i in range(9)
    ]
    rows.append(("ON  ten sites", None))
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table = pa.table(
        [list(range(len(rows))), *map(list, zip(*rows))], schema=DOCUMENT_SCHEMA
    )
    pq.write_table(table, corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["shop_dir", "odd_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    corpus_dir = request.getfixturevalue(tables)
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, corpus_dir), corpus_dir, sql)
