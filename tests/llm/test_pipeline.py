import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from clicktide.sources.tables import read_table
from clicktide.workspace import materialize
from tests.llm.corpora import assert_rows_equal, edge_case_rows, generate_text, sha256

QUESTION = generate_text("question", 20)
NOTICE = "we use cookies"
STORY = generate_text("story", 200)
CLEAN_TEXTS = {i: generate_text(i, 60) for i in range(12)}
ROWS = [
    *((i, f"{text}\n{NOTICE}", f"site{i}") for i, text in CLEAN_TEXTS.items()),
    *((20 + i, STORY, f"site{i}") for i in range(11)),
    (40, STORY + " again", "site0"),
    (41, f"{generate_text(41, 50)} {QUESTION}", "site0"),
    (42, "too short", "site0"),
    *edge_case_rows(),
]


def write_corpus(corpus_dir, rows):
    doc_ids, texts, sources = zip(*rows) if rows else ([], [], [])
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "kept": pa.array(["the corpus's own"] * len(rows), pa.string()),
        "a.`b`": pa.nulls(len(rows), pa.int64()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, vocabulary, tmp_path):
    corpus_dir = write_corpus(tmp_path, ROWS)
    docs = read_table(spark, corpus_dir, "documents")
    dropped_ids_by_stage = [
        {42, 9001, 9002, 9003, 9004, 9006},
        set(),
        {*range(21, 31), 40},
        {41},
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        assert {r.doc_id for r in input_docs.collect()} - {
            r.doc_id for r in docs.collect()
        } == dropped_ids

    retained_rows = docs.collect()
    assert {row.doc_id: row.text for row in retained_rows}.items() >= {
        **CLEAN_TEXTS,
        20: STORY,
    }.items()
    assert all(
        row.n_chars == len(row.text) and row.kept == "the corpus's own"
        for row in retained_rows
    )
    assert len({row.text for row in retained_rows}) == len(retained_rows)
    encode = vocabulary.encoder().encode_ordinary
    expected = [
        (r.doc_id, encode(r.text), len(encode(r.text)), sha256(r.text))
        for r in retained_rows
    ]
    assert_rows_equal(corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir), expected)


def test_runs_on_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
