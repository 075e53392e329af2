"""End-to-end pipeline tests on a fully synthetic corpus with one scenario per stage."""

import pytest

import corpus_pipeline
from bidloom.llm.queries import read_corpus_table
from bidloom.sources.storage import stage_as_parquet
from tests.llm.corpora import random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = {doc_id: random_text(doc_id, 60) for doc_id in range(60)}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 30)} grobnak {random_text(-doc_id - 0.5, 30)}"
    for doc_id in range(100, 120)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[4] + " more", 501: ""}
BENCHMARK_QUESTION = random_text(999, 15)
CONTAMINATED_DOCS = {300: f"{random_text(300, 30)} {BENCHMARK_QUESTION.upper()}"}
RETAINED_DOCS = CLEAN_DOCS | {
    400: "Write to ann [at] example [dot] org.",
    500: None,
    None: random_text(600, 20),
}


@pytest.fixture
def folder(frame, tmp_path):
    def write_corpus(texts):
        tables = {
            "documents": frame(
                DOCUMENT_SCHEMA,
                [(i, t, None, "web", t and len(t) or None) for i, t in texts.items()],
            ),
            "labels": frame(
                "doc_id long, toxic int",
                [(i, int(i in TOXIC_DOCS)) for i in CLEAN_DOCS | TOXIC_DOCS],
            ),
            "benchmark": frame(
                "item_id long, text string", [(1, BENCHMARK_QUESTION.upper())]
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, folder):
    data_dir = folder(RETAINED_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS)
    docs = source_docs = read_corpus_table(spark, data_dir)
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}]
    ):
        previous_docs, docs = docs, stage_as_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == source_docs.dtypes
        assert {r.doc_id for r in previous_docs.collect()} - {
            r.doc_id for r in docs.collect()
        } == set(expected_dropped)

    rows = corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    assert {row.doc_id: row.text for row in rows} == RETAINED_DOCS | {
        400: "Write to [EMAIL]."
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)
    assert all(sample.round_trip for row in rows for sample in row.segmentations)


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder({})).collect() == []
