"""Tests that the packed output reflects every pipeline stage. The texts and email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugelake.llm.queries import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, table
from tests.support import group_rows, collect_rows

LEAKED_TEXT = generate_prose(1000, 40)


@pytest.fixture
def corpus(spark, tmp_path):
    """Provide a factory that writes documents to a corpus directory and returns its path."""

    def write_corpus(rows: list[tuple]) -> str:
        docs = documents(spark, rows).selectExpr(
            "*", "CAST(length(text) AS long) AS n_chars"
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = table(spark, [(0, LEAKED_TEXT)], "item_id long, text string")
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_only_clean_redacted_documents_are_packed(spark, corpus, monkeypatch):
    clean_texts = {
        doc_id: generate_prose(doc_id, 200) for doc_id in range(100, 140)
    } | {None: generate_prose(0, 3000)}
    dirty_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (101, clean_texts[101]),
        (200, clean_texts[100]),
        (201, f"{clean_texts[100]} and more"),
        (202, f"{generate_prose(202, 200)} {LEAKED_TEXT}"),
        (203, f"{generate_prose(203, 200)} jo@example.org"),
    ]
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs, data_dir: stage_inputs.append(docs) or stage(
            session, docs, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks_df = corpus_pipeline.run(
        spark, corpus([*clean_texts.items(), *dirty_rows])
    ).orderBy("piece")

    assert [docs.count() - len(clean_texts) for docs in stage_inputs] == [
        len(dirty_rows),
        5,
        2,
        1,
        1,
    ]
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    assert (
        stage_inputs[-1].filter("n_chars <> length(text) OR spans <> 'spans'").isEmpty()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = clean_texts | {203: f"{generate_prose(203, 200)} [EMAIL]"}
    packed_ids = {
        doc_id: np.frombuffer(b"".join(ids for _, ids in chunks), "<u4").tolist()
        for doc_id, chunks in group_rows(
            collect_rows(chunks_df, "doc_id", "ids"), lambda row: row[0]
        ).items()
    }
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected.items()
    }


def test_empty_corpus_passes_through_every_stage(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).isEmpty()
