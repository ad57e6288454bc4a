"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_document_table,
    prose,
)
from tests.support import values


def write_corpus(corpus_dir, documents, labels, benchmark):
    document_table = make_document_table(documents)
    for name in CONFLICTING_COLUMNS:
        document_table = document_table.append_column(
            name, pa.array(["extra"] * len(document_table), pa.string())
        )
    tables = {
        "documents": document_table,
        "labels": pa.table(
            [list(labels), list(labels.values())],
            schema=pa.schema({"doc_id": "int64", "toxic": "int32"}),
        ),
        "benchmark": pa.table(
            [range(len(benchmark)), benchmark],
            schema=pa.schema({"item_id": "int64", "text": "string"}),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_rows(
    spark, either_way, tmp_path, monkeypatch
):
    rng = random.Random(1)
    question = prose(rng, 20)
    clean = {doc_id: prose(rng, 80) for doc_id in range(100, 200)}
    toxic = {doc_id: f"{prose(rng, 80)} zorgwit" for doc_id in range(200, 240)}
    injected = {
        300: clean[100],
        301: f"{clean[101]} more",
        302: f"{prose(rng, 80)} {question}",
        303: f"{clean[102][:100]} someone@example.com",
    }
    labels = {doc_id: int(doc_id in toxic) for doc_id in range(100, 230)}
    rows = [*EDGE_CASE_ROWS, *(clean | toxic | injected).items()]
    corpus_dir = write_corpus(tmp_path, rows, labels, [question])
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed_df = corpus_pipeline.run(spark, corpus_dir)

    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    ids = [values(df, "doc_id") for df in stage_inputs]
    dropped_ids = [set(before) - set(after) for before, after in zip(ids, ids[1:])]
    assert (
        dropped_ids == [set(toxic), {300, 301}, {302}, set()] and ids[2].count(6) == 1
    )
    [(doc_id, text, n_chars)] = values(
        stage_inputs[4].exceptAll(stage_inputs[3]), "doc_id", "text", "n_chars"
    )
    assert doc_id == 303 and text.endswith(" [EMAIL]") and n_chars == len(text)
    assert set(values(mixed_df, "doc_id")) <= set(ids[4]) - {1, 2, 3}
    assert sorted(values(mixed_df.where("doc_id IS NULL"), "epoch")) == [0, 1, 2, 3]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).isEmpty()
