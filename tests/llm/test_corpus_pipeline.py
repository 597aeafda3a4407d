"""Pipeline tests on a synthetic corpus with known defects for each stage."""

import hashlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from skyledger.llm.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    count_by_columns,
)

PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 40)
CLEAN_DOCS = {doc_id: generate_text(100 + doc_id, 200) for doc_id in range(20)}
DEFECTIVE_DOCS = {
    20: "0123 4567",
    21: CLEAN_DOCS[0],
    22: f"{CLEAN_DOCS[1]} and more",
    23: f"{generate_text(3, 100)}.{PASSAGE}",
    24: f"{generate_text(4, 100)}!{PASSAGE}",
    25: CLEAN_DOCS[2][100:300],
    26: f"{generate_text(5, 100)} {ITEM.upper()}",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus_df(spark, rows):
    docs = make_documents_df(
        spark, rows, "score", "kept", "leaks", "document", "n_bytes"
    )
    return docs.withColumns(
        {"lang": F.lit("xx"), "n_chars": F.length("text").cast("long")}
    )


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    docs = make_corpus_df(
        spark, [*CLEAN_DOCS.items(), *DEFECTIVE_DOCS.items(), *EDGE_CASE_ROWS]
    )
    removed_ids = []
    for name, stage in STAGES[:-1]:
        output = materialize(stage(spark, docs, data_dir), name)
        assert output.dtypes == docs.dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in count_by_columns(docs, "doc_id")
                - count_by_columns(output, "doc_id")
            }
        )
        docs = output
    assert [ids & {*CLEAN_DOCS, *DEFECTIVE_DOCS} for ids in removed_ids] == [
        {20},
        {21, 22},
        {25},
        {26},
    ]
    assert {-5, -4, -3, None} <= removed_ids[0] and 902 in removed_ids[1]

    rows = {row.doc_id: row for row in docs.collect()}
    expected = CLEAN_DOCS | {23: DEFECTIVE_DOCS[23], 24: f"{generate_text(4, 100)}!"}
    for doc_id, text in expected.items():
        row = rows[doc_id]
        assert (row.text, row.n_chars, row.kept) == (text, len(text), "mine")

    tokenized = STAGES[-1][1](spark, docs, data_dir)
    digests = dict(tokenized.select("doc_id", "decoded_sha256").collect())
    assert digests.keys() == rows.keys()
    assert digests[24] == hashlib.sha256(expected[24].encode()).hexdigest()


def test_unlabeled_corpus_drops_only_texts_without_letters(spark, data_dir):
    docs = make_documents_df(spark, [(1, "Words"), (2, "123"), (3, None)]).withColumn(
        "lang", F.lit(None)
    )
    assert count_by_columns(STAGES[0][1](spark, docs, data_dir), "doc_id") == {(1,): 1}


def test_rejects_script_absent_from_labeled_data(spark, data_dir):
    docs = make_documents_df(
        spark, [*CLEAN_DOCS.items(), (99, generate_text(99, 200, "абвгдежзик"))]
    )
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 15, "xx"))
    assert {row.doc_id for row in STAGES[0][1](spark, docs, data_dir).collect()} == set(
        CLEAN_DOCS
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    make_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).count() == 0
