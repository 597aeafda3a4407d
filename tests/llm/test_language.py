"""Test language identification against exact kernel ridge regression and on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.language import UNDETERMINED, fit_language_model, identify_languages
from skyledger.llm.queries import predict_document_languages, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдеж"}
LABELLED_ROWS = [
    (generate_text(i, 12, letters), lang)
    for lang, letters in ALPHABETS.items()
    for i in range(10)
]
LABELLED_SCHEMA = "text string, lang string"


def reference_kernel(left, right):
    def get_char_ngrams(text):
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    left, right = list(map(get_char_ngrams, left)), list(map(get_char_ngrams, right))
    return np.array(
        [[len(a & b) / np.sqrt(len(a) * len(b)) for b in right] for a in left]
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "dd"), ("123", "dd"), ("words", None), LABELLED_ROWS[0]]
    return fit_language_model(
        spark.createDataFrame(LABELLED_ROWS + ignored_rows, LABELLED_SCHEMA), ridge=0.1
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    texts, languages = zip(*LABELLED_ROWS)
    unseen_texts = [
        generate_text(50 + i, 6, letters)
        for i, letters in enumerate([*ALPHABETS.values(), "aceil"])
    ]
    targets = np.equal.outer(languages, list(ALPHABETS))
    dual_coefs = np.linalg.solve(
        reference_kernel(texts, texts) + 0.1 * np.eye(len(texts)), targets
    )
    expected = reference_kernel(unseen_texts, texts) @ dual_coefs
    predictions = identify_languages(
        make_documents_df(spark, enumerate(unseen_texts)), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        list(ALPHABETS)[i] for i in expected.argmax(1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected.max(1).clip(0, 1), abs=1e-5
    )


def test_edge_case_texts_get_valid_predictions(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS, "score", "lang"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in predictions] == EDGE_CASE_ROWS
    for row in predictions:
        assert (row.lang_pred != UNDETERMINED) == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and row.lang == "mine"


def test_long_text_is_not_truncated(spark, model):
    text = "abc " * 100_000 + generate_text(1, 300, ALPHABETS["cc"])
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(
        make_documents_df(spark, [(1, "abc")]), empty_model
    ).first()[2:] == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        predict_document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    num_correct, total = held_out_df.agg(
        F.count_if(F.expr("lang = lang_pred")), F.count("*")
    ).first()
    assert total > 200 and num_correct / total > 0.98
