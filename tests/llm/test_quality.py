"""Test quality signals against reference counts, and the rule model against known accuracies."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.quality import BAD, RuleModel, fit_rule_model, score_quality
from skyledger.llm.queries import classify_document_quality, read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    count_by_columns,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts(spark):
    rows = EDGE_CASE_ROWS + [(i, generate_text(i, i, "aaaaaa \n#")) for i in range(80)]
    rows += [(100, "a a a a a"), (101, "a a a a a a"), (102, "x\nx \n \n \nx\r\nx")]
    scored_df = score_quality(
        make_documents_df(spark, rows, "n_words", "votes", "kept")
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert count_by_columns(scored_df, *columns) == Counter(
        (i, *reference_quality_counts(text)) for i, text in rows
    )
    assert scored_df.filter("n_words = 0 AND kept").count() == 0


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = fit_rule_model(
        spark.createDataFrame(zip(votes.tolist()), "votes array<int>"), 5
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_posterior_weights_votes_by_rule_accuracy(spark):
    posterior = RuleModel(0.5, (0.9, 0.6, 0.99)).posterior(F.lit([1, BAD, 0]))
    assert math.isclose(
        spark.range(1).select(posterior).first()[0], 0.36 / (0.36 + 0.06)
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    classified_df = (
        classify_document_quality(spark, sample_dir)
        .filter("n_words >= 10")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        classified_df.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.05


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_documents_df(spark, [])).count() == 0
