"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from skyledger.llm.katz import (
    KatzModel,
    fit_katz_model,
    good_turing_discounts,
    score_documents,
)
from skyledger.llm.queries import score_with_language_model
from skyledger.session import new_scratch_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, split_words

START, END = " start", " end"


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(60)))


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.events(text)):
            for offset in range(order):
                self.followers[context[offset:]][word] += 1
        counts_of_counts = defaultdict(Counter)
        for context, word_counts in self.followers.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.discounts = {
            length: good_turing_discounts(counts)
            for length, counts in counts_of_counts.items()
        }
        self.seen_after = cache(self.seen_after)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        ngrams = zip(*(tokens[offset:] for offset in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def seen_after(self, context):
        """Return the probabilities of words observed after the context, and its backoff weight."""
        word_counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted_counts = {
            word: count * discounts[min(count, 6)]
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted_counts == word_counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in word_counts)
            if context
            else 0
        )
        backoff_weight = (1 - sum(discounted_counts.values()) / total) / (
            1 - lower_order_mass
        )
        return {
            word: count / total for word, count in discounted_counts.items()
        }, backoff_weight

    def probability(self, context, word):
        word_probs, backoff_weight = self.seen_after(context)
        if word in word_probs:
            return word_probs[word]
        return backoff_weight * (self.probability(context[1:], word) if context else 1)

    def scores(self, text):
        events = self.events(text)
        unigrams = self.followers[()]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        return (
            len(events),
            sum(word in unigrams for _, word in events),
            sum(
                math.log10((unigrams[word] + 1) / smoothed_total) for _, word in events
            ),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def test_discounts_match_good_turing_formula():
    discounts = good_turing_discounts([0, 1000, 300, 150, 90, 60, 40])
    assert discounts[1] == pytest.approx((0.6 - 0.24) / (1 - 0.24))
    assert discounts[5] == pytest.approx((0.8 - 0.24) / (1 - 0.24))
    assert discounts[6] == 1
    assert (
        good_turing_discounts([0, 3, 0, 0, 0, 0, 0])
        == good_turing_discounts([0] * 7)
        == [1] * 7
    )


def test_reference_model_distributions_sum_to_one():
    reference_model = ReferenceKatzModel(map(zipf_text, range(200)), order=3)
    outcomes = [*reference_model.followers[()], "unknown"]
    for context in [
        (START, START),
        (START, "w1"),
        ("w1", "w2"),
        ("unknown", "w1"),
        ("a", "b"),
    ]:
        assert sum(
            reference_model.probability(context, word) for word in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    train_rows = (
        [(i, zipf_text(i)) for i in range(200)]
        + EDGE_CASE_ROWS[:6]
        + EDGE_CASE_ROWS[7:]
    )
    eval_rows = (
        train_rows + [(i, zipf_text(i)) for i in range(200, 260)] + EDGE_CASE_ROWS[6:7]
    )
    model_dir = new_scratch_path(spark, "model")
    fit_katz_model(
        make_documents_df(spark, train_rows, "count"), model_dir, order, shards=5
    )
    model = KatzModel.load(spark, model_dir)
    rows = score_documents(
        make_documents_df(spark, eval_rows, "score"), model
    ).collect()

    reference_model = ReferenceKatzModel([text for _, text in train_rows], order)
    expected = [(doc_id, *reference_model.scores(text)) for doc_id, text in eval_rows]
    sorted_results = (
        sorted(result, key=lambda row: (str(row[0]), row[-1]))
        for result in (rows, expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_tiny_and_empty_corpora_give_finite_scores(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    empty_model = fit_katz_model(
        make_documents_df(spark, []), new_scratch_path(spark, "model")
    )
    assert score_documents(docs_df, empty_model).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(make_documents_df(spark, []), empty_model).count() == 0
    tiny_model = fit_katz_model(
        make_documents_df(spark, [(1, "a")]), new_scratch_path(spark, "model")
    )
    assert score_documents(docs_df, tiny_model).first().score == pytest.approx(
        math.log10(1 / 2 / 4 / 3)
    )


def test_training_documents_score_higher_than_held_out_documents(spark, sample_dir):
    scores_df = score_with_language_model(spark, sample_dir)
    score_per_token = dict(
        scores_df.groupBy("held_out").agg(F.sum("score") / F.sum("n_tokens")).collect()
    )
    assert -5 < score_per_token[True] < score_per_token[False] < 0
    train_token_counts = (
        scores_df.filter("NOT held_out")
        .agg(F.sum("n_tokens"), F.max("train_tokens"))
        .first()
    )
    assert train_token_counts[0] == train_token_counts[1]
