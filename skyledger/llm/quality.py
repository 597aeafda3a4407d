"""Quality filtering by weak supervision.

Each rule labels a text good or bad, or abstains. Rule accuracies are estimated without ground
truth, from rule agreement over the whole corpus (Dawid and Skene, 1979; Ratner et al., 2016).
A text is then scored by its posterior probability of being good, so no rule acts as a hard filter.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.quality_signals import compute_quality_signals
from skyledger.llm.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects one count per vote pattern to the driver, at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# A prior of 8 correct votes out of 10 stabilises the accuracy of rules that rarely vote.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_TOLERANCE, _MAX_ITERATIONS = 1e-9, 1000


def vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Build a rule's vote column. The rule abstains where neither condition is true."""
    return F.when(F.lit(bad), BAD).when(F.lit(good), GOOD).otherwise(ABSTAIN)


def default_quality_rules() -> dict[str, Column]:
    """Return rules over `compute_quality_signals` columns. Lacking a defect is not a good vote."""

    def per_word(signal: str) -> Column:
        return F.try_divide(signal, "n_words")

    word_count = F.col("n_words")
    is_long_enough = F.col("n_words") >= 50
    plain_ratio = per_word("n_plain_words")
    function_ratio = per_word("n_function_words")
    return {
        "length": vote(good=is_long_enough, bad=word_count < 10),
        "word_length": vote(bad=~per_word("word_chars").between(3, 10)),
        "plain_words": vote(good=plain_ratio >= 0.8, bad=plain_ratio < 0.6),
        "function_words": vote(
            function_ratio.between(0.1, 0.7),
            bad=is_long_enough & (function_ratio < 0.04),
        ),
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "capitals": vote(bad=per_word("n_capital_words") > 0.5),
        "letterless_words": vote(bad=per_word("n_letterless_words") > 0.2),
        "vocabulary": vote(bad=F.col("n_distinct_words") < F.sqrt(word_count)),
        "repeated_passages": vote(bad=per_word("n_repeat_words") > 0.2),
        "repeated_lines": vote(bad=F.try_divide("n_dup_lines", "n_lines") > 0.3),
    }


@dataclass(frozen=True)
class RuleModel:
    """The prior probability that a text is good, and the accuracy of each rule's votes."""

    prior: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes."""
        weighted_votes = (
            votes[i] * float(_logit(p)) for i, p in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.prior))))))


def fit_rule_model(votes_df: DataFrame, num_rules: int) -> RuleModel:
    """Fit the model by expectation-maximisation on the `votes` arrays of all rows.

    The iterations only need the count of each vote pattern, so a single aggregation is enough.
    """
    if not 1 <= num_rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
    pattern = sum((F.col("votes")[i] + 1) * 3**i for i in range(num_rules))
    pattern_counts = votes_df.groupBy(pattern.alias("pattern")).count().toArrow()
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(num_rules) % 3
        - 1
    )
    counts = pattern_counts["count"].to_numpy()

    prior = 0.5
    accuracies = np.full(num_rules, _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts / (
            1 + np.exp(-_logit(prior) - votes @ _logit(accuracies))
        )
        expected_correct = expected_good @ (votes == GOOD) + (
            counts - expected_good
        ) @ (votes == BAD)
        previous_params = np.append(accuracies, prior)
        prior = (expected_good.sum() + 1) / (counts.sum() + 2)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        if abs(np.append(accuracies, prior) - previous_params).max() < _TOLERANCE:
            break
    return RuleModel(float(prior), tuple(accuracies.tolist()))


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Score the quality of each row of `doc_id` and `text`.

    The result has `doc_id`, the `compute_quality_signals` columns, `votes` in the order of `rules`,
    the posterior `quality`, and `kept`: whether the text has words and scores at least `threshold`.

    A null or empty text has counts of 0 and is not kept. Texts are never truncated.
    Each input row gives one output row and counts once in the fit, even if it is a duplicate or
    has a null id. Other columns are ignored, and empty input gives an empty result.
    """
    rules = default_quality_rules() if rules is None else rules
    signals_df = materialize(
        compute_quality_signals(docs.select("doc_id", "text")).drop("text"), "signals"
    )
    votes_df = signals_df.withColumn("votes", F.array(*rules.values()))
    model = fit_rule_model(votes_df, len(rules))
    scored_df = votes_df.withColumn("quality", model.posterior(F.col("votes")))
    return scored_df.withColumn(
        "kept", (F.col("n_words") > 0) & (F.col("quality") >= threshold)
    )


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
