"""Test near-duplicate grouping against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.minhash import MinHash
from skyledger.llm.near_dedup import find_near_duplicates
from skyledger.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, group_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_sql,
    count_by_columns,
    split_words,
)


def get_shingles(text):
    words = split_words(text, lower=True)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_duplicate_groups(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    group_ids = [doc_id for doc_id, _ in rows]
    nodes = [
        i
        for i, shingles in enumerate(shingle_sets)
        if shingles and group_ids[i] is not None
    ]
    edges = [
        (i, j)
        for i, j in combinations(nodes, 2)
        if 7 * len(shingle_sets[i] & shingle_sets[j])
        >= 3 * (len(shingle_sets[i]) + len(shingle_sets[j]))
    ]
    while any(group_ids[i] != group_ids[j] for i, j in edges):
        for i, j in edges:
            group_ids[i] = group_ids[j] = min(group_ids[i], group_ids[j])
    return Counter(
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    )


def apply_word_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_all_pairs_reference(spark):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    threshold_words = generate_text(3, 104).split()
    texts = [apply_word_edits(base_text, 1 + seed % 6, seed) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[26:]),
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, 25)}" for seed in range(10, 70)
    ]
    texts += ["Two Words", "two\twords", "two words more", "ÄB", "äb"] + [
        generate_text(5, 30)
    ] * 200
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows, "node", "kept", "source"), tile_nodes=16
    )
    assert count_by_columns(result_df) == reference_duplicate_groups(rows)


def test_sample_corpus_groups_match_sql(spark, sample_dir):
    expected = run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample_dir, "documents")
    assert_same_rows(group_near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_has_no_duplicates(spark, rows):
    assert count_by_columns(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == reference_duplicate_groups(rows)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_minhash_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(bits=bits)

    def compute_signatures(word_offset):
        texts = [
            " ".join(generate_text(seed, 204).split()[word_offset:][:154])
            for seed in range(200)
        ]
        packed = minhash.sketch(pa.array(texts))["signature"].to_pylist()
        assert {len(signature) for signature in packed} == {16 * bits}
        return np.array([np.frombuffer(signature, np.uint64) for signature in packed])

    estimates = minhash.estimate(compute_signatures(0), compute_signatures(50))
    assert estimates.diagonal().mean() == pytest.approx(0.5, abs=0.02)
    assert estimates[~np.eye(200, dtype=bool)].mean() == pytest.approx(0, abs=0.01)
    assert estimates.diagonal().min() >= minhash.least_estimate(0.5)
