"""Test the q-gram filter and banded alignment against a full edit-distance matrix."""

import random

import numpy as np
import pytest

from skyledger.llm.decontamination import MatchRule, find_leaks
from skyledger.llm.queries import detect_benchmark_leaks, read_table
from tests.comparison import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

ITEMS_SCHEMA = "item_id long, text string"
ITEM_TEXT = generate_text(1, 45, "abcdefghijklmnoß")


def min_edit_distance(item, width, text):
    """Return the minimum edit distance between `width`-character item windows and text substrings."""
    windows = np.lib.stride_tricks.sliding_window_view(list(map(ord, item)), width)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(windows), len(offsets)), int)
    text_chars = np.array(list(map(ord, text)))
    for window_chars in windows.T:
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (text_chars != window_chars[:, None])
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
    return costs.min()


def corrupt_text(text, num_edits, rng):
    """Return the text with synthetic random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", *"abcd"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 0.2, q=4, min_chars=10)])
def test_filter_has_no_false_negatives_or_false_positives(spark, rule):
    rng = random.Random(0)

    def random_letters(count):
        return "".join(rng.choices("abcd", k=count))

    items = [random_letters(size) for size in (9, 24, 30, 60, 96, 97, 170)] + [
        "ab" * 50
    ]
    texts = [
        random_letters(rng.randrange(30))
        + corrupt_text(item, int(len(item) * rate), rng)
        + random_letters(i)
        for item in items
        for i, rate in enumerate(np.linspace(0, 0.45, 16))
    ]
    excerpts = [items[6][start : start + rule.window] for start in range(0, 75, 2)]
    texts += [
        random_letters(9) + corrupt_text(text, rng.randrange(16), rng)
        for text in excerpts
    ]
    expected = {}
    for item_id, item in enumerate(items):
        width = min(len(item), rule.window)
        for doc_id, text in enumerate(texts):
            edits = min_edit_distance(item, width, text)
            if len(item) >= rule.min_chars and edits <= rule.edit_budget(width):
                expected[doc_id, item_id] = edits
    benchmark_df = spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    result_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df, rule, block_chars=300
    )
    leaks = result_df.selectExpr("doc_id", "inline(leaks)").collect()
    assert {(leak.doc_id, leak.item_id): leak.edits for leak in leaks} == expected
    assert 20 < len(expected) < len(texts)


@pytest.mark.parametrize("edits", [9, 10])
def test_full_edit_budget_applies_at_every_window_offset(spark, edits):
    item = generate_text(4, 50).replace(" ", "")
    texts = []
    for start in range(len(item) - 95):
        # The digits are synthetic edits, spaced to invalidate as many q-grams as possible.
        window = list(item[start : start + 96])
        window[7 : 8 * edits : 8] = "0" * edits
        texts.append(f"{generate_text(5, 20)} {''.join(window)} {generate_text(6, 20)}")
    benchmark_df = spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    rows = find_leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).collect()
    expected = [9] if edits == 9 else []
    assert [[leak.edits for leak in row.leaks] for row in rows] == [expected] * len(
        texts
    )


@pytest.mark.parametrize("count", [12, 13])
def test_detects_thirteen_word_match_shorter_than_window(spark, count):
    words = [word[: 1 + i // 12] for i, word in enumerate(generate_text(7, 48).split())]
    passages = [
        " ".join(words[start : start + count])
        for start in range(len(words) - count + 1)
    ]
    docs_df = make_documents_df(
        spark, enumerate(f"1234 {passage.upper()} 5678" for passage in passages)
    )
    rows = find_leaks(
        docs_df, spark.createDataFrame([(1, f"({', '.join(words)})")], ITEMS_SCHEMA)
    ).collect()
    expected = [
        [(1, 5, 5 + len(passage), 0)] if count == 13 else [] for passage in passages
    ]
    assert [row.leaks for row in rows] == expected


def test_matching_ignores_case_and_punctuation(spark):
    prefix = "Straße: " * 20
    noisy_text = ITEM_TEXT.upper().replace(" ", "!!\n")
    texts = [
        f"{prefix}{noisy_text} {generate_text(2, 50)}",
        f"{generate_text(3, 90_000)} {ITEM_TEXT[60:200]}",
        ITEM_TEXT[:70],
    ]
    benchmark_df = spark.createDataFrame([(7, ITEM_TEXT)], ITEMS_SCHEMA)
    rows = find_leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).collect()
    assert [row.contaminated for row in rows] == [True, True, False]
    assert rows[0].leaks == [(7, len(prefix), len(prefix) + len(noisy_text), 0)]


def test_match_does_not_span_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, ITEM_TEXT[:48]), (2, ITEM_TEXT[48:96])]
    ).coalesce(1)
    benchmark_df = spark.createDataFrame([(1, ITEM_TEXT)], ITEMS_SCHEMA)
    assert find_leaks(docs_df, benchmark_df).filter("contaminated").isEmpty()


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(902, 40)),
        (4, ITEM_TEXT),
        (4, ITEM_TEXT),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, ITEM_TEXT)], "leaks", "contaminated", "item_id"
    )
    rows = find_leaks(docs_df, spark.createDataFrame(items, ITEMS_SCHEMA)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and {row.item_id for row in rows} == {
        "mine"
    }
    matches = [(row.doc_id, leak.item_id) for row in rows for leak in row.leaks]
    assert matches == [(902, None), (902, None), (None, None), (1, 4)]


def test_multi_block_benchmark_matches_single_block_without_extra_udf_nodes(spark):
    passages = [generate_text(seed, 40) for seed in (902, 11, 12, 13, 14, 15)]
    benchmark_df = spark.createDataFrame(
        [*enumerate(passages), (None, ITEM_TEXT), (9, None)], ITEMS_SCHEMA
    )
    contaminated_rows = [
        (1, " ".join(passages)),
        (1, ITEM_TEXT),
        *((None, text) for text in passages * 2),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *contaminated_rows], "leaks", "document", "digest"
    )
    single_block_df = find_leaks(docs_df, benchmark_df)
    multi_block_df = find_leaks(
        docs_df, benchmark_df, block_chars=sum(map(len, passages)) // 3
    )
    assert get_physical_plan(multi_block_df).count("ArrowEvalPython") == (
        get_physical_plan(single_block_df).count("ArrowEvalPython")
    )
    assert multi_block_df.columns == single_block_df.columns
    rows = multi_block_df.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, single_block_df.collect()))
    assert max(len(row.leaks) for row in rows) == len(passages)


def test_short_items_require_full_match_without_edits(spark):
    # The questions and their misspelt copies are synthetic test data.
    chinese_text = "世界上海拔最高的淡水湖位于哪一个国家境内"
    items = [
        (1, f"{chinese_text}？"),
        (2, "Who wrote Emma?"),
        (3, "short"),
        (4, "7"),
        (5, ITEM_TEXT),
    ]
    cases = {
        f"请问{chinese_text}呢": [(1, 2, 22, 0)],
        f"请问{chinese_text[:-1]}呢": [],
        "Quiz: WHO wrote -- Emma!": [(2, 6, 23, 0)],
        "Who wrote Emmanuel? Who wrate Emma?": [],
        "short": [(3, 0, 5, 0)],
        "shorts, ultrashort, 1776": [],
        "shorter, or short by 7": [(3, 12, 17, 0), (4, 21, 22, 0)],
        ITEM_TEXT: [(5, 0, len(ITEM_TEXT), 0)],
    }
    result_df = find_leaks(
        make_documents_df(spark, enumerate(cases)),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    assert {row.text: row.leaks for row in result_df.collect()} == cases


@pytest.mark.parametrize("items", [[], [(1, "?!")], [(1, "shirt")]])
def test_benchmark_without_passages_finds_no_leaks(spark, items):
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    assert find_leaks(make_documents_df(spark, [(1, "short")]), benchmark_df).first()[
        2:
    ] == ([], False)
    assert find_leaks(make_documents_df(spark, []), benchmark_df).count() == 0


def test_detects_all_verbatim_leaks_in_sample_corpus(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    docs = read_table(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    detected_ids = {
        row.doc_id
        for row in detect_benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= detected_ids
        and len(detected_ids) < 1.5 * len(verbatim_ids)
    )
