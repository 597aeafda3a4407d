"""Test difference-cover suffix sorting and passage deduplication against in-memory references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.blocks import make_block_row, read_blocks
from skyledger.llm.queries import read_table, deduplicate_passages
from skyledger.llm.scratch import ScratchSpace
from skyledger.llm.suffix_array import rank_suffixes
from skyledger.llm.suffix_dedup import remove_repeated_passages, drop_partial_characters
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    count_by_columns,
)


def reference_suffix_dedup(rows, width):
    """Yield each row's ID, byte size, removed byte count, removed spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), spans, remaining_bytes


@pytest.mark.parametrize("depth", [3, 15, 53])
def test_suffix_ranks_match_sorted_prefixes(spark, depth):
    rng = np.random.default_rng(depth)
    patterns = [
        bytes(rng.choice([0, 1, 255], size).tolist()) for size in (1, 2, 7, 31, 64)
    ]
    texts = [
        b"".join(patterns[i] for i in rng.integers(0, 5, 40)) for _ in range(4)
    ] + [b""]
    rows, prefixes = [], {}
    for block_id, text in enumerate(texts):
        suffix_mask = (rng.random(len(text)) < 0.8) & (
            np.arange(len(text)) <= len(text) - depth
        )
        rows.append(
            make_block_row(
                block_id,
                {"symbols": np.frombuffer(text, np.uint8), "wanted": suffix_mask},
            )
        )
        prefixes[block_id] = [
            text[start : start + depth] for start in np.flatnonzero(suffix_mask)
        ]
    sorted_prefixes = sorted(
        {prefix for block_prefixes in prefixes.values() for prefix in block_prefixes}
    )

    with ScratchSpace(spark) as scratch:
        blocks_df = scratch.store(
            spark.createDataFrame(pa.concat_tables(rows)), "blocks"
        )
        ranked = rank_suffixes(blocks_df, depth, scratch, per_shard=300)
        ranks_by_block = {
            block.number: block["rank"]
            for block in read_blocks(ranked.blocks.toArrow())
        }
    assert ranked.ranks == len(sorted_prefixes)
    assert {
        block_id: [sorted_prefixes[rank] for rank in ranks]
        for block_id, ranks in ranks_by_block.items()
    } == prefixes


@pytest.mark.parametrize("width", [8, 21, 50])
def test_passage_removal_matches_reference(spark, width):
    rng = random.Random(width)
    source = generate_text(1, 600, "abcé")

    def random_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([width - 1, width, width + 1, 200, 900])
        ]

    texts = [
        generate_text(i, 3).join(random_excerpt() for _ in range(i % 5))
        for i in range(120)
    ]
    texts += [
        "a" * (width - 1),
        "a" * width,
        "ab" * 5000,
        "ba" * 40,
        generate_text(2, 30) * 3,
    ]
    texts += [
        generate_text(3, 20)[: width // 2],
        generate_text(3, 20)[width // 2 : width],
        generate_text(3, 20)[:width],
    ]
    rows = [*enumerate(texts + [generate_text(4, 90)] * 60), *EDGE_CASE_ROWS]
    rng.shuffle(rows)
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows, "spans", "text_hash"), width, 2000
    )
    columns = "doc_id", "n_bytes", "n_removed", "spans", "kept", "text_hash"
    assert count_by_columns(result_df, *columns) == Counter(
        (*row, "mine") for row in reference_suffix_dedup(rows, width)
    )


def test_sample_corpus_deduplication_matches_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert count_by_columns(deduplicate_passages(spark, small_dir)) == Counter(
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, num_removed, spans, remaining_bytes in reference_suffix_dedup(
            rows, 50
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 50)), (2, None)]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    result_df = remove_repeated_passages(make_documents_df(spark, rows)).drop("text")
    assert count_by_columns(result_df) == Counter(reference_suffix_dedup(rows, 50))


def test_drops_partial_utf8_characters(spark):
    bytes_col = F.lit("aé".encode()[:-1] + "�b".encode())
    assert spark.range(1).select(drop_partial_characters(bytes_col)).first()[0] == "a�b"
