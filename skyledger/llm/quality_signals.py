"""Per-text count features used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    sizes_to_offsets,
    window_coverage_mask,
    distinct,
    sizes_to_segment_ids,
    pair_hashes,
    concat_ranges,
    segment_sums,
    unpack_binaries,
)
from skyledger.llm.texts import split_words, hash_windows, with_text_columns, hash_words

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_plain_words": "words of letters, not in capitals, with at most one punctuation mark after",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_function_words": "words in `FUNCTION_WORDS`",
    "n_distinct_words": "different words",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Common function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    a an and are as at be by for from have in is it of on that the this to was with
    auf das den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et il la le les pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the `SIGNALS` columns, computed over the full `text`. A null text is treated as empty."""
    return with_text_columns(
        docs, _compute_batch_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _compute_batch_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words, word_counts = split_words(texts)
    codes = words.indices.to_numpy()
    features = _compute_word_features(words.dictionary)
    return {
        "n_words": word_counts,
        **{
            name: segment_sums(np.asarray(feature)[codes], word_counts)
            for name, feature in features.items()
        },
        "n_distinct_words": _count_distinct(codes, word_counts),
        "n_repeat_words": _count_repeat_words(hash_words(words), word_counts),
        **_count_lines(texts),
    }


def _compute_word_features(words: pa.Array) -> dict:
    """Compute each distinct word's contribution to the per-text counts."""
    word_bytes, byte_lengths = unpack_binaries(words)
    char_lengths = pc.utf8_length(words)
    is_uppercase = pc.and_(pc.utf8_is_upper(words), pc.greater(char_lengths, 1))
    stripped = pc.ascii_rtrim(words, ".,;:!?")
    has_valid_suffix = pc.less_equal(
        pc.subtract(char_lengths, pc.utf8_length(stripped)), 1
    )
    return {
        "word_chars": char_lengths,
        "n_symbols": segment_sums(np.isin(word_bytes, list(SYMBOLS)), byte_lengths),
        "n_plain_words": pc.and_not(
            pc.and_(pc.utf8_is_alpha(stripped), has_valid_suffix), is_uppercase
        ),
        "n_capital_words": is_uppercase,
        "n_letterless_words": pc.invert(pc.match_substring_regex(words, r"\pL")),
        "n_function_words": pc.is_in(words, pa.array(FUNCTION_WORDS)),
    }


def _count_distinct(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(
        distinct(sizes_to_segment_ids(counts) << 32 | codes) >> 32,
        minlength=len(counts),
    )


def _count_repeat_words(word_hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    window_counts = np.maximum(word_counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts)
    text_ids = sizes_to_segment_ids(window_counts).astype(np.uint64)
    keys = pair_hashes(text_ids, hash_windows(word_hashes, starts, REPEAT_WINDOW))
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[starts] = np.bincount(codes)[codes] > 1
    return segment_sums(window_coverage_mask(is_repeated, REPEAT_WINDOW), word_counts)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_counts = segment_sums(has_word, lines_per_text.value_lengths().to_numpy())
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts - _count_distinct(codes, line_counts),
    }
