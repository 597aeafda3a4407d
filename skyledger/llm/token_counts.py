"""Per-document token counts, computed without materializing each document's token ids."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.arrays import sizes_to_segment_ids, find_runs, segment_sums
from skyledger.llm.blocks import NamedArrays, Block
from skyledger.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    join_distinct_pretokens,
    make_pretokenizer,
)


@dataclass(frozen=True)
class PieceCounter:
    """Splits text into pre-tokens and counts the subword pieces in each pre-token."""

    split: Callable[[str], list[str]]
    count: Callable[[list[str]], list[int]]

    @staticmethod
    def from_file(path: str) -> PieceCounter:
        """Load a byte-level Hugging Face `.json` tokenizer or a SentencePiece `.model` file.

        Counts match the library's, without added special tokens or truncation. Raises ValueError
        if the tokenizer modifies its input or its pieces can cross pre-token boundaries.
        """
        readers = {".json": _byte_level_counter, ".model": _sentencepiece_counter}
        if Path(path).suffix not in readers:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return readers[Path(path).suffix](Path(path).read_bytes())


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each (`doc_id`, `text`) row.

    Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to each
    document's pre-token frequencies, and the products are summed per document.

    Null text is treated as empty and has 0 tokens. Long texts are never truncated. Every input row
    produces one output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives an empty result.
    """
    return join_distinct_pretokens(
        docs,
        split=counter.split,
        arrange=_count_pretokens,
        evaluate=lambda pretokens: np.array(counter.count(pretokens), np.int32),
        value_type=np.int32,
        assemble=_sum_pieces,
        schema="n_tokens long",
    )


def _count_pretokens(pretoken_ids: np.ndarray, counts: np.ndarray) -> NamedArrays:
    """Count the occurrences of each distinct pre-token in each document."""
    pairs = np.sort(sizes_to_segment_ids(counts) << 32 | pretoken_ids)
    starts, frequency = find_runs(pairs)
    return {"pair": pairs[starts], "frequency": frequency.astype(np.int32)}


def _sum_pieces(block: Block, piece_counts: np.ndarray) -> dict:
    doc_indices, pretoken_ids = np.divmod(block["pair"], 2**32)
    pairs_per_document = np.bincount(doc_indices, minlength=len(block["doc_id"]))
    return {
        "n_tokens": segment_sums(
            block["frequency"] * piece_counts[pretoken_ids], pairs_per_document
        )
    }


def _byte_level_counter(tokenizer_json: bytes) -> PieceCounter:
    config = json.loads(tokenizer_json)
    pretokenizer_config = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pretokenizer_config.get("type") != "ByteLevel"
        or pretokenizer_config["add_prefix_space"]
        or not pretokenizer_config.get("use_regex", True)
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "only byte-level tokenizers that leave their input as it is are supported"
        )
    special_tokens = frozenset(token["content"] for token in added_tokens)
    special_pattern = regex.compile(
        r"(\L<specials>)" if special_tokens else "(?!)", specials=special_tokens
    )
    pretokenize = make_pretokenizer(BYTE_LEVEL_PATTERN)

    def split(text: str) -> list[str]:
        pretokens = []
        for part in special_pattern.split(text):
            pretokens += [part] if part in special_tokens else pretokenize(part)
        return pretokens

    def count(pretokens: list[str]) -> list[int]:
        tokenize = Tokenizer.from_buffer(tokenizer_json).model.tokenize
        byte_encode = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        return [
            (
                1
                if pretoken in special_tokens
                else len(tokenize(byte_encode(pretoken)[0][0]))
            )
            for pretoken in pretokens
        ]

    return PieceCounter(split, count)


def _sentencepiece_counter(model_proto: bytes) -> PieceCounter:
    model = SentencePieceProcessor(model_proto=model_proto)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if model.normalize("ﬁ  A ") != "▁ﬁ▁▁A▁" or any(
        regex.search("[^▁]▁", p) for p in pieces
    ):
        raise ValueError(
            "only models that keep their input and merge within words are supported"
        )
    pattern = regex.compile("[ ▁]+[^ ▁]*")

    def split(text: str) -> list[str]:
        return pattern.findall(f" {text}") if text else []

    def count(pretokens: list[str]) -> list[int]:
        # SentencePiece re-adds the leading space. A space on its own counts as one piece.
        encode = SentencePieceProcessor(model_proto=model_proto).encode
        return [len(encode(pretoken[1:])) or 1 for pretoken in pretokens]

    return PieceCounter(split, count)
