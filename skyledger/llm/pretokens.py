"""Deduplicate pre-tokens across a corpus so that expensive tokenization runs once for each.

A pre-token is a span of text, roughly a word, that a tokenizer never merges with its neighbours.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from skyledger.llm.arrays import as_list, pack_binaries, hash_strings, unpack_binaries
from skyledger.llm.blocks import (
    BLOCK_BYTES,
    NamedArrays,
    Block,
    MessageLayout,
    ShardedLookup,
    build_document_blocks,
    get_document_ids,
    assign_shards,
)
from skyledger.llm.texts import estimate_shard_count, encode_by_frequency

# Pre-tokenization regex used by byte-level BPE tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NON_CHARACTER = "\uffff"


def make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds the same matches of `pattern` as the tokenizer libraries.

    Python's `regex` is several times faster, but may recognise letters and digits that are newer
    than their Unicode tables. These are rare, and are masked with a non-character before matching.
    """
    compiled = regex.compile(pattern)
    newer_chars = _newer_letters_and_digits()
    newer_char_range = re.compile(
        f"[{min(newer_chars, default=_NON_CHARACTER)}-{chr(sys.maxunicode)}]"
    )
    mask_table = dict.fromkeys(map(ord, newer_chars), _NON_CHARACTER)

    def pretokenize(text: str) -> list[str]:
        if not newer_char_range.search(text) or newer_chars.isdisjoint(text):
            return compiled.findall(text)
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(text.translate(mask_table))
        ]

    return pretokenize


def _newer_letters_and_digits() -> frozenset[str]:
    word_pattern = r"[\p{L}\p{N}]+"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(word_pattern, all_chars))
    encoding = tiktoken.Encoding(
        "", pat_str=word_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(regex_chars) - frozenset(
        encoding.decode(encoding.encode_ordinary(regex_chars))
    )


def join_distinct_pretokens(
    docs: DataFrame,
    *,
    split: Callable[[str], list[str]],
    arrange: Callable[[np.ndarray, np.ndarray], NamedArrays],
    evaluate: Callable[[list[str]], np.ndarray | pa.Array],
    value_type: DTypeLike,
    assemble: Callable[[Block, np.ndarray | pa.Array], Mapping],
    schema: str,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_bytes`, and the columns of `schema`.

    1. Each block of documents is pre-tokenized with `split` and dictionary-encoded. `arrange`
       builds the block's arrays from the codes in text order and their count per document.
    2. The pre-tokens are hash-partitioned, and `evaluate` processes each distinct one once.
    3. The values are joined back, and `assemble` receives a block's arrays and each code's value.
    """
    num_shards = estimate_shard_count(docs, BLOCK_BYTES)

    def encode_block(texts: pa.Array) -> NamedArrays:
        per_text = [pa.array(split(text.as_py()), pa.string()) for text in texts]
        words, codes = encode_by_frequency(
            pa.concat_arrays(per_text).dictionary_encode()
        )
        word_bytes, lengths = unpack_binaries(words)
        return arrange(codes, np.array([len(pretokens) for pretokens in per_text])) | {
            "spelling": word_bytes,
            "lengths": lengths,
            "shard": assign_shards(hash_strings(words), num_shards),
            "n_bytes": pc.binary_length(texts).to_numpy().astype(np.int64),
        }

    def build_requests(block: Block) -> tuple[np.ndarray, dict]:
        order = np.argsort(block["shard"], kind="stable")
        words = pack_binaries(block["spelling"], block["lengths"])
        return block["shard"][order], {"word": words.take(order)}

    def handle_requests(requests: dict) -> dict:
        words = requests["word"].cast(pa.string()).dictionary_encode()
        return {
            "value": evaluate(as_list(words.dictionary)).take(words.indices.to_numpy())
        }

    def build_output(block: Block, responses: dict) -> pa.Table:
        inverse_order = np.argsort(np.argsort(block["shard"], kind="stable"))
        columns = assemble(block, responses["value"].take(inverse_order))
        return pa.table(
            {"doc_id": get_document_ids(block), "n_bytes": block["n_bytes"], **columns}
        )

    lookup = ShardedLookup(
        MessageLayout({"word": bytes}),
        MessageLayout({"value": value_type}),
        build_requests,
        handle_requests,
    )
    blocks = build_document_blocks(docs, encode_block)
    return lookup.join(blocks, build_output, f"doc_id long, n_bytes long, {schema}")
