"""Byte-level BPE encoding of a corpus, and decoding back to bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    pack_binaries,
    pack_lists,
    slice_by_size,
    segment_sums,
    unpack_binaries,
)
from skyledger.llm.blocks import Block
from skyledger.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    join_distinct_pretokens,
    make_pretokenizer,
)
from skyledger.llm.texts import limit_arrow_batch_size

# The vocabulary is broadcast, so it must stay within these limits.
MAX_TOKEN_ID = 2**21
MAX_VOCABULARY_BYTES = 64 * 2**20
_MAX_IDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """The merge rank of each token, which is also its id, and the pre-tokenization regex."""

    ranks: Mapping[bytes, int]
    pattern: str = BYTE_LEVEL_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if (
            self.largest_id > MAX_TOKEN_ID
            or sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES
        ):
            raise ValueError("the vocabulary is too large to be sent to every task")

    @staticmethod
    def from_file(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
        """Read a `.tiktoken` file, where each line holds a Base64-encoded token and its rank."""
        lines = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def largest_id(self) -> int:
        """The largest token id."""
        return max(self.ranks.values())

    def token_bytes(self) -> pa.Array:
        """Return a lookup table of token bytes indexed by token id. Unused ids are null."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(self.largest_id + 1)], pa.binary()
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row of `doc_id` and `text` into `doc_id`, `n_bytes` and `token_ids`.

    Only pre-token strings are shuffled to the shards, while their positions stay in the blocks, so
    BPE runs once per distinct word in the corpus. The ids are then joined back and reassembled by
    position. Special tokens are treated as ordinary text.

    Null text is treated as empty and has no ids. Texts are never truncated. Each input row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives an empty result.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    id_dtype = np.min_scalar_type(vocabulary.largest_id)

    def encode_words(words: list[str]) -> pa.Array:
        # The words are already pre-tokenized, so this pattern matches each one in full.
        encoding = tiktoken.Encoding(
            "words",
            pat_str=r"[\s\S]+",
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        ids = [
            np.array(encoding.encode_ordinary(word), id_dtype).tobytes()
            for word in words
        ]
        return pa.array(ids, pa.binary())

    def assemble_token_ids(block: Block, ids_by_slot: pa.Array) -> dict:
        ids, tokens_per_word = unpack_binaries(
            ids_by_slot.take(block["slot"]), id_dtype
        )
        return {
            "token_ids": pack_lists(
                ids.astype(np.int32), segment_sums(tokens_per_word, block["n_words"])
            )
        }

    return join_distinct_pretokens(
        docs,
        split=make_pretokenizer(vocabulary.pattern),
        arrange=lambda slots, counts: {"slot": slots, "n_words": counts},
        evaluate=encode_words,
        value_type=bytes,
        assemble=assemble_token_ids,
        schema="token_ids array<int>",
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    The ids are resolved against a broadcast lookup table, which avoids a shuffle and preserves
    their order. An empty list decodes to empty bytes. A null list, or one containing a null or
    unknown id, decodes to null. Rows are decoded independently, and other columns are unchanged.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes()
    )

    @F.arrow_udf("binary")
    def decode_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            counts = id_lists.value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(counts, _MAX_IDS_PER_BATCH):
                yield _decode(
                    id_lists[row_slice], counts[row_slice], broadcast_tokens.value
                )

    return limit_arrow_batch_size(encoded).withColumn(
        "decoded", decode_token_ids("token_ids")
    )


def _decode(id_lists: pa.Array, counts: np.ndarray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    data, sizes = unpack_binaries(
        tokens.fill_null(b"") if tokens.null_count else tokens
    )
    null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
    if tokens.null_count:
        null_mask |= (
            segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), counts) > 0
        )
    texts = pack_binaries(data, segment_sums(sizes, counts))
    return texts.take(pa.array(np.arange(len(texts)), mask=null_mask))
