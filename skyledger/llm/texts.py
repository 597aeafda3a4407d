"""Helpers for processing document `text` in size-limited chunks and splitting it into words."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.arrays import (
    pair_hashes,
    release_memory,
    slice_by_size,
    hash_strings,
    segment_sums,
)
from skyledger.session import get_conf_bytes

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
# Small enough that the arrays built from one chunk fit in the CPU cache.
TEXT_CHUNK_BYTES = 2**19
# Fixed per-row overhead, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def estimate_shard_count(docs: DataFrame, text_bytes_per_shard: int) -> int:
    """Return the shard count needed to average at most `text_bytes_per_shard` per shard."""
    total_bytes = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[
        0
    ]
    return max(1, math.ceil((total_bytes or 0) / text_bytes_per_shard))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the size of the Arrow batches the session sends to Python, and return `df` unchanged.

    Several copies of a batch are held outside the JVM heap, and full texts quickly reach the 64 MB
    default. The limit is read at execution time, so it must stay set. It does not affect results.
    """
    if get_conf_bytes(df.sparkSession, _BATCH_SETTING) > _BATCH_BYTES:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows so that `column` holds about `target_bytes` bytes per batch."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for chunk in slice_texts(batch[column], min(target_bytes, TEXT_CHUNK_BYTES)):
            pending.append(batch[chunk])
            pending_bytes += batch[column][chunk].nbytes + _ROW_BYTES * len(pending[-1])
            if pending_bytes >= target_bytes:
                combined = pa.concat_batches(pending)
                pending = []
                pending_bytes = 0
                yield combined
                release_memory()
    if pending:
        yield pa.concat_batches(pending)
    release_memory(idle=True)


def slice_texts(
    texts: pa.Array, target_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `target_bytes` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping[str, object]], schema: str
) -> DataFrame:
    """Add the columns in `schema`, replacing existing columns with the same names.

    `compute` takes a size-limited chunk of complete, non-null texts and returns one array per column.
    Only `text` leaves the JVM, and a downstream filter does not make Spark evaluate the UDF twice.
    """
    return_type = StructType.fromDDL(schema)

    @F.arrow_udf(return_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                yield pa.record_batch(dict(compute(texts[chunk]))).to_struct_array()
        release_memory(idle=True)

    base_df = limit_arrow_batch_size(docs).drop(*return_type.names)
    return base_df.select("*", F.inline(F.array(compute_columns(sanitize_text()))))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace, returning all words in order and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    counts = segment_sums(is_word, parts.value_lengths().to_numpy())
    return flat.filter(is_word).dictionary_encode(), counts


def encode_by_frequency(words: pa.DictionaryArray) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary sorted by descending frequency, and each occurrence's index into it.

    This ordering keeps most indices small, which improves compression.
    """
    codes = words.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    return (
        words.dictionary.take(by_frequency),
        np.argsort(by_frequency).astype(np.int32)[codes],
    )


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return hash_strings(words.dictionary)[words.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the 64-bit hash of the `width`-word window at each start position."""
    result = hashes[starts]
    for offset in range(1, width):
        result = pair_hashes(result, hashes[offset:][starts])
    return result
