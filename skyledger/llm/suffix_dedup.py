"""Cross-document exact substring deduplication (based on Lee et al., 2022)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    pack_binaries,
    pack_lists,
    concat_ranges,
    segment_sums,
    find_true_runs,
    unpack_binaries,
)
from skyledger.llm.blocks import Block
from skyledger.llm.repeat_candidates import (
    SEED_BYTES,
    SPAN_SCHEMA,
    find_candidate_suffixes,
    build_phrase_blocks,
)
from skyledger.llm.scratch import ScratchSpace, materialize
from skyledger.llm.suffix_array import SUFFIXES_PER_SHARD, find_repeated_suffixes
from skyledger.llm.texts import slice_texts

_ADDED_COLUMNS_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
# Matches a complete multi-byte UTF-8 character (group 1), or else any single non-ASCII byte.
_UTF8_CHAR_OR_FRAGMENT_PATTERN = r"([\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, suffixes_per_shard: int = SUFFIXES_PER_SHARD
) -> DataFrame:
    """Remove every `width`-byte window of `text` that also occurs under a lower `doc_id`.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed ranges, as end-exclusive byte offsets)
    and `kept` (the remaining bytes, which may contain partial characters). Candidate suffixes are
    sorted by `find_repeated_suffixes`. Adjacent suffixes that share a `width`-byte prefix form a
    group, and only the occurrences in the group's first document are kept.

    Null text is treated as empty, and long texts are never truncated. Repeats within a document, or
    between rows with the same id, are kept. Rows with a null id are excluded from matching. Existing
    columns with the same names as the added ones are replaced. Empty input gives an empty result.
    """
    if width < SEED_BYTES:
        raise ValueError(f"a repeat must have at least {SEED_BYTES} bytes")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        _text_to_binary(F.col("text")),
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        phrases = scratch.store(build_phrase_blocks(texts, width), "phrases")
        duplicate_phrases = scratch.store(
            phrases.select(F.inline("copies")), "copied-phrases"
        )
        suffixes = find_candidate_suffixes(
            phrases, width, shards=max(1, phrases.count())
        )
        suffixes = scratch.store(suffixes, "suffix-blocks")
        scratch.release(phrases)
        repeats = find_repeated_suffixes(
            suffixes,
            width,
            scratch,
            suffixes_per_shard,
            owners_of=lambda block: np.repeat(block["doc_id"], block["length"]),
            finish=lambda block, is_repeated: _repeated_spans(
                block, is_repeated, width
            ),
            schema=SPAN_SCHEMA,
        )
        by_document = repeats.union(duplicate_phrases).groupBy("doc_id", "text_hash")
        spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
        spans = materialize(by_document.agg(spans_agg), "spans")

    docs = docs.drop("n_bytes", "n_removed", "spans", "kept")
    join_condition = (docs["doc_id"] == spans["doc_id"]) & (
        F.xxhash64(docs["text"]) == spans["text_hash"]
    )
    added_columns = F.arrow_udf(_remove_spans_in_batches, _ADDED_COLUMNS_SCHEMA)(
        _text_to_binary(docs["text"]), spans["spans"]
    )
    return docs.join(spans, join_condition, "left").select(
        docs["*"], F.inline(F.array(added_columns))
    )


def drop_partial_characters(text_bytes: Column) -> Column:
    """Decode bytes as UTF-8, dropping any partial characters left by span removal."""
    as_chars = F.regexp_replace(
        F.decode(text_bytes, "ISO-8859-1"), _UTF8_CHAR_OR_FRAGMENT_PATTERN, "$1"
    )
    repaired = F.make_valid_utf8(F.encode(as_chars, "ISO-8859-1").cast("string"))
    return F.coalesce(F.try_validate_utf8(text_bytes.cast("string")), repaired)


def _text_to_binary(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b"")).alias("text")


def _repeated_spans(block: Block, is_repeated: np.ndarray, width: int) -> pa.Table:
    """Return the byte span covered by the windows of each run of repeated suffixes."""
    offsets = sizes_to_offsets(block["length"])
    positions, lengths = find_true_runs(is_repeated, offsets)
    segment_ids = np.searchsorted(offsets, positions, "right") - 1
    starts = block["start"][segment_ids] + positions - offsets[segment_ids]
    doc_keys = {name: block[name][segment_ids] for name in ("doc_id", "text_hash")}
    return pa.table(doc_keys | {"start": starts, "end": starts + lengths + width - 1})


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in slice_texts(texts):
            yield pa.record_batch(
                _remove_spans(texts[chunk], spans[chunk])
            ).to_struct_array()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, sizes = unpack_binaries(texts)
    offsets = sizes_to_offsets(sizes)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    row_indices = sizes_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    is_removed = np.zeros(len(data), bool)
    is_removed[concat_ranges(offsets[row_indices] + starts, ends - starts)] = True

    starts, lengths = find_true_runs(is_removed, offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    starts = starts - np.repeat(offsets[:-1], counts)
    n_removed = segment_sums(lengths, counts)
    merged_spans = pa.StructArray.from_arrays(
        [starts, starts + lengths], ["start", "end"]
    )
    return {
        "n_bytes": sizes.astype(np.int64),
        "n_removed": n_removed,
        "spans": pack_lists(merged_spans, counts),
        "kept": pack_binaries(data[~is_removed], sizes - n_removed),
    }
