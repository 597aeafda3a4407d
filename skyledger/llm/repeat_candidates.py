"""Lossless prefiltering of a corpus to the candidate suffixes that repeat detection must sort.

A *window* is a substring of the minimum repeat length. Two steps prune most before the sort:

- Content-defined chunking splits documents into overlapping *phrases*, so that each window lies in
  exactly one phrase. Duplicate phrases are sorted only for the first document containing them,
  since every window of a later copy is already known to be a repeat.
- Each window selects one of its substrings as its *anchor*, based only on its own content
  (mod-minimizers: Groot Koerkamp and Pibiri, 2024). Equal windows select equal anchors, and
  adjacent windows usually share one. A window whose anchor occurs in no other document is unique.

Anchor hash collisions only add extra candidates to the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    KeyGroups,
    sizes_to_offsets,
    run_start_mask,
    window_coverage_mask,
    distinct,
    sizes_to_segment_ids,
    pack_lists,
    pair_hashes,
    concat_ranges,
    mix64,
    slice_by_size,
    find_true_runs,
    unpack_binaries,
)
from skyledger.llm.blocks import (
    BLOCK_SCHEMA,
    NamedArrays,
    Block,
    MessageLayout,
    ShardedLookup,
    make_block_row,
    assign_block_ids,
    assign_shards,
)
from skyledger.llm.texts import limit_arrow_batch_size, rebatch_by_bytes, slice_texts

# Length of the substrings (seeds) hashed to select phrase boundaries and anchors.
SEED_BYTES = 8
PHRASE_BLOCK_BYTES = 8 * 2**20
# A byte range within a document. Documents are identified by ID and text hash.
SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SUFFIX_BLOCK_BYTES = 2**21
_CUT_RADIUS, _MAX_PHRASE_WINDOWS = 128, 4096
_CACHE_CHUNK_BYTES = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_phrase_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Build blocks of phrases and their anchors from rows of `doc_id`, `text_hash` and `text`.

    Each block's `copies` column lists the spans (`SPAN_SCHEMA`) of phrases that also occur in an
    earlier document. Tasks deduplicate locally before the shuffle, so that frequent phrases do not
    cause partition skew.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", PHRASE_BLOCK_BYTES):
            phrase_batches = [
                _split_into_phrases(batch[chunk], width)
                for chunk in slice_texts(batch["text"])
            ]
            yield _nullify_duplicate_phrases(pa.concat_batches(phrase_batches))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in assign_block_ids(
            rebatch_by_bytes(batches, "phrase", PHRASE_BLOCK_BYTES)
        ):
            phrases = _nullify_duplicate_phrases(batch)
            duplicates = phrases.filter(phrases["phrase"].is_null()).drop_columns(
                "phrase"
            )
            duplicate_spans = pack_lists(
                duplicates.to_struct_array(), np.array([len(duplicates)])
            )
            row = make_block_row(
                block_id, _build_anchored_block(phrases.drop_null(), width)
            )
            yield from row.append_column("copies", duplicate_spans).to_batches()

    position_cols = ["doc_id", "text_hash", "start"]
    phrase = F.col("phrase")
    partition_key = F.when(phrase.isNull(), F.xxhash64(*position_cols)).otherwise(
        F.xxhash64(phrase)
    )
    # Sort the rows so that a retried task deduplicates the same phrases and builds the same blocks.
    texts = limit_arrow_batch_size(texts).sortWithinPartitions("doc_id", "text_hash")
    phrases = texts.mapInArrow(split_texts, f"{SPAN_SCHEMA}, phrase binary")
    sorted_phrases = phrases.repartition(partition_key).sortWithinPartitions(
        partition_key, *position_cols
    )
    return sorted_phrases.mapInArrow(
        build_blocks, f"{BLOCK_SCHEMA}, copies array<struct<{SPAN_SCHEMA}>>"
    )


def find_candidate_suffixes(blocks: DataFrame, width: int, shards: int) -> DataFrame:
    """Convert the output of `build_phrase_blocks` into blocks of candidates for the suffix sort.

    Candidate suffixes form runs of consecutive positions. For each run, a block stores its `length`
    and the `doc_id`, `text_hash` and `start` of its first suffix.
    """

    def build_requests(block: Block) -> tuple[np.ndarray, dict]:
        groups = KeyGroups(_hash_anchors(block, width))
        phrase_indices = (
            np.searchsorted(sizes_to_offsets(block["size"]), block["anchor"], "right")
            - 1
        )
        doc_ids, is_shared = _compare_owners(groups, block["doc_id"][phrase_indices])
        return assign_shards(groups.keys, shards), {
            "key": groups.keys,
            "owner": doc_ids,
            "shared": is_shared,
        }

    def find_shared_anchors(requests: dict) -> dict:
        groups = KeyGroups(requests["key"])
        _, is_shared = _compare_owners(groups, requests["owner"])
        return {
            "shared": groups.spread(
                is_shared | groups.reduce(np.maximum, requests["shared"])
            )
        }

    def build_suffix_blocks(block: Block, responses: dict) -> pa.Table:
        is_shared = KeyGroups(_hash_anchors(block, width)).spread(responses["shared"])
        parts = _iter_suffix_blocks(block, is_shared, width)
        return pa.concat_tables(
            make_block_row(*part) for part in enumerate(parts, block.number << 10)
        )

    request_layout = MessageLayout(
        {"key": np.uint64, "owner": np.int64, "shared": bool}
    )
    lookup = ShardedLookup(
        request_layout,
        MessageLayout({"shared": bool}),
        build_requests,
        find_shared_anchors,
    )
    return lookup.join(blocks.drop("copies"), build_suffix_blocks, BLOCK_SCHEMA)


def _nullify_duplicate_phrases(phrases: pa.RecordBatch) -> pa.RecordBatch:
    """Set `phrase` to null where the same phrase occurs in a row with a smaller `doc_id`."""
    codes = (
        phrases["phrase"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    doc_ids = phrases["doc_id"].to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    deduped = phrases["phrase"].take(
        pa.array(np.arange(len(doc_ids)), mask=min_doc_ids[codes] < doc_ids)
    )
    return phrases.drop_columns("phrase").append_column("phrase", deduped)


def _split_into_phrases(texts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Split texts into phrases, returning each phrase's span (`SPAN_SCHEMA`) and bytes."""
    data, sizes = unpack_binaries(texts["text"])
    offsets = sizes_to_offsets(sizes)
    hashes = (_sliding_uint64(data) * _HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.uint32
    )
    minima = _sliding_minima(hashes, 2 * _CUT_RADIUS + 1)
    cuts = np.flatnonzero(hashes[_CUT_RADIUS:][: len(minima)] == minima) + _CUT_RADIUS
    # Periodic text has a minimum hash in every period, so it is split by length only.
    cuts = distinct(np.append(cuts[np.diff(cuts, prepend=0) >= _CUT_RADIUS], offsets))
    n_phrases = -(-np.diff(cuts) // _MAX_PHRASE_WINDOWS)
    starts = cuts[
        sizes_to_segment_ids(n_phrases)
    ] + _MAX_PHRASE_WINDOWS * concat_ranges(np.zeros_like(n_phrases), n_phrases)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts, len(data))[1:] + width - 1, offsets[rows + 1])
    rows, starts, ends = (
        column[ends - starts >= width] for column in (rows, starts, ends)
    )
    text_bytes = data.tobytes()
    phrases = [
        text_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            **{name: texts[name].take(rows) for name in ("doc_id", "text_hash")},
            "start": starts - offsets[rows],
            "end": ends - offsets[rows],
            "phrase": pa.array(phrases, pa.binary()),
        }
    )


def _build_anchored_block(phrases: pa.RecordBatch, width: int) -> NamedArrays:
    """Build a block of phrase bytes, `anchor` offsets and consecutive `windows` per anchor."""
    data, sizes = unpack_binaries(phrases["phrase"])
    offsets = sizes_to_offsets(sizes)
    anchors = [sizes[:0]]
    window_counts = [sizes[:0]]
    for chunk in slice_by_size(sizes, _CACHE_CHUNK_BYTES):
        window_anchors = _select_anchors(
            data[offsets[chunk.start] : offsets[chunk.stop]], width
        )
        window_anchors = window_anchors[
            _window_start_mask(sizes[chunk], width)[: len(window_anchors)]
        ]
        run_starts = np.flatnonzero(run_start_mask(window_anchors))
        anchors.append(window_anchors[run_starts] + offsets[chunk.start])
        window_counts.append(np.diff(run_starts, append=len(window_anchors)))
    return {
        "bytes": data,
        "size": sizes,
        **{name: phrases[name].to_numpy() for name in ("doc_id", "text_hash", "start")},
        "anchor": np.concatenate(anchors).astype(np.int32),
        "windows": np.concatenate(window_counts).astype(np.int16),
    }


def _count_anchor_positions(width: int) -> int:
    """Return the number of positions in a window at which its anchor can start."""
    return max(1, (width - SEED_BYTES + 1) // 2)


def _select_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's anchor offset: its minimum-hash seed, shifted back if needed to fit."""
    positions = np.arange(len(data), dtype=np.uint32)
    seeds = (
        _sliding_uint64(data) * _HASH_MULTIPLIER & np.uint64(0xFFFFFFFF00000000)
        | positions
    )
    minimizer_offsets = _sliding_minima(seeds, width - SEED_BYTES + 1).astype(np.uint32)
    n_positions = np.uint32(_count_anchor_positions(width))
    exceeds_window = (
        minimizer_offsets - positions[: len(minimizer_offsets)] > n_positions
    )
    return minimizer_offsets - exceeds_window * n_positions


def _hash_anchors(block: Block, width: int) -> np.ndarray:
    words = _sliding_uint64(block["bytes"])
    anchors = block["anchor"].astype(np.int64)
    last_offset = max(0, width - _count_anchor_positions(width) - SEED_BYTES)
    hash_chunks = []
    for starts in np.array_split(anchors, anchors.nbytes // _CACHE_CHUNK_BYTES + 1):
        hashes = mix64(words[last_offset:][starts])
        for offset in range(0, last_offset, SEED_BYTES):
            hashes = pair_hashes(hashes, words[offset:][starts])
        hash_chunks.append(hashes)
    return np.concatenate(hash_chunks)


def _compare_owners(
    groups: KeyGroups, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one document ID per key, and whether the key occurs in multiple documents."""
    first_doc_ids = doc_ids[groups.firsts]
    return first_doc_ids, groups.reduce(
        np.maximum, doc_ids != groups.spread(first_doc_ids)
    )


def _iter_suffix_blocks(
    block: Block, is_shared: np.ndarray, width: int
) -> Iterator[NamedArrays]:
    """Yield size-limited blocks of the windows with shared anchors and the bytes they cover."""
    candidate_mask = _window_start_mask(block["size"], width)
    offsets = sizes_to_offsets(block["size"])
    candidate_mask[candidate_mask.copy()] = np.repeat(is_shared, block["windows"])
    starts, lengths = find_true_runs(candidate_mask, offsets)
    phrase_indices = np.searchsorted(offsets, starts, "right") - 1
    for chunk in list(slice_by_size(lengths + width - 1, _SUFFIX_BLOCK_BYTES)) or [
        slice(0, 0)
    ]:
        chunk_mask = np.zeros_like(candidate_mask)
        chunk_mask[concat_ranges(starts[chunk], lengths[chunk])] = True
        coverage_mask = window_coverage_mask(chunk_mask, width)
        yield {
            "symbols": block["bytes"][coverage_mask],
            "wanted": chunk_mask[coverage_mask],
            "length": lengths[chunk],
            "start": (block["start"] - offsets[:-1])[phrase_indices[chunk]]
            + starts[chunk],
            **{
                name: block[name][phrase_indices[chunk]]
                for name in ("doc_id", "text_hash")
            },
        }


def _window_start_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions in concatenated phrases at which a full window starts."""
    run_lengths = np.stack(
        [sizes - width + 1, np.full_like(sizes, width - 1)], 1
    ).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
