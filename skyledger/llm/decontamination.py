"""Detect benchmark contamination in a corpus using exact and approximate string matching.

A window starts at every character of a benchmark item. By the q-gram lemma, a text that matches a
window of m characters with k edits shares at least m - q + 1 - kq of its q-grams, all within k + 1
adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands over a
sliding range of the item, and a window is aligned only where it reaches that threshold (Rasmussen,
Stoye and Myers, 2006). The filter has no false negatives. Phrases shorter than a window are matched
exactly.

Texts are normalised by case folding and collapsing each run of non-alphanumeric characters to one
space. The search only scans the corpus, once per benchmark block, so a task holds the index of a
single block regardless of the benchmark's size.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    KeyGroups,
    as_list,
    sizes_to_offsets,
    window_coverage_mask,
    distinct,
    sizes_to_segment_ids,
    pack_lists,
    concat_ranges,
    slice_by_size,
)
from skyledger.llm.scratch import ScratchSpace, materialize
from skyledger.llm.texts import sanitize_text, with_text_columns

_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long>>"
_SPACE, _GAP = ord(" "), 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_HITS_PER_BATCH = 2**16
_WINDOWS_AT_ONCE, _ROWS_AT_ONCE = 2**12, 16
_POSITION_MASK = 2**32 - 1
# Phrases are indexed by prefix, using the largest of these widths that fits.
_ANCHOR_WIDTHS = np.array([1, 2, 4, 8, 16, 32])

# Per match: item index, first and last character positions in the text, and edit distance.
_Matches = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that determine when a text leaks a benchmark item.

    A leak is a match of any `window` consecutive characters of an item, with an edit rate of at
    most `error_rate`. A shorter item is a single window, and is allowed fewer edits if the lemma
    would otherwise guarantee no shared `q`-gram. An exact match of `words` consecutive words, split
    on whitespace in the item, is also a leak.

    Items shorter than `min_chars` would match by chance if edits were allowed, so they must match
    exactly, in full and on word boundaries.
    """

    window: int = 96
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    words: int = 13

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.min_chars <= self.window and self.words > 0):
            raise ValueError(
                "the sizes must be positive and satisfy q <= min_chars <= window"
            )

    def edit_budget(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum edit distance allowed for a window of the given length."""
        return np.minimum(
            np.floor(length * self.error_rate), length // self.q - 1
        ).astype(np.int64)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 2**20,
) -> DataFrame:
    """Add `leaks` and `contaminated` columns to `docs`, given a benchmark of `item_id` and `text`.

    `leaks` has one entry per matched item: its `item_id`, the character range [`start`, `end`)
    covering its matches, and their minimum edit distance as `edits`. The benchmark is broadcast in
    blocks of about `block_chars` characters, and every text is searched against every block. Leaks
    for all but the last block are materialized eagerly and joined back on `doc_id` and text.

    Null and empty texts on either side never match, and long texts are not truncated. Benchmark
    items are deduplicated, and a null `item_id` is reported as null. Rows are evaluated
    independently. Existing output columns are overwritten. An empty benchmark produces no leaks.
    """
    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_chars)
    temp_col = "_" * max(map(len, docs.columns)) + "leaks"
    result = _with_stored_leaks(docs.drop("leaks"), earlier_blocks, rule)
    result = _search_index(result, _broadcast_index(last_block, rule), rule, temp_col)
    result = result.withColumn("leaks", F.sort_array(F.concat("leaks", temp_col))).drop(
        temp_col
    )
    return result.withColumn("contaminated", F.size("leaks") > 0)


def _partition_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more blocks by total text size."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.filter(block_id == i) for i in range(num_blocks)]


def _with_stored_leaks(
    docs: DataFrame, blocks: list[DataFrame], rule: MatchRule
) -> DataFrame:
    """Add materialized `leaks` for `blocks`, destroying each index before building the next."""
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    if not blocks:
        return docs.withColumn("leaks", empty_leaks)
    with ScratchSpace(docs.sparkSession) as scratch:
        tables = []
        for items in blocks:
            index = _broadcast_index(items, rule)
            matched = _search_index(docs, index, rule, "leaks").filter(
                F.size("leaks") > 0
            )
            tables.append(
                scratch.store(matched.select(_document_key(), "leaks"), "block-leaks")
            )
            index.destroy()
        matched = reduce(DataFrame.union, (table.distinct() for table in tables))
        merged_leaks = F.flatten(F.collect_list("leaks")).alias("leaks")
        doc_leaks = materialize(matched.groupBy("document").agg(merged_leaks), "leaks")
    joined = docs.join(doc_leaks, _document_key() == doc_leaks["document"], "left")
    return joined.select(
        docs["*"], F.coalesce(doc_leaks["leaks"], empty_leaks).alias("leaks")
    )


def _document_key() -> Column:
    """Build a null-safe join key that distinguishes copies of the same text by `doc_id`."""
    return F.struct("doc_id", F.sha2(sanitize_text(), 256).alias("digest")).alias(
        "document"
    )


def _broadcast_index(items: DataFrame, rule: MatchRule) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        _index_items(items.toArrow(), rule)
    )


def _search_index(
    docs: DataFrame, index: Broadcast, rule: MatchRule, output_col: str
) -> DataFrame:
    """Search each document for the indexed items and add the leaks as `output_col`."""
    return with_text_columns(
        docs,
        lambda texts: {output_col: _LeakSearcher(rule, **index.value).leaks(texts)},
        f"{output_col} {_LEAKS_SCHEMA}",
    )


def _normalise(texts: Sequence[str], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points with `padding` around each text, and the start offsets."""
    folded = [text.casefold() for text in texts]
    separator = " " * padding
    chars = np.frombuffer(
        separator.join(["", *folded, ""]).encode("utf-32-le"), np.uint32
    )
    starts = (
        sizes_to_offsets(np.array([len(t) + padding for t in folded], np.int64))
        + padding
    )
    pad_positions = concat_ranges(starts - padding, np.full(len(starts), padding))
    is_alnum, keep_mask = _compared_char_masks(chars)
    chars = np.where(is_alnum, chars, np.uint32(_SPACE))
    chars[pad_positions], keep_mask[pad_positions] = _GAP, True
    chars = chars[keep_mask]
    return chars, np.flatnonzero(chars == _GAP)[padding - 1 :: padding] + 1


def _compared_char_masks(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of alphanumerics, and one that also includes the character after each."""
    alnum_table = np.strings.isalnum(
        np.arange(chars.max(initial=0) + 1, dtype=np.uint32).view("U1")
    )
    is_alnum = alnum_table.take(chars)
    keep_mask = is_alnum.copy()
    keep_mask[1:] |= is_alnum[:-1]
    return is_alnum, keep_mask


def _original_offsets(text: str) -> np.ndarray:
    """Map each normalised character to its offset in the original text."""
    folded = text.casefold()
    widths = [len(char.casefold()) for char in text] if len(folded) > len(text) else 1
    _, keep_mask = _compared_char_masks(
        np.frombuffer(folded.encode("utf-32-le"), np.uint32)
    )
    return np.repeat(np.arange(len(text)), widths)[keep_mask]


def _hash_qgrams(chars: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add hits, so no match is lost."""
    hashes, span = chars, 1
    while span < q:
        step = min(span, q - span)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> np.uint32(15)) + hashes[step:]
        span = span + step
    return hashes * _HASH_MULTIPLIER >> np.uint32(32 - bits)


def _index_items(items: pa.Table, rule: MatchRule) -> dict:
    """Index one benchmark block and return the keyword arguments for `_LeakSearcher`."""
    texts = as_list(items["text"].combine_chunks())
    chars, starts = _normalise(texts, rule.window)
    starts, ends = starts[:-1], starts[1:] - rule.window
    sizes = ends - (chars[ends - 1] == _SPACE) - starts
    lengths = np.minimum(sizes, rule.window)
    item_idx = np.searchsorted(ends, np.arange(len(chars)), "right").astype(np.int32)

    window_starts = concat_ranges(
        starts, (sizes - lengths + 1) * (sizes >= rule.min_chars)
    )
    # Deduplicate windows per item, or a repetitive item would multiply the hits in repetitive text.
    window_keys = (
        _window_ranks(chars, rule.window)[window_starts] << 32 | item_idx[window_starts]
    )
    is_window_start = np.zeros(len(chars), bool)
    is_window_start[window_starts[np.unique(window_keys, return_index=True)[1]]] = True

    pos = concat_ranges(starts, np.maximum(sizes - rule.q + 1, 0))
    pos = pos[window_coverage_mask(is_window_start, rule.window - rule.q + 1)[pos]]
    min_hits = np.zeros(len(chars), np.int32)
    min_hits[pos] = (lengths - rule.q + 1 - rule.q * rule.edit_budget(lengths))[
        item_idx[pos]
    ]
    phrases = [
        (start + offset, length)
        for text, start, size in zip(texts, starts.tolist(), sizes.tolist())
        for offset, length in _extract_phrases(text, chars[start : start + size], rule)
    ]
    phrase_start, phrase_length = np.array(phrases, np.int64).reshape(-1, 2).T
    widths = _ANCHOR_WIDTHS[np.searchsorted(_ANCHOR_WIDTHS, phrase_length, "right") - 1]
    by_width = {
        width: np.flatnonzero(widths == width) for width in distinct(widths).tolist()
    }
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "length": lengths,
        "item_chars": chars,
        "item": item_idx,
        "opens": is_window_start,
        "needed": min_hits,
        "qgrams": _QGramIndex.of(chars, rule.q, pos, pos),
        "phrase_first": phrase_start,
        "phrase_length": phrase_length,
        "anchors": [
            _QGramIndex.of(chars, q, phrase_start[ids], ids)
            for q, ids in by_width.items()
        ],
    }


def _window_ranks(chars: np.ndarray, width: int) -> np.ndarray:
    """Rank every `width`-character window by prefix doubling. Only equal windows share a rank."""
    ranks, span = chars.astype(np.int64), 1
    while span < width:
        step = min(span, width - span)
        _, ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)
        span += step
    return ranks


def _extract_phrases(
    text: str, chars: np.ndarray, rule: MatchRule
) -> list[tuple[int, int]]:
    """Return the (offset, length) of each distinct exact-match phrase in normalised `chars`."""
    if 0 < len(chars) < rule.min_chars:
        return [(0, len(chars))]
    word_starts = [word.start() for word in re.finditer(r"\S+", text)]
    bounds = [
        *np.searchsorted(_original_offsets(text), word_starts).tolist(),
        len(chars) + 1,
    ]
    phrases = {
        chars[start : next_start - 1].tobytes(): (start, next_start - 1 - start)
        for start, next_start in zip(bounds, bounds[rule.words :])
        if 0 < next_start - 1 - start < rule.window
    }
    return list(phrases.values())


def _splits_word(chars: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether a boundary just before each position falls inside a word.

    Caseless scripts such as Chinese may have no word separators, so they can be split anywhere.
    """
    adjacent_chars = chars[np.stack([positions - 1, positions])]
    alnums = [char for char in map(chr, np.unique(adjacent_chars)) if char.isalnum()]
    word_chars = [
        ord(char) for char in alnums if unicodedata.category(char) not in ("Lo", "Lm")
    ]
    return np.isin(adjacent_chars, word_chars).all(0)


@dataclass(frozen=True)
class _QGramIndex:
    """An inverted index from q-gram hashes to `values`."""

    q: int
    bits: int
    bounds: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(
        chars: np.ndarray, q: int, positions: np.ndarray, values: np.ndarray
    ) -> _QGramIndex:
        """Build an index that maps the q-gram at each position to the corresponding value."""
        bits = min(len(positions).bit_length() + 5, 23)
        slots = _hash_qgrams(chars, q, bits)[positions]
        bounds = sizes_to_offsets(np.bincount(slots, minlength=2**bits)).astype(
            np.int32
        )
        return _QGramIndex(
            q, bits, bounds, values[np.argsort(slots, kind="stable")].astype(np.int32)
        )

    def hits(
        self, chars: np.ndarray, overlap: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield q-gram hits as (values, text positions) batches that share `overlap` positions."""
        slots = _hash_qgrams(chars, self.q, self.bits)
        starts = self.bounds.take(slots)
        counts = self.bounds[1:].take(slots) - starts
        positions = np.flatnonzero(counts > 0)
        starts = starts[positions]
        counts = counts[positions]
        for batch in slice_by_size(counts, _MAX_HITS_PER_BATCH):
            batch = slice(batch.start, batch.stop + overlap)
            values = self.values.take(concat_ranges(starts[batch], counts[batch]))
            yield values, np.repeat(positions[batch], counts[batch])


@dataclass(frozen=True)
class _LeakSearcher:
    """Searches texts for the items of one indexed benchmark block.

    `item_chars` holds the concatenated items, and `length` the window length of each item. For each
    position, `item` is its item index, `opens` marks a window start, and `needed` is the minimum
    hit count for a window covering it. `qgrams` maps q-grams to these positions, and `anchors` maps
    phrase prefixes to phrase indices.
    """

    rule: MatchRule
    item_ids: pa.Array
    length: np.ndarray
    item_chars: np.ndarray
    item: np.ndarray
    opens: np.ndarray
    needed: np.ndarray
    qgrams: _QGramIndex
    phrase_first: np.ndarray
    phrase_length: np.ndarray
    anchors: list[_QGramIndex]

    @property
    def _lane(self) -> int:
        """Diagonals per lane. A band spans two adjacent lanes, so any match fits in one band."""
        return 1 << int(self.rule.edit_budget(self.rule.window)).bit_length()

    def leaks(self, batch: pa.Array) -> pa.Array:
        """Return the list of leaks for each text in the batch."""
        texts = as_list(batch)
        chars, starts = _normalise(texts, self.rule.window + 2 * self._lane)
        spans_by_pair: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        matches = chain(self._window_matches(chars), self._phrase_matches(chars))
        for items, first_pos, last_pos, edits in matches:
            rows = np.searchsorted(starts, last_pos, "right") - 1
            pairs = rows << 32 | items
            groups = KeyGroups(pairs, np.argsort(pairs))
            spans = zip(
                groups.reduce(np.minimum, first_pos - starts[rows]).tolist(),
                groups.reduce(np.maximum, last_pos - starts[rows]).tolist(),
                groups.reduce(np.minimum, edits).tolist(),
            )
            for pair, span in zip(groups.keys.tolist(), spans):
                spans_by_pair.setdefault(divmod(pair, 2**32), []).append(span)

        leaks = np.zeros((len(spans_by_pair), 5), np.int64)
        for leak, ((row, item), spans) in zip(leaks, sorted(spans_by_pair.items())):
            first_pos, last_pos, edits = zip(*spans)
            start, last = _original_offsets(texts[row]).take(
                [min(first_pos), max(last_pos)], mode="clip"
            )
            leak[:] = row, item, start, last + 1, min(edits)
        rows, items, *columns = leaks.T
        names = ["item_id", "start", "end", "edits"]
        leak_structs = pa.StructArray.from_arrays(
            [self.item_ids.take(items), *columns], names
        )
        return pack_lists(leak_structs, np.bincount(rows, minlength=len(texts)))

    def _phrase_matches(self, chars: np.ndarray) -> Iterator[_Matches]:
        """Yield exact phrase matches in the text."""
        for phrase_ids, positions in chain.from_iterable(
            idx.hits(chars) for idx in self.anchors
        ):
            starts = self.phrase_first[phrase_ids]
            lengths = self.phrase_length[phrase_ids]
            offset = 0
            while offset < lengths.max(initial=0):
                clamped = np.minimum(offset, lengths - 1)
                equal = chars[positions + clamped] == self.item_chars[starts + clamped]
                starts = starts[equal]
                lengths = lengths[equal]
                positions = positions[equal]
                offset += 1
            in_word = _splits_word(chars, positions) | _splits_word(
                chars, positions + lengths
            )
            is_valid = (lengths >= self.rule.min_chars) | ~in_word
            starts = starts[is_valid]
            lengths = lengths[is_valid]
            positions = positions[is_valid]
            yield self.item[starts], positions, positions + lengths - 1, np.zeros_like(
                positions
            )

    def _window_matches(self, chars: np.ndarray) -> Iterator[_Matches]:
        """Yield approximate window matches that are within their edit budget."""
        # Batches overlap by the maximum match span, so every match is fully contained in a batch.
        for hits, positions in self.qgrams.hits(
            chars, self.rule.window + 2 * self._lane
        ):
            candidates = self._filter(hits, positions)
            for offset in range(0, len(candidates), _WINDOWS_AT_ONCE):
                bands, starts = np.divmod(
                    candidates[offset : offset + _WINDOWS_AT_ONCE], 2**32
                )
                yield self._align(chars, starts, starts + bands * self._lane)

    def _filter(self, hits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return windows that meet the q-gram threshold in a band, as first lane * 2**32 + start."""
        keys = (positions - hits) // self._lane << 32 | hits
        keys = np.sort(np.concatenate([keys, keys - 2**32]))
        # A candidate window must span from some hit to the later hit that meets the threshold.
        last_hit_idx = (
            np.arange(len(keys)) + self.needed.take(keys & _POSITION_MASK) - 1
        )
        lows = keys.take(last_hit_idx, mode="clip") - (self.rule.window - self.rule.q)
        meets_threshold = (lows <= keys) & (last_hit_idx < len(keys))
        lows = lows[meets_threshold]
        highs = keys[meets_threshold]
        lows[1:] = np.maximum(lows[1:], highs[:-1] + 1)
        windows = concat_ranges(lows, highs - lows + 1)
        return windows[self.opens.take(windows & _POSITION_MASK)]

    def _align(
        self, chars: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> _Matches:
        """Verify candidates at `positions` by banded edit distance, vectorized across windows."""
        width, items = 2 * self._lane, self.item[starts]
        length = self.length[items]
        max_edits = self.rule.edit_budget(length)
        edits = max_edits + 1
        last_pos = positions + length - 1
        active = np.arange(len(items))
        costs = np.zeros(
            (width, len(active)), np.min_scalar_type(2 * self.rule.window + width)
        )
        shifts = [1 << bit for bit in range(self._lane.bit_length())]
        for row_offset in range(0, length.max(), _ROWS_AT_ONCE):
            # Costs never decrease, so prune windows that exceed the budget on every diagonal.
            is_viable = (costs.min(0) <= max_edits[active]) & (
                length[active] > row_offset
            )
            active = active[is_viable]
            costs = costs.compress(is_viable, axis=1)
            if not len(active):
                break
            rows = np.arange(row_offset, row_offset + _ROWS_AT_ONCE + width)[:, None]
            text = chars.take(rows + positions[active], mode="clip")
            pattern = self.item_chars.take(
                rows[:_ROWS_AT_ONCE] + starts[active], mode="clip"
            )
            remaining = length[active] - row_offset
            for row in range(_ROWS_AT_ONCE):
                new_costs = costs + (text[row : row + width] != pattern[row]).view(
                    np.uint8
                )
                np.minimum(new_costs[:-1], costs[1:] + 1, out=new_costs[:-1])
                for shift in shifts:
                    np.minimum(
                        new_costs[shift:],
                        new_costs[:-shift] + shift,
                        out=new_costs[shift:],
                    )
                costs = new_costs
                finished = np.flatnonzero(remaining == row + 1)
                if len(finished):
                    edits[active[finished]] = costs[:, finished].min(0)
                    last_pos[active[finished]] += costs[:, finished].argmin(0)
        matched = edits <= max_edits
        return (
            items[matched],
            (last_pos - length - edits + 1)[matched],
            last_pos[matched],
            edits[matched],
        )
