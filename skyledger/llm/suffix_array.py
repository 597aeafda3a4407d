"""Distributed suffix sorting with the difference cover {1, 2} modulo 3.

Implements the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006), using a distributed sample
sort for each sorting step (Kulla and Sanders, 2007):

1. Sort the symbol triples at the *sample* positions (those not divisible by 3) and replace each
   triple with its rank.
2. Recurse on the string of ranks, which is two thirds as long, to rank the sample suffixes.
3. Merge in the remaining suffixes. For any two suffixes, a common shift of at most two symbols puts
   both on sample positions, so each comparison needs only a few symbols and one sample rank.

Suffixes are compared up to a given depth, and ties get the same rank. Adjacent suffix array entries
therefore share a prefix of that length if and only if their ranks are equal. The depth shrinks to a
third at each level, so the number of passes does not grow with the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    KeyGroups,
    sizes_to_offsets,
    run_start_mask,
    window_coverage_mask,
    pack_binaries,
    unpack_binaries,
)
from skyledger.llm.blocks import (
    BLOCK_SCHEMA,
    NamedArrays,
    Block,
    MessageLayout,
    ShardedLookup,
    join_messages_to_blocks,
    map_blocks,
)
from skyledger.llm.scratch import ScratchSpace
from skyledger.llm.sort_keys import argsort_keys, key_type, make_keys, pad_keys

SUFFIXES_PER_SHARD = 2**19
# One splitter per shard is broadcast to every task. Past this limit, shard size grows instead.
MAX_SHARDS = 2**22
_SAMPLES_PER_SHARD = 32
# Prefixes of up to this many symbols are used directly as sort keys.
_DIRECT_DEPTH = 4
# Maps a position modulo 3 to the two shifts that move it to a sample position.
_SHIFTS = {0: (1, 2), 1: (0, 1), 2: (0, 2)}


@dataclass(frozen=True)
class RankedBlocks:
    """Materialized blocks of ranks, with the number of distinct ranks across all blocks."""

    blocks: DataFrame
    ranks: int


def rank_suffixes(
    blocks: DataFrame,
    depth: int,
    scratch: ScratchSpace,
    per_shard: int = SUFFIXES_PER_SHARD,
) -> RankedBlocks:
    """Assign global, zero-based dense ranks to suffixes by their first `depth` bytes.

    Each block holds the bytes `symbols` and a `wanted` mask selecting the suffixes to rank, which
    must all be at least `depth` bytes long. A `rank` array is added with one entry per selected
    suffix. `blocks` must be stored in `scratch`, and is released and replaced by the result.
    """
    return _SuffixSorter(scratch, per_shard).rank_level(
        RankedBlocks(blocks, 256), _RecursionLevel(0), depth
    )


def find_repeated_suffixes(
    blocks: DataFrame,
    depth: int,
    scratch: ScratchSpace,
    per_shard: int,
    owners_of: Callable[[Block], np.ndarray],
    finish: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Sort suffixes as in `rank_suffixes`, detecting repeats in each shard during the final merge.

    `finish` receives a block and one flag per selected suffix, and returns rows matching `schema`.
    A flag is true if a suffix with a smaller owner ID has the same first `depth` bytes.
    """
    sorter = _SuffixSorter(scratch, per_shard)
    level = _RecursionLevel(0)
    blocks, order = sorter.sort_sample(RankedBlocks(blocks, 256), level, depth)
    partitioner = sorter.dispatcher(blocks, order, level.wanted)

    def build_requests(block: Block) -> tuple[np.ndarray, NamedArrays]:
        sharded = partitioner(block)
        return sharded.shards, sharded.questions() | {
            "owner": sharded.least(owners_of(block))
        }

    def flag_repeats(records: NamedArrays) -> NamedArrays:
        ranks = order.rank(records)
        owners = records["owner"]
        min_owners = np.full(ranks.max() + 1, owners.max())
        np.minimum.at(min_owners, ranks, owners)
        return {"preceded": min_owners.take(ranks) < owners}

    def apply_responses(block: Block, responses: NamedArrays) -> pa.Table:
        sharded = partitioner(block)
        owners = owners_of(block)
        return finish(
            block,
            sharded.spread(sharded.least(owners) - responses["preceded"]) < owners,
        )

    request_layout = MessageLayout(order.columns | {"owner": np.int64})
    lookup = ShardedLookup(
        request_layout, MessageLayout({"preceded": bool}), build_requests, flag_repeats
    )
    return lookup.join(blocks, apply_responses, schema)


@dataclass(frozen=True)
class _RecursionLevel:
    """Resolves the names of a block's arrays for one recursion level."""

    number: int

    def __getitem__(self, array_name: str) -> str:
        return f"{array_name}{self.number or ''}"

    @property
    def below(self) -> _RecursionLevel:
        return _RecursionLevel(self.number + 1)

    def wanted(self, block: Block) -> np.ndarray:
        return np.flatnonzero(block[self["wanted"]])


def _take_sample_positions(values: np.ndarray) -> np.ndarray:
    """Return the values at the sample positions, ordered as in the next level's string."""
    return np.concatenate([values[1::3], values[2::3]])


def _scatter_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Scatter `values` into the positions where `mask` is true, filling the rest with 0."""
    result = np.zeros(len(mask), values.dtype)
    result[mask] = values
    return result


@dataclass(frozen=True)
class _PrefixOrder:
    """Orders suffixes by their first `depth` symbols."""

    level: _RecursionLevel
    depth: int
    symbol_bits: int

    @property
    def bits(self) -> int:
        return self.depth * self.symbol_bits

    @property
    def columns(self) -> dict:
        return {"key": key_type(self.bits)}

    def splitters(self, block: Block, starts: np.ndarray) -> NamedArrays:
        return {"key": self._keys(block, starts)}

    def route(
        self, block: Block, starts: np.ndarray, splitters: NamedArrays
    ) -> list[_ShardAssignment]:
        keys = self._keys(block, starts)
        return [
            _ShardAssignment.of(
                np.arange(len(starts)), keys, self.bits, splitters["key"]
            )
        ]

    def questions(
        self, block: Block, starts: np.ndarray, routes: Sequence[_ShardAssignment]
    ) -> NamedArrays:
        return {"key": routes[0].groups.keys}

    def rank(self, records: NamedArrays) -> np.ndarray:
        keys = pad_keys(records["key"])
        groups = KeyGroups(keys, argsort_keys(keys, self.bits))
        return groups.spread(np.arange(len(groups.keys), dtype=np.int32))

    def _keys(self, block: Block, starts: np.ndarray) -> np.ndarray:
        symbols = block[self.level["symbols"]]
        return make_keys(
            [(symbols[k:].take(starts), self.symbol_bits) for k in range(self.depth)]
        )


@dataclass(frozen=True)
class _MergeOrder:
    """Orders suffixes by a sample suffix's rank and the symbols around its ranked prefix.

    Each suffix has one key per shift in `_SHIFTS`. Two suffixes are compared on their common shift.
    """

    level: _RecursionLevel
    depth: int
    symbol_bits: int
    sample_depth: int
    rank_bits: int

    @property
    def bits(self) -> int:
        return self.rank_bits + (self.depth - self.sample_depth) * self.symbol_bits

    @property
    def columns(self) -> dict:
        return {
            "key": key_type(self.bits),
            "next_key": key_type(self.bits),
            "remainder": np.uint8,
        }

    def splitters(self, block: Block, starts: np.ndarray) -> NamedArrays:
        """Build splitters from remainder-1 suffixes, which compare with any suffix's first key."""
        starts = starts - starts % 3 + 1
        starts = starts[block[self.level["wanted"]][starts]]
        build_keys = self._keys_of(block)
        return {"key": build_keys(starts, 0), "next_key": build_keys(starts, 1)}

    def route(
        self, block: Block, starts: np.ndarray, splitters: NamedArrays
    ) -> list[_ShardAssignment]:
        # Avoid `%`: NumPy vectorises division by a constant, but not modulo.
        build_keys = self._keys_of(block)
        remainders = starts - starts // 3 * 3
        routes = []
        for remainder, (shift, _) in _SHIFTS.items():
            indices = np.flatnonzero(remainders == remainder)
            bounds = splitters["next_key" if shift else "key"]
            routes.append(
                _ShardAssignment.of(
                    indices, build_keys(starts[indices], shift), self.bits, bounds
                )
            )
        return routes

    def questions(
        self, block: Block, starts: np.ndarray, routes: Sequence[_ShardAssignment]
    ) -> NamedArrays:
        build_keys = self._keys_of(block)
        distinct_starts = [
            starts[route.members[route.groups.firsts]] for route in routes
        ]
        return {
            "key": np.concatenate([route.groups.keys for route in routes]),
            "next_key": np.concatenate(
                [
                    build_keys(distinct_starts[r], shifts[1])
                    for r, shifts in _SHIFTS.items()
                ]
            ),
            "remainder": np.repeat(
                np.arange(3, dtype=np.uint8), [len(group) for group in distinct_starts]
            ),
        }

    def rank(self, records: NamedArrays) -> np.ndarray:
        """Compute dense ranks by merging remainder classes pairwise to count preceding suffixes."""
        indices = [
            np.flatnonzero(records["remainder"] == remainder) for remainder in range(3)
        ]
        columns = pad_keys(records["key"]), pad_keys(records["next_key"])
        keys = {
            (remainder, shift): column.take(indices[remainder])
            for remainder, shifts in _SHIFTS.items()
            for shift, column in zip(shifts, columns)
        }
        n_preceding = np.zeros(len(records["key"]), np.int32)
        for left, right, shift in ((1, 2, 0), (0, 1, 1), (2, 0, 2)):
            pair_keys = np.concatenate([keys[left, shift], keys[right, shift]])
            n_left = len(indices[left])
            order = argsort_keys(pair_keys, self.bits)
            is_left = order < n_left
            positions = np.arange(len(pair_keys), dtype=np.int32)
            preceding_in_pair = np.maximum.accumulate(
                positions * run_start_mask(pair_keys.take(order))
            )
            preceding_in_left = (np.cumsum(is_left, dtype=np.int32) - is_left).take(
                preceding_in_pair
            )
            positions[order] = np.where(is_left, preceding_in_pair, preceding_in_left)
            n_preceding[indices[left]] += positions[:n_left]
            n_preceding[indices[right]] += positions[n_left:]
        rank_present = np.zeros(len(n_preceding), bool)
        rank_present[n_preceding] = True
        return np.cumsum(rank_present, dtype=np.int32).take(n_preceding) - 1

    def _keys_of(self, block: Block) -> Callable[[np.ndarray, int], np.ndarray]:
        symbols = block[self.level["symbols"]]
        next_level = self.level.below
        sample_ranks = _scatter_by_mask(
            block[next_level["rank"]], block[next_level["wanted"]]
        )
        ranks = np.zeros(len(symbols), sample_ranks.dtype)
        ranks[1::3], ranks[2::3] = np.split(sample_ranks, [len(ranks[1::3])])

        def build_keys(starts: np.ndarray, shift: int) -> np.ndarray:
            offsets = [*range(shift), *range(shift + self.sample_depth, self.depth)]
            fields = [
                (symbols[offset:].take(starts), self.symbol_bits) for offset in offsets
            ]
            fields.insert(shift, (ranks[shift:].take(starts), self.rank_bits))
            return make_keys(fields)

        return build_keys


_SuffixOrder = _PrefixOrder | _MergeOrder


@dataclass(frozen=True)
class _ShardAssignment:
    """A subset of a block's suffixes grouped by key, with the target shard for each key."""

    members: np.ndarray
    groups: KeyGroups
    shards: np.ndarray

    @staticmethod
    def of(
        members: np.ndarray, keys: np.ndarray, bits: int, splitters: np.ndarray
    ) -> _ShardAssignment:
        groups = KeyGroups(keys, argsort_keys(keys, bits))
        sizes = np.diff(
            np.searchsorted(groups.keys, splitters), prepend=0, append=len(groups.keys)
        )
        return _ShardAssignment(
            members, groups, np.repeat(np.arange(len(sizes)), sizes)
        )


class _ShardedKeys:
    """The distinct keys for a subset of a block's suffixes, ordered by target shard.

    Keys are deduplicated before the shuffle, so even a string that makes up a third of the text
    does not create a hot shard.
    """

    def __init__(
        self,
        order: _SuffixOrder,
        block: Block,
        starts: np.ndarray,
        splitters: NamedArrays,
    ) -> None:
        self._order = order
        self._block = block
        self._starts = starts
        self._routes = order.route(block, starts, splitters)
        shards = np.concatenate([route.shards for route in self._routes])
        self._by_shard = np.argsort(shards, kind="stable")
        self.shards = shards.take(self._by_shard)

    def questions(self) -> NamedArrays:
        """Return the request columns that a shard uses to sort the keys."""
        columns = self._order.questions(self._block, self._starts, self._routes)
        return {name: values.take(self._by_shard) for name, values in columns.items()}

    def least(self, values: np.ndarray) -> np.ndarray:
        """Reduce per-suffix values to the minimum per key."""
        minima = [
            r.groups.reduce(np.minimum, values.take(r.members)) for r in self._routes
        ]
        return np.concatenate(minima).take(self._by_shard)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key values to one value per suffix."""
        by_route = np.empty_like(values)
        result = np.empty(len(self._starts), values.dtype)
        by_route[self._by_shard] = values
        for route in self._routes:
            route_values, by_route = np.split(by_route, [len(route.shards)])
            result[route.members] = route.groups.spread(route_values)
        return result


@dataclass(frozen=True)
class _SuffixSorter:
    scratch: ScratchSpace
    per_shard: int

    def rank_level(
        self, text: RankedBlocks, level: _RecursionLevel, depth: int
    ) -> RankedBlocks:
        """Add this level's `rank` array to blocks that hold its `symbols` and `wanted` arrays."""
        arrays_to_drop = [
            level["symbols"],
            *(level.below[name] for name in ("symbols", "wanted", "rank")),
        ]
        return self._sort(
            *self.sort_sample(text, level, depth),
            level.wanted,
            lambda block, ranks: block.updated(
                {level["rank"]: ranks}, without=arrays_to_drop
            ),
        )

    def sort_sample(
        self, text: RankedBlocks, level: _RecursionLevel, depth: int
    ) -> tuple[DataFrame, _SuffixOrder]:
        """Rank this level's sample suffixes; return the blocks and an ordering for all suffixes."""
        symbol_bits = _bit_width(text.ranks)
        next_level = level.below
        if depth <= _DIRECT_DEPTH:
            return text.blocks, _PrefixOrder(level, depth, symbol_bits)

        n_triples = (depth - 2) // 3

        def build_sample_mask(block: Block) -> np.ndarray:
            return _take_sample_positions(
                window_coverage_mask(block[level["wanted"]], 3)
            )

        def get_triple_starts(block: Block) -> np.ndarray:
            positions = _take_sample_positions(np.arange(len(block[level["wanted"]])))
            return positions[window_coverage_mask(build_sample_mask(block), n_triples)]

        def add_next_level(block: Block, triple_ranks: np.ndarray) -> pa.Table:
            sample_mask = build_sample_mask(block)
            symbols = _scatter_by_mask(
                triple_ranks, window_coverage_mask(sample_mask, n_triples)
            )
            return block.updated(
                {next_level["symbols"]: symbols, next_level["wanted"]: sample_mask}
            )

        order = _PrefixOrder(level, 3, symbol_bits)
        reduced_text = self._sort(text.blocks, order, get_triple_starts, add_next_level)
        sample = self.rank_level(reduced_text, next_level, n_triples)
        merge_order = _MergeOrder(
            level, depth, symbol_bits, 3 * n_triples, _bit_width(sample.ranks)
        )
        return sample.blocks, merge_order

    def dispatcher(
        self,
        blocks: DataFrame,
        order: _SuffixOrder,
        get_starts: Callable[[Block], np.ndarray],
    ) -> Callable[[Block], _ShardedKeys]:
        """Return a function that range-partitions a block's keys into roughly balanced shards."""
        splitters = blocks.sparkSession.sparkContext.broadcast(
            self._splitters(blocks, order, get_starts)
        )
        return lambda block: _ShardedKeys(
            order, block, get_starts(block), splitters.value
        )

    def _sort(
        self,
        blocks: DataFrame,
        order: _SuffixOrder,
        get_starts: Callable[[Block], np.ndarray],
        update_block: Callable[[Block, np.ndarray], pa.Table],
    ) -> RankedBlocks:
        """Sample-sort suffixes across all blocks and pass each block's ranks to `update_block`."""
        partitioner = self.dispatcher(blocks, order, get_starts)
        request_layout = MessageLayout(order.columns)
        response_layout = MessageLayout({"rank": np.uint32})

        def build_requests(block: Block) -> pa.Table:
            sharded = partitioner(block)
            return request_layout.send(
                block.number, sharded.shards, sharded.questions()
            )

        def rank_shard(messages):
            ranks = order.rank(request_layout.open(messages))
            n_ranks = pa.array(np.full(len(messages), ranks.max() + 1, np.int64))
            return response_layout.send_back(messages, {"rank": ranks}).append_column(
                "ranks", n_ranks
            )

        requests = map_blocks(blocks, build_requests, request_layout.schema).groupBy(
            "shard"
        )
        responses = requests.applyInArrow(
            rank_shard, f"{response_layout.schema}, ranks long"
        )
        responses = self.scratch.store(responses, "suffix-ranks")
        rank_offsets = blocks.sparkSession.sparkContext.broadcast(
            _shard_rank_offsets(responses)
        )

        def apply_responses(block: Block, messages: pa.Table) -> pa.Table:
            sharded = partitioner(block)
            offsets = rank_offsets.value
            ranks = (
                offsets.take(sharded.shards) + response_layout.open(messages)["rank"]
            )
            return update_block(
                block, sharded.spread(ranks.astype(np.min_scalar_type(offsets[-1])))
            )

        ranked = self.scratch.store(
            join_messages_to_blocks(blocks, responses, apply_responses, BLOCK_SCHEMA),
            "suffix-blocks",
        )
        self.scratch.release(blocks, responses)
        return RankedBlocks(ranked, int(rank_offsets.value[-1]))

    def _splitters(
        self,
        blocks: DataFrame,
        order: _SuffixOrder,
        get_starts: Callable[[Block], np.ndarray],
    ) -> NamedArrays:
        """Select evenly spaced keys from a sorted random sample. They only affect shard balance."""
        key_cols = [name for name in order.columns if name.endswith("key")]
        fraction = min(1, _SAMPLES_PER_SHARD / self.per_shard)
        key_dtype = key_type(order.bits)

        def sample_keys(block: Block) -> pa.Table:
            starts = get_starts(block)
            rng = np.random.default_rng(block.number)
            sampled_starts = rng.choice(starts, rng.binomial(len(starts), fraction))
            keys = {
                k: v.astype(key_dtype)
                for k, v in order.splitters(block, sampled_starts).items()
            }
            return pa.table(
                {k: pack_binaries(v, np.ones(len(v), int)) for k, v in keys.items()}
            )

        sample = map_blocks(
            blocks, sample_keys, ", ".join(f"{name} binary" for name in key_cols)
        )
        sample = self.scratch.store(sample, "suffix-sample")
        stride = max(_SAMPLES_PER_SHARD, sample.count() // MAX_SHARDS + 1)
        row_index = F.monotonically_increasing_id().bitwiseAND(2**32 - 1)
        splitters = (
            sample.orderBy("key")
            .filter(row_index % stride == 0)
            .toArrow()
            .sort_by("key")
        )
        return {
            name: pad_keys(unpack_binaries(splitters[name], key_dtype)[0])
            for name in key_cols
        }


def _shard_rank_offsets(responses: DataFrame) -> np.ndarray:
    """Return each shard's global rank offset, followed by the total number of ranks."""
    counts = responses.select("shard", "ranks").distinct().toArrow()
    sizes = np.bincount(counts["shard"].to_numpy(), counts["ranks"].to_numpy())
    return sizes_to_offsets(sizes.astype(np.int64))


def _bit_width(n_values: int) -> int:
    return max(1, (n_values - 1).bit_length())
