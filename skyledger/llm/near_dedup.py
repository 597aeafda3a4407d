"""Near-duplicate clustering with b-bit MinHash, without materialising all pairs in a cluster.

Documents with the same shingle set form one *node*. Nodes that share an LSH band share a *bucket*,
and are compared in two passes:

1. Compare each node with the first node of each of its buckets. This connects a cluster of near
   duplicates in time linear in its size.
2. In buckets that still span several components, compare each node outside the largest component
   with all others. No candidate pair is skipped, regardless of bucket size.

Comparisons run in tiles of bounded size. Signatures filter out most pairs, the rest are verified on
their full shingle sets, and a tile emits only edges that connect different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    sizes_to_offsets,
    release_memory,
    segment_sums,
    unpack_binaries,
)
from skyledger.llm.minhash import SKETCH_SCHEMA, MinHash
from skyledger.llm.scratch import ScratchSpace, materialize
from skyledger.llm.texts import sanitize_text, with_text_columns
from skyledger.operators.components import label_components
from skyledger.operators.joins import salted_join, with_group_totals

TILE_NODES = 512
# A node with more shingles than this counts as multiple nodes towards the tile size.
_SHINGLES_PER_MEMBER = 1024
_MEMBER_SCHEMA = "probe boolean, node long, component long, signature binary"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: MinHash = MinHash(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `doc_id` and `text`.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in the connected component, and that document is `kept`.

    A null text, or one without words, matches nothing and is kept. Texts are never truncated.
    Each input row gives one output row, so rows that duplicate a kept id are all kept.
    A row with a null id matches nothing, has a null component, and is kept. Other columns
    are ignored, and empty input gives an empty result.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn(
        "source", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()

    with ScratchSpace(docs.sparkSession) as scratch:
        sketches_df = with_text_columns(texts_df, minhash.sketch, SKETCH_SCHEMA).drop(
            "text"
        )
        sketches_df = sketches_df.withColumn(
            "set_digest", F.when(is_matchable, F.col("set_digest"))
        )
        sketches_df = scratch.store(sketches_df, "sketches")
        nodes_df = scratch.store(_deduplicate_shingle_sets(sketches_df), "nodes")
        buckets_df = scratch.store(_find_shared_buckets(nodes_df), "buckets")
        candidates_df = nodes_df.join(
            buckets_df.select("node").distinct(), "node"
        ).drop("bands")
        candidates_df = candidates_df.join(
            texts_df.dropDuplicates(["source"]), "source"
        )
        candidates_df = scratch.store(candidates_df, "contested")

        matcher = _SimilarityMatcher(minhash, Fraction(str(threshold)), tile_nodes)
        edges_df = matcher.link(_first_pass_candidates(buckets_df), candidates_df)
        labels_df = label_components(candidates_df.select("node", "doc_id"), edges_df)
        labels_df = scratch.store(labels_df, "labels")
        edges_df = matcher.link(
            _second_pass_candidates(buckets_df, labels_df), candidates_df
        )
        components_df = scratch.store(
            _resolve_component_ids(nodes_df, labels_df, edges_df), "components"
        )

        joined_df = salted_join(
            sketches_df, components_df, ["set_digest"], ["doc_id"], "left"
        )
        component_id = F.coalesce("component_id", "doc_id")
        is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
        result_df = joined_df.select(
            "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
        )
        return materialize(result_df, "near-duplicates")


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with a unique id, its sketch and first document."""
    sketch_cols = (
        F.any_value(name).alias(name) for name in ("n_shingles", "signature", "bands")
    )
    by_digest = sketches_df.filter("set_digest IS NOT NULL").groupBy("set_digest")
    nodes_df = by_digest.agg(F.min("source").alias("source"), *sketch_cols)
    return nodes_df.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return one row per `node` in each multi-node `bucket`, with the bucket's `first` node."""
    members_df = nodes_df.select("node", F.explode("bands").alias("bucket"))
    return with_group_totals(
        members_df,
        ["bucket"],
        ["node"],
        F.col("size") > 1,
        size=F.count("*"),
        first=F.min("node"),
    )


def _first_pass_candidates(buckets_df: DataFrame) -> DataFrame:
    """Build one candidate group per first node, which probes the other nodes in its buckets."""
    pairs_df = buckets_df.select(F.col("first").alias("group"), "node").distinct()
    return pairs_df.withColumns(
        {"probe": F.col("node") == F.col("group"), "component": F.col("node")}
    )


def _second_pass_candidates(buckets_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Build one candidate group per bucket that has unresolved pairs after the first pass."""
    members_df = buckets_df.filter("node != first").join(labels_df, "node")
    members_df = members_df.select(F.col("bucket").alias("group"), "node", "component")
    component_sizes = members_df.groupBy("group", "component").count().groupBy("group")
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    unresolved_df = component_sizes.agg(
        largest, F.count("*").alias("components")
    ).filter("components > 1")
    probe_flags = F.when(F.col("component") == F.col("largest"), F.lit([False]))
    is_probe = F.explode(probe_flags.otherwise(F.lit([False, True]))).alias("probe")
    return salted_join(members_df, unresolved_df, ["group"], ["node"]).select(
        *members_df.columns, is_probe
    )


def _resolve_component_ids(
    nodes_df: DataFrame, labels_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Merge the labelled components along `edges_df` and map each `set_digest` to a `component_id`."""
    components_df = labels_df.groupBy(F.col("component").alias("node")).agg(
        F.min("doc_id").alias("doc_id")
    )
    merged_df = with_group_totals(
        label_components(components_df, edges_df),
        ["component"],
        ["node"],
        component_id=F.min("doc_id"),
    )
    mapping_df = merged_df.select(F.col("node").alias("component"), "component_id")
    resolved_df = salted_join(labels_df, mapping_df, ["component"], ["node"])
    component_id = F.coalesce("component_id", "source.doc_id").alias("component_id")
    return nodes_df.join(resolved_df, "node", "left").select("set_digest", component_id)


@dataclass(frozen=True)
class _SimilarityMatcher:
    minhash: MinHash
    threshold: Fraction
    tile_nodes: int

    def link(self, members_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
        """Match each `group`'s probes to its other members and return component edges (`a`, `b`)."""
        members_df = members_df.join(
            nodes_df.select("node", "n_shingles", "signature"), "node"
        )
        candidates_df = (
            self._tiles(members_df)
            .mapInArrow(self._screen, f"tile binary, {_MEMBER_SCHEMA}")
            .distinct()
        )
        with_texts_df = candidates_df.join(nodes_df.select("node", "text"), "node")
        tiles_df = (
            with_texts_df.groupBy("tile").agg(_collect_members("text")).select("seats")
        )
        return tiles_df.mapInArrow(self._confirm, "a long, b long")

    def _tiles(self, members_df: DataFrame) -> DataFrame:
        """Split both sides of each group into bounded chunks and build one tile per chunk pair."""
        tile_fraction = (
            F.greatest(F.col("n_shingles") / _SHINGLES_PER_MEMBER, F.lit(1))
            / self.tile_nodes
        )
        is_probe = F.col("probe")
        sized_df = with_group_totals(
            members_df,
            ["group"],
            ["node"],
            probe_chunks=F.ceil(F.sum(F.when(is_probe, tile_fraction))),
            other_chunks=F.ceil(F.sum(F.when(~is_probe, tile_fraction))),
        )
        num_chunks, num_opposite = _swap_unless(
            is_probe, F.col("probe_chunks"), F.col("other_chunks")
        )
        chunk_id = F.pmod(F.xxhash64("node"), num_chunks).alias("chunk")
        chunks_df = sized_df.groupBy(
            "group", "probe", chunk_id, num_opposite.alias("others")
        ).agg(_collect_members())
        replicated_df = chunks_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("others") - 1))
        )
        tile_key = _swap_unless(is_probe, F.col("chunk"), F.col("partner"))
        tile_members = F.flatten(F.collect_list("seats")).alias("seats")
        return (
            replicated_df.groupBy("group", *tile_key).agg(tile_members).select("seats")
        )

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep members with a likely signature match. Tiles left with the same members share an id."""
        for batch in batches:
            kept_indices, tile_ids = [], []
            for tile in self._read_tiles(batch):
                sides = tile.probes[tile.likely.any(1)], tile.others[tile.likely.any(0)]
                tile_id = xxhash.xxh3_128_digest(
                    repr([sorted(tile.nodes[s].tolist()) for s in sides])
                )
                kept_indices += [*sides[0].tolist(), *sides[1].tolist()]
                tile_ids += [tile_id] * (len(kept_indices) - len(tile_ids))
            members = batch["seats"].flatten().take(pa.array(kept_indices, pa.int64()))
            member_batch = pa.RecordBatch.from_struct_array(members)
            yield member_batch.add_column(0, "tile", pa.array(tile_ids, pa.binary()))

    def _confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["seats"].flatten().field("text")
            edges = [
                edge
                for tile in self._read_tiles(batch)
                for edge in self._links(tile, texts)
            ]
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})
        release_memory(idle=True)

    def _links(self, tile: _Tile, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield edges verified by exact Jaccard similarity, skipping pairs connected in this tile."""
        sets = self.minhash.shingle_sets(
            texts.take(np.concatenate([tile.others, tile.probes]))
        )
        components = tile.components[np.concatenate([tile.others, tile.probes])]
        sizes = np.array([len(shingles) for shingles in sets])
        for probe, is_candidate in enumerate(tile.likely, len(tile.others)):
            candidates = np.flatnonzero(
                is_candidate & (components[: len(is_candidate)] != components[probe])
            )
            if len(candidates):
                candidate_shingles = np.concatenate([sets[i] for i in candidates])
                probe_set = sets[probe]
                is_shared = (
                    probe_set.take(
                        np.searchsorted(probe_set, candidate_shingles), mode="clip"
                    )
                    == candidate_shingles
                )
                intersection = segment_sums(is_shared, sizes[candidates])
                union = sizes[candidates] + len(probe_set) - intersection
                is_match = (
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                )
                for component in set(components[candidates[is_match]].tolist()):
                    yield components[probe], component
                    components[components == component] = components[probe]

    def _read_tiles(self, batch: pa.RecordBatch) -> Iterator[_Tile]:
        members = batch["seats"].flatten()
        is_probe, nodes, components = (np.asarray(members.field(i)) for i in range(3))
        signatures = unpack_binaries(members.field("signature"), np.uint64)[0].reshape(
            len(members), -1
        )
        min_estimate = self.minhash.least_estimate(float(self.threshold))
        offsets = sizes_to_offsets(batch["seats"].value_lengths().to_numpy())
        for start, end in zip(offsets, offsets[1:]):
            indices = np.arange(start, end)
            probes = indices[is_probe[start:end]]
            others = indices[~is_probe[start:end]]
            is_candidate = (
                self.minhash.estimate(signatures[probes], signatures[others])
                >= min_estimate
            )
            is_candidate &= components[probes, None] != components[others]
            yield _Tile(probes, others, is_candidate, nodes, components)


@dataclass(frozen=True)
class _Tile:
    """A tile's member indices within its batch, and a mask of the pairs that are likely matches."""

    probes: np.ndarray
    others: np.ndarray
    likely: np.ndarray
    nodes: np.ndarray
    components: np.ndarray


def _collect_members(*extra_cols: str) -> Column:
    member = F.struct("probe", "node", "component", "signature", *extra_cols)
    return F.collect_list(member).alias("seats")


def _swap_unless(
    condition: Column, first: Column, second: Column
) -> tuple[Column, Column]:
    """Return the two columns, swapped where `condition` is false."""
    return F.when(condition, first).otherwise(second), F.when(
        condition, second
    ).otherwise(first)
