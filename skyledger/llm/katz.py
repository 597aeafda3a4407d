"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(w | h) = c*(h w) / c(h)       if h w was seen,
               a(h) P(w | h')       otherwise; h' is h without its first word.

The backoff weight a(h) redistributes exactly the probability mass freed by discounting to words not
seen after h. An unseen h has weight 1, and backing off from unigrams assigns all mass to the
unknown-word class.

Text is tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end token.
Initial contexts are padded with start tokens. N-grams are never pruned. They are keyed and sharded
by 64-bit hashes, so frequent words or contexts do not skew shard sizes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    KeyGroups,
    sizes_to_offsets,
    distinct,
    argsort_hashes,
    pair_hashes,
    release_memory,
    hash_strings,
    segment_sums,
)
from skyledger.llm.blocks import (
    BLOCK_SCHEMA,
    NamedArrays,
    Block,
    MessageLayout,
    ShardedLookup,
    make_block_row,
    build_document_blocks,
    get_document_ids,
    map_blocks,
    assign_shards,
)
from skyledger.llm.scratch import ScratchSpace, materialize, write_table
from skyledger.llm.texts import (
    limit_arrow_batch_size,
    estimate_shard_count,
    encode_by_frequency,
    split_words,
    rebatch_by_bytes,
    sanitize_text,
)
from skyledger.operators.relational import union_all
from skyledger.sources.folders import Folder

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
_TEXT_BYTES_PER_SHARD = 8 * 2**20
_NO_CONTEXT, _END_MARK, _START_MARK = 0, 1, 2
_METADATA_FILE = "model.json"
_MASS_LAYOUT = MessageLayout(
    {"key": np.uint64, "count": np.int64, "freed": float, "lower": float}
)
_ENTRY_LAYOUT = MessageLayout({"count": np.int64, "weight": float})


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in `folder` as two sharded tables per n-gram order.

    `ngrams-n` holds the count of each n-gram, and `contexts-n` the total count and backoff weight
    of each context. `discounts[n - 1][c]` is the discount ratio for an n-gram with count c.
    """

    folder: str
    shards: int
    discounts: Sequence[Sequence[float]] = ()
    tokens: int = 0
    vocabulary: int = 0

    @staticmethod
    def load(spark: SparkSession, folder: str) -> KatzModel:
        """Load a model saved by `fit_katz_model`."""
        metadata = json.loads(Folder(spark, folder).read_text(_METADATA_FILE))
        return KatzModel(**metadata | {"folder": folder})

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts c* for n-grams of order `n`."""
        return counts * np.take(self.discounts[n - 1], counts, mode="clip")


def fit_katz_model(
    docs: DataFrame, folder: str, order: int = 2, shards: int = 0
) -> KatzModel:
    """Fit a model on the n-grams of `text` up to `order`, and save it to a new `folder`.

    `shards` defaults to one per 8 MB of text. A null text is treated as empty and contributes only
    an end token. Duplicate rows are each counted. If the input is empty, every token is unknown and
    has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    model = KatzModel(
        folder, shards or estimate_shard_count(docs, _TEXT_BYTES_PER_SHARD)
    )
    with ScratchSpace(spark) as scratch:
        counts_by_order = [
            scratch.store(_count_ngrams(docs, order, model.shards), "ngram-counts")
        ]
        for n in range(order - 1, 0, -1):
            suffix_counts = _count_suffixes(counts_by_order[0], n, model.shards)
            counts_by_order.insert(0, scratch.store(suffix_counts, "ngram-counts"))
        for n, counts in enumerate(counts_by_order, 1):
            frequencies, total = _count_of_counts(counts)
            model = replace(
                model, discounts=[*model.discounts, good_turing_discounts(frequencies)]
            )
            if n == 1:
                model = replace(model, tokens=total, vocabulary=sum(frequencies))
            write_table(
                _build_context_table(counts, n, model), f"{folder}/contexts-{n}"
            )
            write_table(_build_ngram_table(counts, n), f"{folder}/ngrams-{n}")
            scratch.release(counts)
    Folder(spark, folder).create_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def good_turing_discounts(frequencies: Sequence[int]) -> list[float]:
    """Compute Katz discount ratios from the count of counts, up to the first reliable count.

    Counts whose estimate falls outside (0, 1], as can happen in small corpora, are not discounted.
    """
    discounts = [1.0] * (MAX_DISCOUNTED_COUNT + 2)
    cutoff = MAX_DISCOUNTED_COUNT + 1
    if frequencies[1] > cutoff * frequencies[cutoff]:
        correction = cutoff * frequencies[cutoff] / frequencies[1]
        for count in (count for count in range(1, cutoff) if frequencies[count]):
            turing_ratio = (
                (count + 1) * frequencies[count + 1] / (count * frequencies[count])
            )
            if correction < turing_ratio <= 1:
                discounts[count] = (turing_ratio - correction) / (1 - correction)
    return discounts


def score_documents(docs: DataFrame, model: KatzModel, passes: int = 2) -> DataFrame:
    """Score each row of `doc_id` and `text`.

    Returns `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` (log10 probability
    under add-one smoothed unigrams) and `score` (log10 probability under the model). Splitting the
    documents across several `passes` reduces peak shuffle storage.

    A null text is treated as empty and contributes only an end token. Long texts are not truncated.
    Each input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces an empty result.
    """
    orders = range(1, len(model.discounts) + 1)

    def get_lookup_keys(block: Block) -> Iterator[np.ndarray]:
        words = _ngrams_ending_each_token(block, len(orders))
        for n in orders:
            yield from _keys(words[-n:])

    def score_block(block: Block, entries: Iterator[NamedArrays]) -> pa.Table:
        token_counts = block["n_words"] + 1
        columns = {"doc_id": get_document_ids(block), "n_tokens": token_counts}
        probability = np.ones(token_counts.sum())
        for n in orders:
            counts = next(entries)["count"]
            context = next(entries)
            np.multiply(
                probability, context["weight"], probability, where=context["count"] > 0
            )
            discounted_counts = model.discounted(n, counts)
            np.divide(
                discounted_counts, context["count"], probability, where=counts > 0
            )
            if n == 1:
                add_one_prob = (counts + 1) / (model.tokens + model.vocabulary + 1)
                columns["n_known"] = segment_sums(counts > 0, token_counts)
                columns["base_score"] = segment_sums(
                    np.log10(add_one_prob), token_counts
                )
        return pa.table(
            columns | {"score": segment_sums(np.log10(probability), token_counts)}
        )

    def score_pass(pass_docs: DataFrame) -> DataFrame:
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        blocks = build_document_blocks(pass_docs, _tokenize, _TEXT_BYTES_PER_SHARD)
        return materialize(
            _join_model_tables(
                blocks, model, orders, get_lookup_keys, score_block, schema
            ),
            "scores",
        )

    pass_id = F.pmod(F.hash("doc_id"), F.lit(passes))
    return union_all(score_pass(docs.filter(pass_id == i)) for i in range(passes))


def _tokenize(texts: pa.Array) -> NamedArrays:
    words, counts = split_words(pc.ascii_lower(texts))
    vocabulary, word_ids = encode_by_frequency(words)
    release_memory()
    return {"word": hash_strings(vocabulary), "slot": word_ids, "n_words": counts}


def _ngrams_ending_each_token(tokens: Block | NamedArrays, n: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array of word hashes per n-gram position."""
    sizes = tokens["n_words"]
    words = [
        np.insert(tokens["word"].take(tokens["slot"]), np.cumsum(sizes), _END_MARK)
    ]
    while len(words) < n:
        words.insert(0, np.roll(words[0], 1))
        words[0][sizes_to_offsets(sizes + 1)[:-1]] = _START_MARK
    return words


def _keys(words: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the n-grams and of their contexts."""
    context = reduce(pair_hashes, words[:-1], np.full_like(words[-1], _NO_CONTEXT))
    return pair_hashes(context, words[-1]), context


def _get_word_columns(counts: Block | NamedArrays, n: int) -> list[np.ndarray]:
    return [counts[f"word{i}"] for i in range(n)]


def _count_message_layout(n: int) -> MessageLayout:
    return MessageLayout(
        {f"word{i}": np.uint64 for i in range(n)} | {"count": np.int64}
    )


def _sum_ngram_counts(
    words: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, NamedArrays]:
    """Sum counts by n-gram. Return the sorted distinct keys with their word and count columns."""
    groups = KeyGroups(_keys(words)[0])
    columns = {f"word{i}": hashes.take(groups.firsts) for i, hashes in enumerate(words)}
    return groups.keys, columns | {"count": groups.reduce(np.add, counts)}


def _send_counts(
    words: Sequence[np.ndarray], counts: np.ndarray, shards: int
) -> pa.Table:
    keys, columns = _sum_ngram_counts(words, counts)
    return _count_message_layout(len(words)).send(
        0, assign_shards(keys, shards), columns
    )


def _merge_counts(messages: DataFrame, n: int) -> DataFrame:
    """Merge partial counts into one block per shard, with each distinct n-gram's words and count."""

    def merge_shard(group):
        partials = _count_message_layout(n).open(group)
        _, columns = _sum_ngram_counts(
            _get_word_columns(partials, n), partials["count"]
        )
        # Sort by the first word so that its column compresses to almost nothing.
        indices = argsort_hashes(columns["word0"])
        return make_block_row(
            group["shard"][0].as_py(), {k: v[indices] for k, v in columns.items()}
        )

    return messages.groupBy("shard").applyInArrow(merge_shard, BLOCK_SCHEMA)


def _count_ngrams(docs: DataFrame, n: int, shards: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_SHARD):
            words = _ngrams_ending_each_token(_tokenize(batch["text"]), n)
            yield from _send_counts(
                words, np.ones(len(words[0]), np.int8), shards
            ).to_batches()

    texts = limit_arrow_batch_size(docs).select(sanitize_text().alias("text"))
    return _merge_counts(
        texts.mapInArrow(count_partition, _count_message_layout(n).schema), n
    )


def _count_suffixes(higher_order_counts: DataFrame, n: int, shards: int) -> DataFrame:
    """Derive n-gram counts from (n + 1)-grams. Start padding makes each n-gram a suffix of one."""

    def drop_first_word(block: Block) -> pa.Table:
        return _send_counts(_get_word_columns(block, n + 1)[1:], block["count"], shards)

    messages = map_blocks(
        higher_order_counts, drop_first_word, _count_message_layout(n).schema
    )
    return _merge_counts(messages, n)


def _count_of_counts(counts: DataFrame) -> tuple[list[int], int]:
    """Return a histogram of n-gram counts, with large counts in the last bin, and their total."""
    max_bin = MAX_DISCOUNTED_COUNT + 2

    def build_histogram(block: Block) -> pa.Table:
        bins = block["count"].clip(max=max_bin)
        ngrams = np.bincount(bins)
        total = np.bincount(bins, block["count"]).astype(np.int64)
        return pa.table(
            {"count": np.arange(len(ngrams)), "ngrams": ngrams, "total": total}
        )

    histograms = map_blocks(
        counts, build_histogram, "count long, ngrams long, total long"
    )
    rows = histograms.groupBy("count").sum("ngrams", "total").collect()
    frequencies = {count: ngrams for count, ngrams, _ in rows}
    return [frequencies.get(count, 0) for count in range(max_bin + 1)], sum(
        row[2] for row in rows
    )


def _build_ngram_table(counts: DataFrame, n: int) -> DataFrame:
    """Build the n-gram count table, with each shard sorted by key."""

    def index_block(block: Block) -> pa.Table:
        keys, _ = _keys(_get_word_columns(block, n))
        indices = argsort_hashes(keys)
        return make_block_row(
            block.number, {"key": keys[indices], "count": block["count"][indices]}
        )

    return map_blocks(counts, index_block, BLOCK_SCHEMA)


def _build_context_table(counts: DataFrame, n: int, model: KatzModel) -> DataFrame:
    """Build the context table. Each backoff weight is freed mass / unused lower-order mass."""

    def sum_masses(block: Block, lower_prob: np.ndarray) -> pa.Table:
        count = block["count"]
        groups = KeyGroups(_keys(_get_word_columns(block, n))[1])
        terms = {
            "count": count,
            "freed": count - model.discounted(n, count),
            "lower": lower_prob,
        }
        sums = {name: groups.reduce(np.add, values) for name, values in terms.items()}
        shards = assign_shards(groups.keys, model.shards)
        return _MASS_LAYOUT.send(block.number, shards, sums | {"key": groups.keys})

    def sum_masses_with_lower_order(
        block: Block, entries: Iterator[NamedArrays]
    ) -> pa.Table:
        suffix, suffix_context = entries
        return sum_masses(
            block, model.discounted(n - 1, suffix["count"]) / suffix_context["count"]
        )

    def compute_backoff_weights(group):
        sums = _MASS_LAYOUT.open(group)
        groups = KeyGroups(sums["key"])
        count, freed, lower = (
            groups.reduce(np.add, sums[k]) for k in ("count", "freed", "lower")
        )
        # If nothing was discounted, add a pseudocount of 1 to reserve mass for unseen words.
        count = count + (freed == 0)
        freed = freed + (freed == 0)
        columns = {
            "key": groups.keys,
            "count": count,
            "weight": freed / count / (1 - lower),
        }
        return make_block_row(group["shard"][0].as_py(), columns)

    if n == 1:
        messages = map_blocks(
            counts, lambda b: sum_masses(b, 0.0 * b["count"]), _MASS_LAYOUT.schema
        )
    else:
        messages = _join_model_tables(
            counts,
            model,
            [n - 1],
            lambda block: _keys(_get_word_columns(block, n)[1:]),
            sum_masses_with_lower_order,
            _MASS_LAYOUT.schema,
        )
    return messages.groupBy("shard").applyInArrow(compute_backoff_weights, BLOCK_SCHEMA)


def _join_model_tables(
    blocks: DataFrame,
    model: KatzModel,
    orders: Sequence[int],
    get_lookup_keys: Callable[[Block], Iterator[np.ndarray]],
    finalize: Callable[[Block, Iterator[NamedArrays]], pa.Table],
    schema: str,
) -> DataFrame:
    """Join blocks to the n-gram table and then the context table for each of the `orders`.

    `get_lookup_keys` yields one array of keys per table. For each table, `finalize` receives the
    `count` and `weight` of those keys, with 0 for missing values.
    """
    table_names = [f"{kind}-{n}" for n in orders for kind in ("ngrams", "contexts")]
    tables = union_all(
        blocks.sparkSession.read.schema(BLOCK_SCHEMA)
        .parquet(f"{model.folder}/{name}")
        .withColumn("block", F.col("block") + i * model.shards)
        for i, name in enumerate(table_names)
    )

    def build_requests(block: Block) -> tuple[np.ndarray, dict]:
        keys = [distinct(k) for k in get_lookup_keys(block)]
        shards = [
            assign_shards(k, model.shards) + i * model.shards
            for i, k in enumerate(keys)
        ]
        return np.concatenate(shards), {"key": np.concatenate(keys)}

    def iter_entries(block: Block, responses: NamedArrays) -> Iterator[NamedArrays]:
        start = 0
        for keys in get_lookup_keys(block):
            groups = KeyGroups(keys)
            table_slice, start = slice(start, start + len(groups.keys)), start + len(
                groups.keys
            )
            yield {
                name: groups.spread(values[table_slice])
                for name, values in responses.items()
            }

    lookup = ShardedLookup(
        MessageLayout({"key": np.uint64}),
        _ENTRY_LAYOUT,
        build_requests,
        _lookup_in_shard,
    )
    return lookup.join(
        blocks, lambda b, resp: finalize(b, iter_entries(b, resp)), schema, tables
    )


def _lookup_in_shard(asked: NamedArrays, shard: Block | None) -> NamedArrays:
    keys = asked["key"]
    entries = {
        name: np.zeros(len(keys), dtype)
        for name, dtype in _ENTRY_LAYOUT.columns.items()
    }
    if shard is not None:
        positions = np.searchsorted(shard["key"], keys).clip(max=len(shard["key"]) - 1)
        is_match = shard["key"][positions] == keys
        for name in (name for name in entries if name in shard):
            entries[name][is_match] = shard[name][positions[is_match]]
    return entries
