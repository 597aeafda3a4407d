"""Shuffles and joins for workloads with one record per token, or even per byte, of the corpus.

A Spark row per token would make every shuffle many times the size of the text, so records are
shuffled as packed columns in two row types:

- A **block** holds the compressed arrays of a size-limited batch of documents.
- A **message** holds the records exchanged between one block and one **shard** of the key space.

A block sends each distinct key once to limit skew: a word that makes up a third of the corpus puts
no more load on its shard than one that occurs once per block. The shard count scales with the
corpus size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    pack_binaries,
    release_memory,
    find_runs,
    segment_sums,
    unpack_binaries,
)
from skyledger.llm.texts import limit_arrow_batch_size, rebatch_by_bytes, sanitize_text

NamedArrays = dict[str, np.ndarray]
_CompressedArray = tuple[str, bool, bytes]

BLOCK_SCHEMA = "block long, payload binary"
BLOCK_BYTES = 16 * 2**20


class Block:
    """A serialized block whose arrays are decompressed lazily on first access."""

    def __init__(self, number: int, payload: bytes) -> None:
        self.number = number
        self._packed: dict[str, _CompressedArray] = {}
        self._arrays: NamedArrays = {}
        offset = payload.index(b"\n") + 1
        for name, dtype, delta_encoded, size in json.loads(payload[:offset]):
            self._packed[name] = (
                dtype,
                delta_encoded,
                memoryview(payload)[offset : offset + size],
            )
            offset += size

    def __contains__(self, name: str) -> bool:
        return name in self._packed

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._arrays:
            self._arrays[name] = _decompress_array(*self._packed[name])
        return self._arrays[name]

    def updated(self, arrays: NamedArrays, without: Collection[str] = ()) -> pa.Table:
        """Return this block as a row, dropping those named in `without` and upserting `arrays`."""
        retained = {
            name: compressed
            for name, compressed in self._packed.items()
            if name not in without
        }
        return _serialize_block(
            self.number,
            retained
            | {name: _compress_array(values) for name, values in arrays.items()},
        )


def make_block_row(number: int, arrays: NamedArrays) -> pa.Table:
    """Compress and serialize `arrays` into a new block row."""
    return _serialize_block(
        number, {name: _compress_array(values) for name, values in arrays.items()}
    )


def read_blocks(rows: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    """Yield a `Block` for each row."""
    for number, payload in zip(rows["block"].to_pylist(), rows["payload"]):
        release_memory()
        yield Block(number, payload.as_py())


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[Block], pa.Table], schema: str
) -> DataFrame:
    """Apply `map_fn` to each block, and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in read_blocks(batch):
                yield from map_fn(block).to_batches()

    return blocks.mapInArrow(map_partition, schema)


def assign_block_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each batch with a block id that is unique across partitions."""
    return enumerate(batches, TaskContext.get().partitionId() << 32)


def build_document_blocks(
    docs: DataFrame,
    extract_arrays: Callable[[pa.Array], NamedArrays],
    max_text_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Batch documents into blocks that hold their ids and the arrays extracted from their text.

    Each partition is sorted first, so a retried task produces the same blocks.
    """

    def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in assign_block_ids(
            rebatch_by_bytes(batches, "text", max_text_bytes)
        ):
            ids = {
                "doc_id": batch["doc_id"].fill_null(0).to_numpy(),
                "no_id": batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
            }
            yield from make_block_row(
                number, extract_arrays(batch["text"]) | ids
            ).to_batches()

    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        make_blocks, BLOCK_SCHEMA
    )


def get_document_ids(block: Block) -> pa.Array:
    """Return the `doc_id` column of a block created by `build_document_blocks`."""
    return pa.array(block["doc_id"], mask=block["no_id"])


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes, so that sorted hashes give sorted shard ids."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_shards) >> shift).astype(np.int64)


@dataclass(frozen=True)
class MessageLayout:
    """The layout of a message type: a NumPy dtype per column, or `bytes` for Arrow binaries."""

    columns: Mapping[str, DTypeLike]

    @property
    def schema(self) -> str:
        """The Spark schema of the messages."""
        names = [*self.columns, *(f"{name}_sizes" for name in self._ragged)]
        return ", ".join(
            ["shard long, block long, records long", *(f"{n} binary" for n in names)]
        )

    @property
    def _ragged(self) -> list[str]:
        return [name for name, dtype in self.columns.items() if dtype is bytes]

    def send(self, block_id: int, shard_ids: np.ndarray, columns: Mapping) -> pa.Table:
        """Pack records into one message per shard. The records must be sorted by shard id."""
        starts, counts = find_runs(shard_ids)
        return self._wrap(
            shard_ids[starts], np.full(len(starts), block_id), counts, columns
        )

    def send_back(self, requests: pa.Table, columns: Mapping) -> pa.Table:
        """Pack one response per request, with the same shard, block and record count."""
        header = (requests[name].to_numpy() for name in ("shard", "block", "records"))
        return self._wrap(*header, columns)

    def _wrap(
        self,
        shard_ids: np.ndarray,
        block_ids: np.ndarray,
        counts: np.ndarray,
        columns: Mapping,
    ) -> pa.Table:
        packed, sizes = {}, {}
        for name, dtype in self.columns.items():
            if dtype is bytes:
                values, lengths = unpack_binaries(columns[name])
                packed[name] = pack_binaries(values, segment_sums(lengths, counts))
                sizes[f"{name}_sizes"] = pack_binaries(lengths, counts)
            else:
                packed[name] = pack_binaries(
                    columns[name].astype(dtype, copy=False), counts
                )
        header = {"shard": shard_ids, "block": block_ids, "records": counts}
        return pa.table(
            {k: pa.array(v, pa.int64()) for k, v in header.items()} | packed | sizes
        )

    def open(self, messages: pa.Table) -> dict:
        """Unpack the records of all messages into one array per column."""
        columns = {}
        for name, dtype in self.columns.items():
            if dtype is bytes:
                lengths, _ = unpack_binaries(messages[f"{name}_sizes"], np.int32)
                columns[name] = pack_binaries(
                    unpack_binaries(messages[name])[0], lengths
                )
            else:
                columns[name], _ = unpack_binaries(messages[name], dtype)
        return columns


def join_messages_to_blocks(
    blocks: DataFrame,
    messages: DataFrame,
    merge_fn: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its messages, sorted by shard, and apply `merge_fn`."""

    def merge_group(block_rows, block_messages):
        (block,) = read_blocks(block_rows)
        return merge_fn(block, block_messages.sort_by("shard"))

    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(merge_group, schema)
    )


@dataclass(frozen=True)
class ShardedLookup:
    """A request/response join of blocks against corpus-wide results or a large table.

    `questions` and `replies` are the request and response layouts. `ask` takes a block and returns
    ascending shard ids with the request columns. `answer` takes all requests for one shard and
    returns the response columns in the same order.
    """

    questions: MessageLayout
    replies: MessageLayout
    ask: Callable[[Block], tuple[np.ndarray, Mapping]]
    answer: Callable[..., Mapping]

    def join(
        self,
        blocks: DataFrame,
        merge_fn: Callable[[Block, dict], pa.Table],
        schema: str,
        lookup_table: DataFrame | None = None,
    ) -> DataFrame:
        """Run the lookup and apply `merge_fn` to each block and its responses, in request order.

        `lookup_table` holds blocks keyed by shard id. If it is given, `answer` also receives its
        shard's block, or None if there is none.
        """

        def build_requests(block: Block) -> pa.Table:
            return self.questions.send(block.number, *self.ask(block))

        def build_responses(
            requests: pa.Table, *lookup_blocks: Block | None
        ) -> pa.Table:
            response_columns = self.answer(
                self.questions.open(requests), *lookup_blocks
            )
            return self.replies.send_back(requests, response_columns)

        # Both consumers of the blocks reuse this shuffle, so they are computed and written once.
        blocks = blocks.repartition("block")
        requests_by_shard = map_blocks(
            blocks, build_requests, self.questions.schema
        ).groupBy("shard")
        if lookup_table is None:
            responses = requests_by_shard.applyInArrow(
                lambda requests: build_responses(requests), self.replies.schema
            )
        else:
            responses = requests_by_shard.cogroup(
                lookup_table.groupBy("block")
            ).applyInArrow(
                lambda requests, lookup_rows: build_responses(
                    requests, next(read_blocks(lookup_rows), None)
                ),
                self.replies.schema,
            )
        return join_messages_to_blocks(
            blocks,
            responses,
            lambda block, messages: merge_fn(block, self.replies.open(messages)),
            schema,
        )


def _compress_array(values: np.ndarray) -> _CompressedArray:
    """Byte-shuffle and compress an array, delta-encoding it first if it holds ascending integers.

    This stores small numbers in about as many bits as they need, regardless of dtype.
    """
    delta_encoded = values.dtype.kind in "iu" and bool(
        np.all(values[1:] >= values[:-1])
    )
    if delta_encoded:
        values = np.diff(values, prepend=values.dtype.type(0))
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.dtype.str, delta_encoded, zstandard.compress(byte_planes.ravel(), 1)


def _decompress_array(dtype: str, delta_encoded: bool, data: bytes) -> np.ndarray:
    byte_planes = np.split(
        np.frombuffer(zstandard.decompress(data), np.uint8), np.dtype(dtype).itemsize
    )
    values = np.stack(byte_planes, 1).ravel().view(dtype)
    return np.cumsum(values, dtype=dtype) if delta_encoded else values


def _serialize_block(
    number: int, compressed: Mapping[str, _CompressedArray]
) -> pa.Table:
    header = [
        (name, dtype, delta_encoded, len(data))
        for name, (dtype, delta_encoded, data) in compressed.items()
    ]
    payload = b"".join(
        [
            json.dumps(header).encode(),
            b"\n",
            *(entry[-1] for entry in compressed.values()),
        ]
    )
    return pa.table({"block": pa.array([number], pa.int64()), "payload": [payload]})
