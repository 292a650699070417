"""Shuffle word-level records as packed arrays instead of one row per record.

Spark's per-row overhead is larger than a word, so jobs that need a corpus-wide statistic for every
word or window operate on *blocks* of documents. Each block pre-aggregates its keys and sends one
message to each *shard* of the key space. The shard merges its messages and responds in request
order, so responses can omit the keys. A shard sees each key at most once per block, however
frequent it is. Blocks and shards have a fixed size, and their number scales with the corpus.
"""

import math
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import sizes_to_offsets, concat_ranges, is_run_start
from peerlake.llm.shipping import ship_package
from peerlake.operators.frames import union_by_name

BLOCK_BYTES = 6 << 20

_PAYLOAD_COLUMNS = ("first", "second", "third", "fourth")
MESSAGE_SCHEMA = "kind string, to long, sender long, size long, " + ", ".join(
    f"{column} binary" for column in _PAYLOAD_COLUMNS
)


class FixedWidthCodec:
    """Encode values as raw bytes. Intended for hashes, which do not compress."""

    def __init__(self, dtype: type):
        self.dtype = np.dtype(dtype)

    def encode(
        self, values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data = np.ascontiguousarray(values, self.dtype).view(np.uint8)
        return data, sizes_to_offsets(sizes) * self.dtype.itemsize

    def decode(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return data.view(self.dtype)


class BitPackedCodec:
    """Bit-pack booleans, eight per byte."""

    def encode(
        self, values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = sizes_to_offsets((sizes + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], sizes)] = values
        return np.packbits(bits), offsets

    def decode(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.unpackbits(data).view(bool)[
            concat_ranges(8 * sizes_to_offsets((sizes + 7) // 8)[:-1], sizes)
        ]


class VarintCodec:
    """Encode non-negative integers as base-128 varints, `width` per record if given."""

    def __init__(self, width: int | None = None):
        self.width = width

    def encode(
        self, values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        values = values.ravel()
        lengths = np.ones(len(values), np.uint8)
        for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
            lengths += values >= 1 << bits
        offsets = sizes_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        positions = offsets[:-1]
        while len(values):
            data[positions] = values.astype(np.uint8) | 0x80
            continued = np.flatnonzero(values > 0x7F)
            values = values[continued] >> 7
            positions = positions[continued] + 1
        data[offsets[1:] - 1] &= 0x7F
        return data, offsets[sizes_to_offsets(sizes) * (self.width or 1)]

    def decode(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(data < 0x80)
        values = data[positions].astype(np.int64)
        pending = np.arange(len(positions))
        while len(pending):
            continued = np.flatnonzero(data[positions - 1] >= 0x80)
            pending = pending[continued]
            positions = positions[continued] - 1
            values[pending] = values[pending] << 7 | data[positions] & 0x7F
        return values.reshape(-1, self.width) if self.width else values


class DeltaCodec(VarintCodec):
    """Delta-encode integers that are in ascending order within each message."""

    def encode(
        self, values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        deltas = np.diff(values, prepend=0)
        starts = sizes_to_offsets(sizes)[:-1]
        deltas[starts] = values[starts]
        return super().encode(deltas, sizes)

    def decode(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(super().decode(data, sizes))
        return prefix_sums[1:] - np.repeat(
            prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
        )


class MessageType:
    """A named message type with up to four fields, each with its own codec."""

    def __init__(
        self, kind: str, **fields: FixedWidthCodec | BitPackedCodec | VarintCodec
    ):
        self.kind, self.fields = kind, fields

    def pack(self, to: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
        """Pack each run of records with the same destination into one row."""
        run_starts = np.flatnonzero(is_run_start(to))
        sizes = np.diff(run_starts, append=len(to))
        columns = {
            "kind": pa.repeat(self.kind, len(sizes)),
            "to": to[run_starts],
            "sender": np.full(len(sizes), sender, np.int64),
            "size": sizes,
            **dict.fromkeys(_PAYLOAD_COLUMNS, pa.nulls(len(sizes), pa.binary())),
        }
        for column, (name, codec) in zip(_PAYLOAD_COLUMNS, self.fields.items()):
            data, offsets = codec.encode(fields[name], sizes)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
            columns[column] = packed.cast(pa.binary())
        return pa.table(columns)

    def unpack(self, messages: pa.Table) -> SimpleNamespace:
        """Return the `sender` and fields of this type's records, by sender, then packing order."""
        indices = np.flatnonzero(pc.equal(messages["kind"], self.kind).to_numpy())
        messages = messages.take(
            indices[np.argsort(messages["sender"].to_numpy()[indices])]
        )
        sizes = messages["size"].to_numpy()
        records = {"sender": np.repeat(messages["sender"].to_numpy(), sizes)}
        for column, (name, codec) in zip(_PAYLOAD_COLUMNS, self.fields.items()):
            packed = messages[column].combine_chunks()
            data = np.frombuffer(
                packed.buffers()[2] or b"", np.uint8, packed.total_values_length
            )
            records[name] = codec.decode(data, sizes)
        return SimpleNamespace(**records)


def filter_messages(messages: DataFrame, *message_types: MessageType) -> DataFrame:
    return messages.where(
        F.col("kind").isin([message_type.kind for message_type in message_types])
    )


def apply_by_destination(
    func: Callable[[int, pa.Table], pa.Table],
    *message_dfs: DataFrame,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by destination and call `func(destination, messages)` on each group."""

    def apply(key, messages):
        return func(key[0].as_py(), messages)

    return union_by_name(message_dfs).groupBy("to").applyInArrow(apply, schema)


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about `block_bytes`, stable across reads."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        ship_package(docs.sparkSession)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(16).cast(
            "long"
        )
        self.total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(self.total_bytes / block_bytes), parallelism)
        self._docs = docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), self.count)
        )

    def send(self, func: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Call `func(block, documents)` for each block and return the resulting messages."""

        def apply(key, documents):
            return func(key[0].as_py(), _sort_by_doc_id(documents))

        return self._docs.groupBy("block").applyInArrow(apply, MESSAGE_SCHEMA)

    def receive(
        self,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        *message_dfs: DataFrame,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call `func(block, documents, messages)` for each block."""

        def apply(key, documents, messages):
            return func(key[0].as_py(), _sort_by_doc_id(documents), messages)

        cogrouped = self._docs.groupBy("block").cogroup(
            union_by_name(message_dfs).groupBy("to")
        )
        return cogrouped.applyInArrow(apply, schema)


def _sort_by_doc_id(documents: pa.Table) -> pa.Table:
    """Sort by id, nulls last. Messages need a deterministic row order, which shuffles lack."""
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
