"""Write token ids to binary shards in training order.

The corpus is a single token stream, split into fixed-length sequences. A keyed permutation assigns
each sequence a slot (its position in training order) without a sort or lookup table, and each shard
stores a contiguous range of slots at a fixed stride. A trainer reads the shards sequentially and
can resume from any slot with a single seek.

    shard-00000.bin ...   little-endian token ids, with no header or separators
    manifest/             slot range, size and SHA-256 of each shard
    documents/            stream offset and length of each document
    layout.json           written last, so it also serves as the completion marker
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hooplake.llm.execution import (
    SLICE_BYTES,
    binary_array,
    lengths_to_offsets,
    column,
    split_at_multiples,
    flatten_bytes,
    mix64,
    eager_shuffle_cleanup,
    slice_batches,
    text_bytes,
)
from hooplake.llm.token_stream import TokenStreams, build_token_streams
from hooplake.sources.storage import Location

_MANIFEST_SCHEMA = (
    "shard INT, first_slot LONG, sequences LONG, size_bytes LONG, sha256 STRING"
)


class FeistelPermutation:
    """A keyed pseudorandom permutation of ``0 .. size - 1``.

    A Feistel network permutes the domain rounded up to a power of four. Out-of-range values are
    permuted again until they fall below ``size`` (cycle-walking; Black and Rogaway, 2002).
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(hashlib.blake2b(key.encode()).digest(), "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << int(self._half_bits)) - 1)
        values, pending = values.astype(np.uint64), np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot and map it back to its sequence."""

    key: str
    dtype: str
    end_id: int
    tokens: int
    sequence_length: int
    shard_sequences: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """Permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_training_order(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    passes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ShardLayout:
    """Tokenize the documents and write shards to ``path``, which must be a new or empty directory.

    The output is deterministic for the same documents and ``key``, regardless of partitioning.
    Shards are written in ``passes`` groups to limit how much data is shuffled at once. Writes are
    idempotent: a retried task produces the same file, which is renamed into place once complete.

    Every document ends with ``end_id``, which also pads the stream's last sequence. Null or empty
    text produces only that token, and long documents span sequences. Rows with null or duplicate
    ids are kept. Other columns are ignored. Empty input produces a layout with no shards.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("lengths and the number of passes must be positive")
    output_dir = Location(docs.sparkSession, path)
    if output_dir.children():
        raise FileExistsError(f"{path} is not empty")
    input_df = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
        lit(0).alias("queue"),
    )
    stream = build_token_streams(input_df, 1, tokenizer, end_id, seed=key)
    [n_tokens] = stream.totals
    layout = ShardLayout(
        key, stream.dtype.str, end_id, n_tokens, sequence_length, shard_sequences
    )
    with stream.staged, eager_shuffle_cleanup(docs.sparkSession):
        _document_index(stream).write.parquet(f"{path}/documents")
        shards_per_pass = max(-(-layout.shards // passes), 1)
        for first_shard in range(0, layout.shards, shards_per_pass):
            shards = range(
                first_shard, min(first_shard + shards_per_pass, layout.shards)
            )
            manifest_df = _write_shards(stream, layout, shards, output_dir.uri)
            manifest_df.write.parquet(f"{path}/manifest", mode="append")
    fs, root = _file_system(output_dir.uri)
    with fs.open_output_stream(f"{root}/layout.json") as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    return layout


def _document_index(stream: TokenStreams) -> DataFrame:
    get_starts = stream.starts

    def add_start_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "doc_tokens"]).append_column(
                "start", get_starts(batch)
            )

    metadata_df = stream.staged.rows.drop("ids")
    return metadata_df.mapInArrow(
        add_start_offsets, "doc_id LONG, doc_tokens LONG, start LONG"
    )


def _write_shards(
    stream: TokenStreams, layout: ShardLayout, shards: range, uri: str
) -> DataFrame:
    """Return manifest rows for ``shards``. Evaluating a row writes its shard as a side effect."""
    get_starts, unpack = stream.starts, stream.unpack

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            lengths = batch["doc_tokens"].to_numpy()
            _, starts, lengths = split_at_multiples(
                get_starts(batch), lengths, layout.sequence_length
            )
            sequence_id, offset = np.divmod(starts, layout.sequence_length)
            slot = layout.permutation.forward(sequence_id)
            shard = (slot // layout.shard_sequences).astype(np.int32)
            padding = (starts + lengths == layout.tokens) * (
                -layout.tokens % layout.sequence_length
            )
            ids = np.insert(
                unpack(batch), np.repeat(np.cumsum(lengths), padding), layout.end_id
            )
            ids = binary_array(ids, lengths_to_offsets(lengths + padding))
            chunks = pa.record_batch(
                {"shard": shard, "slot": slot, "offset": offset, "ids": ids}
            )
            yield chunks.filter((shard >= shards.start) & (shard < shards.stop))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        digest = hashlib.sha256()
        fs, root = _file_system(uri)
        temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for batch in chain([first_batch], batches):
                data, _ = flatten_bytes(batch["ids"])
                digest.update(data)
                file.write(data)
            size = file.tell()
        fs.move(temp_path, _shard_path(root, shard))
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "first_slot": [shard * layout.shard_sequences],
                "sequences": [size // layout.stride],
                "size_bytes": [size],
                "sha256": [digest.hexdigest()],
            }
        )

    return (
        stream.staged.rows.mapInArrow(
            assign_slots, "shard INT, slot LONG, offset LONG, ids BINARY"
        )
        .repartitionById(len(shards), col("shard") - shards.start)
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:05d}.bin"


def read_layout(uri: str) -> ShardLayout:
    """Read the layout of a completed output directory, given its URI or absolute path."""
    fs, root = _file_system(uri)
    with fs.open_input_stream(f"{root}/layout.json") as file:
        return ShardLayout(**json.loads(file.read()))


def read_slots(
    uri: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield slots ``[start, stop)`` in training order, as arrays with one sequence per row."""
    layout, (fs, root) = read_layout(uri), _file_system(uri)
    stop = layout.sequences if stop is None else min(stop, layout.sequences)
    while start < stop:
        shard, slot_in_shard = divmod(start, layout.shard_sequences)
        end = min(stop, (shard + 1) * layout.shard_sequences)
        with fs.open_input_file(_shard_path(root, shard)) as file:
            file.seek(slot_in_shard * layout.stride)
            while count := min(end - start, SLICE_BYTES // layout.stride + 1):
                ids = np.frombuffer(file.read(count * layout.stride), layout.dtype)
                yield ids.reshape(count, layout.sequence_length)
                start += count


def scan_training_order(
    spark: SparkSession, path: str, first_slot: int = 0
) -> DataFrame:
    """Read the stored sequences into a DataFrame, starting at ``first_slot``.

    Returns one row per ``slot``, with its ``shard``, ``byte_offset``, ``sequence_id`` (index in the
    stream), ``n_tokens`` (excluding padding) and the stored token ``ids``.
    """
    uri = Location(spark, path).uri
    layout = read_layout(uri)
    seq_len = layout.sequence_length
    slots_per_shard = layout.shard_sequences

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            start = max(first_slot, shard * slots_per_shard)
            for ids in read_slots(uri, start, (shard + 1) * slots_per_shard):
                slot = start + np.arange(len(ids))
                sequence_id = layout.permutation.backward(slot)
                start += len(ids)
                yield pa.record_batch(
                    {
                        "slot": slot,
                        "shard": np.full(len(ids), shard, np.int32),
                        "byte_offset": slot % slots_per_shard * layout.stride,
                        "sequence_id": sequence_id,
                        "n_tokens": np.minimum(
                            layout.tokens - sequence_id * seq_len, seq_len
                        ),
                        "ids": binary_array(
                            ids.ravel(), np.arange(len(ids) + 1) * seq_len
                        ),
                    }
                )

    return spark.range(first_slot // slots_per_shard, layout.shards).mapInArrow(
        read_shards,
        "slot LONG, shard INT, byte_offset LONG, sequence_id LONG, n_tokens LONG, ids BINARY",
    )
