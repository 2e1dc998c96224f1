"""Shared helpers for the corpus operators: staging, per-worker state and Arrow batch views."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from hooplake.functions.casts import quoted
from hooplake.session import temporary_settings
from hooplake.sources.storage import StagedDataFrame

# Tasks process this many bytes of text at a time to keep their temporary arrays small.
SLICE_BYTES = 2 << 20


def column(name: str) -> Column:
    """Reference a top-level column, escaping any special characters in its name."""
    return col(quoted(name))


def text_bytes(name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as each action finishes."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_settings(spark, {config_key: "true"})


def stage(df: DataFrame, label: str) -> StagedDataFrame:
    """Materialise ``df`` to shared storage with zstd compression and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return StagedDataFrame(df, label, compression="zstd")


T = TypeVar("T")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that tasks call for a worker-local ``factory(*args)``.

    The instance is built once per Python worker and reused across tasks, so it may hold caches.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of data in the column ``name``."""
    for batch in batches:
        for start, count in slice_ranges(batch[name]):
            yield batch.slice(start, count)


def slice_ranges(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the start index and row count of each slice of about ``SLICE_BYTES``."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    _, starts, counts = np.unique(
        end_offsets // SLICE_BYTES, return_index=True, return_counts=True
    )
    return zip(starts.tolist(), counts.tolist())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between successive ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty intervals at multiples of ``stride`` into (interval index, start, length)."""
    ends = starts + lengths
    run_idx, part_idx = enumerate_runs((ends - 1) // stride - starts // stride + 1)
    block_starts = (starts[run_idx] // stride + part_idx) * stride
    part_starts = np.maximum(block_starts, starts[run_idx])
    return (
        run_idx,
        part_starts,
        np.minimum(block_starts + stride, ends[run_idx]) - part_starts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser (Steele, Lea, Flood 2014)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
