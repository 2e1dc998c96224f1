"""Concatenate documents into token streams and compute each document's offset in its stream.

Documents are ordered by a seeded hash, so the order is independent of input partitioning. The
hash range is divided into blocks. Prefix sums are computed within each block, and only one total
per block is collected to the driver, so a single stream can hold any fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64
from pyspark.sql.types import StructType

from hooplake.llm.execution import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    cache_per_worker,
    slice_batches,
    stage,
)
from hooplake.llm.tokenization import Encoder, read_tokenizer_file
from hooplake.sources.storage import StagedDataFrame

_MAX_BLOCKS = 1 << 20
_MIN_BLOCK_DOCS = 32


@dataclass(frozen=True)
class TokenStreams:
    """Tokenized documents arranged into one stream per queue.

    ``staged`` has one row per document, with ``queue``, ``ids`` and ``doc_tokens``. ``totals``
    holds the length of each stream. Given a batch of staged rows in a task, ``unpack`` returns
    their concatenated token ids and ``starts`` returns each document's offset in its stream.
    """

    staged: StagedDataFrame
    totals: list[int]
    dtype: np.dtype
    starts: Callable[[pa.RecordBatch], np.ndarray]
    unpack: Callable[[pa.RecordBatch], np.ndarray]


def build_token_streams(
    docs: DataFrame, num_queues: int, tokenizer: str, end_id: int, seed: int | str
) -> TokenStreams:
    """Tokenize ``docs`` once into one stream per queue, appending ``end_id`` to each document.

    ``docs`` must have ``doc_id``, a non-null binary ``text``, and a ``queue`` index less than
    ``num_queues``. All columns except ``text`` are preserved.
    """
    spark = docs.sparkSession
    tokenizer_file = read_tokenizer_file(tokenizer)
    dtype = Encoder(*tokenizer_file).dtype
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise ValueError(
            f"the end id {end_id} does not fit the {dtype.name} ids of {tokenizer}"
        )
    get_encoder = cache_per_worker(spark, Encoder, *tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = get_encoder().encode(batch["text"])
            lengths = np.diff(offsets) + 1
            terminated_ids = binary_array(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("ids", terminated_ids).append_column(
                "doc_tokens", pa.array(lengths)
            )

    bucketed_df, first_blocks = _assign_blocks(docs, num_queues, seed)
    schema = StructType(list(bucketed_df.drop("text").schema))
    tokenized_df = bucketed_df.mapInArrow(
        tokenize, schema.add("ids", "binary").add("doc_tokens", "long")
    )
    block_window = Window.partitionBy("block").orderBy("draw", "doc_id")
    running_total = F.sum("doc_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = tokenized_df.withColumn(
        "before", running_total - col("doc_tokens")
    ).drop("draw")
    staged = stage(offsets_df, "tokens")

    block_totals = (
        staged.rows.groupBy("block").agg(F.sum("doc_tokens").alias("tokens")).toArrow()
    )
    block_tokens = np.zeros(first_blocks[-1], np.int64)
    block_tokens[block_totals["block"].to_numpy()] = block_totals["tokens"].to_numpy()
    block_offsets = lengths_to_offsets(block_tokens)
    queue_offsets = block_offsets[first_blocks]
    block_starts = spark.sparkContext.broadcast(
        block_offsets[:-1] - np.repeat(queue_offsets[:-1], np.diff(first_blocks))
    )

    def get_starts(batch: pa.RecordBatch) -> np.ndarray:
        return (
            block_starts.value[batch["block"].to_numpy()] + batch["before"].to_numpy()
        )

    def unpack_ids(batch: pa.RecordBatch) -> np.ndarray:
        return flatten_bytes(batch["ids"])[0].view(dtype)

    return TokenStreams(
        staged, np.diff(queue_offsets).tolist(), dtype, get_starts, unpack_ids
    )


def _assign_blocks(
    docs: DataFrame, num_queues: int, seed: int | str
) -> tuple[DataFrame, np.ndarray]:
    """Add a seeded hash (``draw``) and its ``block``, allocating blocks to queues by row count."""
    row_counts = np.zeros(num_queues, np.int64)
    for queue, count in docs.groupBy("queue").count().collect():
        row_counts[queue] = count
    block_counts = (
        row_counts // max(_MIN_BLOCK_DOCS, row_counts.sum() // _MAX_BLOCKS + 1) + 1
    )
    first_blocks = lengths_to_offsets(block_counts)

    hashed_df = docs.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    top_bits = shiftright("draw", 32) + (1 << 31)
    block_in_queue = shiftright(top_bits * lit(block_counts.tolist())[col("queue")], 32)
    block = lit(first_blocks.tolist())[col("queue")] + block_in_queue
    return hashed_df.withColumn("block", block), first_blocks
