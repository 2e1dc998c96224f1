"""Exact token counting with a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses are
encoded through each worker's local cache. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, rand

from hooplake.llm.execution import (
    lengths_to_offsets,
    flatten_bytes,
    cache_per_worker,
    slice_ranges,
    slice_batches,
    text_bytes,
)
from hooplake.llm.tokenization import Encoder, read_tokenizer_file

# Keys store the full pre-token (up to 15 bytes) and its length, so collisions cause no false hits.
_KEY_BYTES = 15
_SLOT_DTYPE = np.dtype([("head", "<u8"), ("tail", "<u8"), ("tokens", "u1")])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    table_bits: int = 18,
    sample_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each full text under the ``tokenizer`` file.

    The broadcast table has ``2 ** table_bits`` slots of 17 bytes. It is built from a sample of
    about ``sample_bytes``, which affects only the hit rate, never the counts.

    Null and empty texts have 0 tokens. Each row is counted independently, with no deduplication or
    truncation. Other columns pass through, and an existing ``n_tokens`` column is replaced. Empty
    input yields empty output.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(spark, Encoder, *read_tokenizer_file(tokenizer))
    texts = docs.select(text_bytes(text_column).alias("text"))
    table = spark.sparkContext.broadcast(
        _build_pretoken_table(texts, get_encoder, table_bits, sample_bytes)
    )

    @arrow_udf("long")
    def token_count(batch: pa.Array) -> pa.Array:
        counts = np.zeros(len(batch), np.int64)
        for start, length in slice_ranges(batch):
            counts[start : start + length] = _count_batch_tokens(
                batch.slice(start, length), table.value, get_encoder()
            )
        return pa.array(counts)

    return docs.withColumn("n_tokens", token_count(text_bytes(text_column)))


def _count_batch_tokens(
    texts: pa.Array, table: np.ndarray, encoder: Encoder
) -> np.ndarray:
    pre_tokens, text_offsets = encoder.pre_tokens(texts)
    head, tail = _keys(pre_tokens)
    entries = table.take(_hash_to_slots(head, tail, len(table)))
    counts = entries["tokens"].astype(np.int64)
    misses = np.flatnonzero((entries["head"] != head) | (entries["tail"] != tail))
    counts[misses] = np.diff(encoder.lookup(pre_tokens.take(misses))[1])
    return np.diff(lengths_to_offsets(counts)[text_offsets])


def _keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into two 64-bit words. Oversized ones get a length no stored key has."""
    data, offsets = flatten_bytes(pre_tokens)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    head = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tail = uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return head, tail | lengths.astype(np.uint64) << np.uint64(56)


def _hash_to_slots(head: np.ndarray, tail: np.ndarray, num_slots: int) -> np.ndarray:
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    hashes = ((head * golden_ratio) ^ tail) * golden_ratio
    return (hashes >> np.uint64(65 - num_slots.bit_length())).astype(np.int64)


def _build_pretoken_table(
    texts: DataFrame,
    get_encoder: Callable[[], Encoder],
    table_bits: int,
    sample_bytes: int,
) -> np.ndarray:
    """Build a direct-mapped table, keeping the most frequent pre-token that hashes to each slot."""

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            get_encoder().pre_tokens(batch["text"])[0]
            for batch in slice_batches(batches, "text")
        ]
        pre_tokens, frequencies = (
            pa.chunked_array(chunks, pa.binary()).value_counts().flatten()
        )
        frequencies = frequencies.to_numpy()
        candidates = np.flatnonzero(
            (frequencies > 1) & (np.diff(flatten_bytes(pre_tokens)[1]) <= _KEY_BYTES)
        )
        ranked = pre_tokens.take(candidates[np.argsort(-frequencies[candidates])])
        head, tail = _keys(ranked)
        slots, selected = np.unique(
            _hash_to_slots(head, tail, 1 << table_bits), return_index=True
        )
        table = np.zeros(1 << table_bits, _SLOT_DTYPE)
        table["head"][slots], table["tail"][slots] = head[selected], tail[selected]
        table["tokens"][slots] = np.diff(get_encoder().lookup(ranked.take(selected))[1])
        yield pa.record_batch({"table": [table.tobytes()]})

    # Sample with probability inversely proportional to length, so texts get equal byte budgets.
    bytes_per_text = sample_bytes / max(texts.count(), 1)
    sample_df = texts.filter(
        rand(0) * (F.length("text") + 1) < bytes_per_text
    ).repartition(1)
    [(table,)] = sample_df.mapInArrow(build_table, "table BINARY").collect() or [
        (None,)
    ]
    return (
        np.frombuffer(table, _SLOT_DTYPE)
        if table
        else np.zeros(1 << table_bits, _SLOT_DTYPE)
    )
