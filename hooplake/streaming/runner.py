"""Helpers for reading feeds as streams and running streaming queries."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hooplake.operators.joins import broadcast_if_small
from hooplake.session import is_local, temporary_settings
from hooplake.sources.lake import Lake
from hooplake.sources.storage import create_scratch_folder, create_local_relation

BATCH_BYTES = 1 << 30

_POLL_SECONDS = 0.05
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
# State has one row per game or report and never expires, so store it on disk, not on the heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a folder as they arrive, oldest first.

    Each micro-batch reads as many files as fit in ``batch_bytes``, and always at least one.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream, in the order its rows were written.

    Each micro-batch holds about ``batch_bytes``, or less if needed to produce ``min_batches``.
    A file cannot span micro-batches, so a table with larger files is first copied to smaller ones.
    """
    df = spark.read.schema(schema).parquet(path)
    metadata_columns = [
        f"_metadata.file_{name}" for name in ("modification_time", "path", "size")
    ]
    files = sorted(df.groupBy(struct(*metadata_columns)).count().collect())
    sizes = [file.file_size for file, _ in files]
    num_batches = max(min_batches, math.ceil(sum(sizes) / batch_bytes))
    batch_bytes = sum(sizes) // num_batches + 1
    if len(files) > 1 and max(sizes) <= batch_bytes:
        return read_feed(spark, path, schema, batch_bytes)

    file_offsets = [
        (file.file_path, offset, file.file_size / row_count)
        for (file, row_count), offset in zip(files, accumulate(sizes, initial=0))
    ]
    file_offsets = create_local_relation(
        spark, file_offsets, "path STRING, start BIGINT, row_bytes DOUBLE"
    )
    folder = create_scratch_folder(spark, "replay")
    (
        df.selectExpr(
            "struct(*) AS row", "_metadata.file_path AS path", "_metadata.row_index"
        )
        .join(broadcast_if_small(file_offsets, len(files)), "path")
        .selectExpr("row", "start + row_index * row_bytes AS place")
        .repartitionById(num_batches, (col("place") / batch_bytes).cast("int"))
        .sortWithinPartitions("place")
        .select("row.*")
        .write.parquet(folder.path, mode="append")
    )
    folder.date_in_name_order()
    return read_feed(spark, folder.path, schema, batch_bytes=1)


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"5 minutes"``, or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", lake.state(f"{name}/checkpoint"))
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    # A query clones the session on start, so it retains these settings after they are restored.
    with temporary_settings(spark, settings):
        return writer.trigger(**trigger).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Lake, int], None],
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, lake, batch)`` per micro-batch. A restart may retry one."""
    aqe_settings = {
        _AQE_ENABLED_CONF: stream_df.sparkSession.conf.get(_AQE_ENABLED_CONF)
    }

    def process_with_aqe(batch_df: DataFrame, batch: int) -> None:
        # Stateful queries disable adaptive query execution, which a batch's joins and writes need.
        with temporary_settings(batch_df.sparkSession, aqe_settings):
            process_batch(batch_df, lake, batch)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_with_aqe)
    return start(writer, stream_df.sparkSession, lake, name, every)


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            time.sleep(_POLL_SECONDS)
            for terminated in [query for query in running if not query.isActive]:
                terminated.awaitTermination()
                running.remove(terminated)
    finally:
        for query in queries:
            query.stop()
