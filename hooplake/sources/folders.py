"""Whole-file readers for folders of downloaded archives and unpacked raw files."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from hooplake.operators.filters import values_if_few
from hooplake.operators.joins import broadcast_if_small
from hooplake.operators.quality import QualityError
from hooplake.schemas import CSV_FILE_SPECS, GAME_LOG_FILE
from hooplake.session import temporary_settings
from hooplake.sources.file_tree import file_content, list_tree, is_arrow_accessible
from hooplake.sources.raw_files import LARGE_FEEDS
from hooplake.sources.storage import (
    Location,
    StoredFile,
    create_scratch_path,
    create_local_relation,
)

_RAW_FILE_NAMES = {
    GAME_LOG_FILE,
    *(spec.file_name for specs in CSV_FILE_SPECS.values() for spec in specs),
}
_RAW_PATH_PATTERN = re.compile(
    r"(?:(.*?)/)??(?:bronze/stats/)?ingest_date=([^/]*)/([^/]+)", re.DOTALL
)
_RAW_LABEL_SCHEMA = "feed STRING, ingest_date STRING, file_name STRING"

_BYTES_PER_TASK = 32 << 20
# A task that had to both read and parse a larger file would become a straggler.
_SMALL_FILE_BYTES = _BYTES_PER_TASK // 4
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_archives(
    spark: SparkSession, path: str, month: str | None = None
) -> DataFrame:
    """Read archives at ``<path>/<feed>/<name>.zip``, using modification time as the download time.

    If ``month`` is given, files from other months are not opened.
    """
    downloads = [
        (file, file.key.split("/")[-2], file.modified)
        for file in _require_folder(spark, path).walk()
        if file.key.endswith(".zip") and month in (None, f"{file.modified:%Y-%m}")
    ]
    files_df = _read_files(spark, downloads, "feed STRING, downloaded_at TIMESTAMP")
    archive_id = xxhash64("key", "downloaded_at").alias("archive_id")
    return files_df.select(
        archive_id, "feed", "downloaded_at", col("content").alias("zip_bytes")
    )


def scan_raw_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the recognized CSV and JSON files as ``feed, ingest_date, file_name, body``.

    Files are expected in ``<path>/[<feed>/][bronze/stats/]ingest_date=YYYY-MM/``. Without a feed
    folder, ``feed`` is an empty string. Filtering on month or file name prunes all other files.

    Executors list and read the files. The driver lists the folder only if PyArrow cannot open it.
    """
    root = _require_folder(spark, path)
    if not is_arrow_accessible(root):
        return _walk_raw_folder(root)
    listing_df = list_tree(root, _parse_raw_labels, _RAW_LABEL_SCHEMA)
    # Files are cleaned per month and file name, so the largest group sets the partition count.
    group_sizes_df = listing_df.groupBy("ingest_date", "file_name").agg(
        F.sum("size").alias("size")
    )
    max_group_bytes = group_sizes_df.agg(F.max("size")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, max_group_bytes // _BYTES_PER_TASK
    )
    body = file_content(root, "path").cast("string")
    files_df = (
        listing_df.repartition(num_partitions, "path")
        .withColumn("body", body)
        .drop("path", "size")
    )
    large_feeds = values_if_few(
        listing_df.filter(col("size") > _SMALL_FILE_BYTES), "feed"
    )
    return (
        files_df
        if large_feeds is None
        else files_df.withMetadata("body", {LARGE_FEEDS: large_feeds})
    )


def _parse_raw_labels(path: str) -> dict[str, str] | None:
    """Parse the feed, month and file name from a relative path, or return None if unrecognized."""
    match = _RAW_PATH_PATTERN.fullmatch(path)
    if not match or match[3] not in _RAW_FILE_NAMES:
        return None
    feed, month, file_name = match.groups("")
    return {
        "feed": unquote(feed),
        "ingest_date": unquote(month),
        "file_name": file_name,
    }


def _walk_raw_folder(root: Location) -> DataFrame:
    """Fallback for ``scan_raw_folder`` that works on any filesystem Spark can access."""
    spark = root.spark
    prefix = f"{root.key}/"
    groups = defaultdict(list)
    for file in root.walk():
        if labels := _parse_raw_labels(file.key.removeprefix(prefix)):
            groups[labels["ingest_date"], labels["file_name"]].append(
                (file, labels["feed"])
            )
    files_df = create_local_relation(spark, [], f"{_RAW_LABEL_SCHEMA}, body STRING")
    # Use one scan per month and file name, so that filters on those columns prune the other scans.
    for (month, file_name), group in groups.items():
        group_df = _read_files(spark, group, "feed STRING")
        body = col("content").cast("string")
        files_df = files_df.union(
            group_df.select("feed", lit(month), lit(file_name), body)
        )
    return files_df


def _require_folder(spark: SparkSession, path: str) -> Location:
    folder = Location(spark, path)
    if not folder.exists():
        raise QualityError(f"there is no folder {path}")
    return folder


def _read_files(
    spark: SparkSession, files: Sequence[tuple], label_schema: str
) -> DataFrame:
    """Read ``(StoredFile, *labels)`` tuples into rows of ``key``, label columns and ``content``."""
    schema = f"path STRING, key STRING, {label_schema}"
    empty_files = [
        (None, file.key, *labels) for file, *labels in files if not file.size
    ]
    nonempty_files = [
        (_ensure_readable_path(spark, file), file.key, *labels)
        for file, *labels in files
        if file.size
    ]
    # Spark's scan skips empty files, so add their rows explicitly.
    files_df = create_local_relation(spark, empty_files, schema).withColumn(
        "content", lit(b"")
    )
    if nonempty_files:
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path, *_ in nonempty_files
        ]
        # By default, Spark launches one task per path just to look up the file's size.
        parallelism = spark.sparkContext.defaultParallelism
        with temporary_settings(spark, {_LISTING_PARALLELISM_CONF: str(parallelism)}):
            contents_df = spark.read.load(escaped_paths, format="binaryFile").select(
                "path", "content"
            )
        listing_df = broadcast_if_small(
            create_local_relation(spark, nonempty_files, schema), len(nonempty_files)
        )
        files_df = files_df.unionByName(contents_df.join(listing_df, "path"))
    return files_df.drop("path")


def _ensure_readable_path(spark: SparkSession, file: StoredFile) -> str:
    """Return the file's path, or a scratch copy's path if Spark would skip the file as hidden."""
    if not file.key.rpartition("/")[2].startswith(("_", ".")):
        return file.key
    scratch_copy = Location(spark, create_scratch_path(spark, "hidden")) / "copy"
    Location(spark, file.key).copy_to(scratch_copy)
    return scratch_copy.key
