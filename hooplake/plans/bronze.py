"""Ingest downloaded archives into the Bronze layer.

Bronze stores the raw bytes of every file, keyed by feed, month and file name. Files are stored as
rows in monthly Parquet partitions, because millions of small objects would cost more to list than
to read. The table is append-only: each delivery of a file adds a version, and readers get the
current one. That is the latest download, unless an earlier version has been restored.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, zeroifnull

from hooplake.functions.dates import in_utc_month
from hooplake.operators.cleansing import deduplicate
from hooplake.operators.filters import lookup_rows, partition_values, add_ingest_month
from hooplake.operators.joins import join_lookup, broadcast_if_small
from hooplake.operators.sequences import apply_per_sequence
from hooplake.schemas import EXCLUDED_FILES
from hooplake.sources.archives import expand_archives
from hooplake.sources.lake import Lake
from hooplake.sources.readers import scan_if_present
from hooplake.sources.storage import Location, cached, materialize
from hooplake.sources.writers import append_new

FILE_KEY = ("feed", "ingest_date", "file_name")
UNREADABLE_FEED = "archives"

_DELIVERY_ORDER = ("downloaded_at", "archive_id", "member_no")
# ``repair`` counts how many times the same download was redelivered with different content.
_RECENCY_SCHEMA = (
    "downloaded_at TIMESTAMP, archive_id BIGINT, member_no INT, repair INT"
)
_FILE_KEY_SCHEMA = "feed STRING, ingest_date STRING, file_name STRING"
_STORED_SCHEMA = f"{_FILE_KEY_SCHEMA}, {_RECENCY_SCHEMA}, row_id STRING, size_bytes BIGINT, sha256 STRING, content BINARY"
# A restore makes the ``target`` row current as long as ``last`` is still the file's latest version.
_RESTORES_SCHEMA = f"{_FILE_KEY_SCHEMA}, restore_no INT, last STRING, target STRING"
_RESTORES_FOLDER = "_history/restores"
# Each row holds a whole file, so keep row groups small to limit memory use when decoding.
_ROW_GROUP_BYTES = 16 << 20


def land_archives(archives: DataFrame, lake: Lake, month: str | None = None) -> None:
    """Extract archives, optionally for one month only, and write non-excluded files to Bronze.

    Files are partitioned by the UTC month of their download. Unreadable archives add no files and
    are quarantined with their error.
    """
    if month:
        archives = archives.filter(in_utc_month("downloaded_at", month))
    downloads = archives.select("archive_id", "feed", "downloaded_at", "zip_bytes")
    extracted = expand_archives(downloads, without=EXCLUDED_FILES)
    has_error = col("error").isNotNull()
    with cached(add_ingest_month(extracted, "downloaded_at")) as members:
        unreadable = members.filter(has_error).select(
            "archive_id", "feed", "downloaded_at", "error"
        )
        append_new(unreadable, lake.quarantine(UNREADABLE_FEED), ["archive_id"])
        write_bronze(members.filter(~has_error), lake)


def write_bronze(members: DataFrame, lake: Lake) -> None:
    """Append each archive member as a file version, keyed by feed, month and file name.

    Versions are ordered by download time, archive id and position in the archive, regardless of
    ingestion order. Members that are already stored are skipped, so the write is idempotent.
    """
    members = members.withColumn("repair", lit(0))
    if Location(members.sparkSession, lake.bronze).partition_values("ingest_date"):
        members = _filter_new_members(members, lake)
    (
        members.withColumn("row_id", expr("uuid()"))
        .select(
            *FILE_KEY,
            *_DELIVERY_ORDER,
            "repair",
            "row_id",
            "size_bytes",
            "sha256",
            "content",
        )
        .sortWithinPartitions("ingest_date", "file_name", "feed")
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        .parquet(lake.bronze, mode="append", partitionBy="ingest_date")
    )


def _filter_new_members(members: DataFrame, lake: Lake) -> DataFrame:
    months = partition_values(members, "ingest_date")
    member_key = [*FILE_KEY, *_DELIVERY_ORDER]
    stored = _read_stored_versions(
        members.sparkSession, lake.bronze, ingest_date=months
    )
    existing = stored.groupBy(*member_key).agg(
        F.max(struct("repair", "sha256")).alias("known")
    )
    return (
        members.join(broadcast_if_small(existing, stored.count()), member_key, "left")
        .filter(~col("sha256").eqNullSafe(col("known.sha256")))
        .withColumn("repair", zeroifnull(col("known.repair") + 1))
    )


def _read_stored_versions(
    spark: SparkSession, bronze_path: str, **filters: object
) -> DataFrame:
    return lookup_rows(scan_if_present(spark, bronze_path, _STORED_SCHEMA), **filters)


def _latest_version(condition: Column) -> Column:
    """Return an aggregate expression for a file's latest version that matches ``condition``."""
    return F.max(
        when(condition, struct(*_DELIVERY_ORDER, "repair", "row_id", "sha256"))
    )


def _get_file_states(
    versions: DataFrame, bronze_path: str, *extra_aggs: Column
) -> DataFrame:
    """Return each file's ``last`` version and ``current`` row id, without reading its content."""
    path = f"{bronze_path}/{_RESTORES_FOLDER}"
    restores = scan_if_present(versions.sparkSession, path, _RESTORES_SCHEMA)
    latest_restore = F.max(struct("restore_no", "last", "target")).alias("restore")
    restored_row_id = when(
        col("restore.last") == col("last.row_id"), col("restore.target")
    )
    return (
        versions.groupBy(*FILE_KEY)
        .agg(_latest_version(lit(True)).alias("last"), *extra_aggs)
        .join(restores.groupBy(*FILE_KEY).agg(latest_restore), list(FILE_KEY), "left")
        .withColumn("current", coalesce(restored_row_id, "last.row_id"))
    )


def _flag_current_versions(versions: DataFrame, bronze_path: str) -> DataFrame:
    """Add an ``is_current`` flag to each version and drop the ``content`` column."""
    current = _get_file_states(versions, bronze_path).select(*FILE_KEY, "current")
    joined = join_lookup(versions.drop("content"), current, FILE_KEY)
    return joined.withColumn("is_current", col("row_id") == col("current"))


def _filter_current_versions(versions: DataFrame, bronze_path: str) -> DataFrame:
    """Drop superseded versions, identifying them by key to avoid shuffling file content."""
    flagged = _flag_current_versions(versions, bronze_path)
    superseded = materialize(
        flagged.filter("NOT is_current").select("row_id"), "superseded"
    )
    return versions.join(
        broadcast_if_small(superseded, superseded.count()), "row_id", "anti"
    )


def read_bronze(
    spark: SparkSession,
    lake: Lake,
    month: str | None = None,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Read the current file versions, with raw bytes in ``content`` and UTF-8 text in ``body``."""
    versions = _read_stored_versions(
        spark, lake.bronze, ingest_date=month, file_name=file_names
    )
    files = _filter_current_versions(versions, lake.bronze).drop("row_id", "repair")
    return files.withColumn("body", col("content").cast("string"))


def list_bronze_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """List all versions of each file, numbered from 1, with their source, size and checksum."""
    stored = _read_stored_versions(spark, lake.bronze)
    order_by = [*_DELIVERY_ORDER, "repair"]
    versions = deduplicate(
        _flag_current_versions(stored, lake.bronze), [*FILE_KEY, *order_by], ["row_id"]
    )
    numbered = apply_per_sequence(
        versions,
        FILE_KEY,
        order_by,
        lambda seq: seq.with_run_number("version_no", "row_id"),
        stored,
    )
    metadata_columns = (
        "archive_id",
        "downloaded_at",
        "size_bytes",
        "sha256",
        "is_current",
    )
    return numbered.select(*FILE_KEY, col("version_no").cast("int"), *metadata_columns)


def restore_bronze(
    spark: SparkSession,
    bronze_path: str,
    as_of: datetime,
    feed: str | None = None,
    month: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Restore each file to its latest version at or before ``as_of`` and return a per-file report.

    The ``outcome`` is ``restored``, ``unchanged`` if that is already the file's latest version, or
    ``no_earlier_version``. Only a pointer is written: no version is deleted, restoring to a later
    time undoes the restore, and a newer download supersedes it as usual.
    """
    versions = _read_stored_versions(
        spark, bronze_path, feed=feed, ingest_date=month, file_name=file_name
    )
    target = _latest_version(col("downloaded_at") <= lit(as_of)).alias("target")
    file_states = materialize(
        _get_file_states(versions, bronze_path, target), "restore"
    )
    file_states.filter("target.row_id != current").selectExpr(
        *FILE_KEY,
        "nvl(restore.restore_no, 0) + 1 AS restore_no",
        "last.row_id AS last",
        "target.row_id AS target",
    ).write.parquet(f"{bronze_path}/{_RESTORES_FOLDER}", mode="append")

    outcomes = file_states.selectExpr(
        *FILE_KEY,
        """CASE WHEN target IS NULL THEN 'no_earlier_version'
            WHEN target = last THEN 'unchanged' ELSE 'restored' END AS outcome""",
        "if(outcome = 'restored', last.sha256, NULL) AS replaced_sha256",
    )
    report = _filter_current_versions(versions, bronze_path).join(
        outcomes, list(FILE_KEY)
    )
    return report.select(
        *FILE_KEY, "outcome", "archive_id", "size_bytes", "sha256", "replaced_sha256"
    )


def build_member_inventory(archives: DataFrame) -> DataFrame:
    """List all archive members, flagging unreadable archives, excluded files and name collisions."""
    members = expand_archives(
        archives.select("archive_id", "zip_bytes"), with_content=False
    )
    status = (
        when(col("error").isNotNull(), "unreadable")
        .when(col("file_name").isin(*EXCLUDED_FILES), "excluded")
        .when(col("namesakes") > 1, "name_clash")
        .otherwise("ok")
    )
    return members.withColumn("status", status).select(
        "archive_id",
        "member_no",
        "member_path",
        "file_name",
        "size_bytes",
        "line_count",
        "status",
    )
