"""Idempotent Parquet writers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, md5, when

from hooplake.operators.filters import values_if_few
from hooplake.operators.quality import QualityError
from hooplake.sources.lake import Lake
from hooplake.sources.readers import (
    scan_if_present,
    scan_parquet,
    open_snapshot_changelog,
)
from hooplake.sources.storage import COMPLETE_MARKER, Location, ManagedFolder
from hooplake.sources.stored_schema import IN_FULL, record_schema

# Up to this row count, file creation overhead dominates the cost of a write.
SMALL_WRITE_ROWS = 1_000_000

# Matches strings that round-trip through a partition folder name on any file system.
_FIT_FOR_A_FOLDER = r"\A(?!__HIVE_DEFAULT_PARTITION__)[ -~]{1,64}\z"

# Marker added to an interrupted merge's journal once a later run has replayed it.
_APPLIED = "_APPLIED"


def _cluster_by_partition(
    df: DataFrame, by: Sequence[str], rows: int | None
) -> DataFrame:
    """Cluster rows by the partition columns so each partition gets a few well-sized files.

    Rebalancing splits a skewed partition across tasks, but would coalesce a small table into a
    single task. Tables known to be small are repartitioned across all cores instead.
    """
    if not by:
        return df
    if rows is not None and rows <= SMALL_WRITE_ROWS:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)
    return df.hint("rebalance", *by)


def _overwrite(df: DataFrame, path: str, by: Sequence[str], mode: str) -> None:
    writer = df.write.option("partitionOverwriteMode", mode)
    writer.parquet(path, mode="overwrite", partitionBy=list(by), compression="snappy")


def replace_table(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    rows: int | None = None,
    clustered: bool = False,
) -> None:
    """Overwrite a whole table with ``df``. ``rows`` is an optional upper bound on its row count.

    Data is staged next to the table and swapped in once complete, so a failed write leaves the
    table unchanged. The previous version is backed up in the sibling ``_replaced`` folder.
    Set ``clustered`` to skip the shuffle if ``df`` is already clustered by partition.
    """
    spark = df.sparkSession
    table = Location(spark, path)
    parent, _, name = table.key.rpartition("/")
    staging_folder = ManagedFolder(spark, parent, "_incoming")
    staged_table = staging_folder / "rows"
    now = datetime.now(timezone.utc)
    backup = Location(spark, f"{parent}/_replaced/{name}-{now:%Y%m%dT%H%M%S.%f}")
    try:
        _overwrite(
            df if clustered else _cluster_by_partition(df, by, rows),
            staged_table.path,
            by,
            "static",
        )
        record_schema(spark, staged_table.path, df.schema)
        if table.exists():
            table.move_to(backup)
        staged_table.move_to(table)
    finally:
        if backup.exists() and not table.exists():
            backup.move_to(table)
        staging_folder.remove()
    spark.catalog.refreshByPath(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    rows: int | None = None,
    clustered: bool = False,
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Set ``clustered`` to skip the shuffle if ``df`` is already clustered by partition.
    """
    if not by:
        raise ValueError("name the partition columns, or use replace_table")
    _overwrite(
        df if clustered else _cluster_by_partition(df, by, rows), path, by, "dynamic"
    )


def write_silver(
    df: DataFrame,
    lake: Lake,
    month: str,
    dataset: str,
    by: Sequence[str] = (),
    rows: int | None = None,
    clustered: bool = False,
) -> None:
    """Overwrite one month of a Silver dataset. Fail if a streaming job manages that month.

    Partition values that are unsafe in folder names, such as very long strings, are replaced by
    their hash. The originals are stored in a separate column and restored by ``scan_dataset``.
    """
    path = lake.snapshot(month, dataset)
    if open_snapshot_changelog(df.sparkSession, path).exists():
        raise QualityError(f"{path} is kept by a stream")
    for name in [name for name, dtype in df.dtypes if name in by and dtype == "string"]:
        is_unsafe = ~col(name).rlike(_FIT_FOR_A_FOLDER)
        if not df.select(name).filter(is_unsafe).isEmpty():
            safe_value = when(is_unsafe, concat(lit("~"), md5(name))).otherwise(
                col(name)
            )
            df = df.withColumns(
                {name: safe_value, name + IN_FULL: when(is_unsafe, col(name))}
            )
    replace_table(df, path, by, rows, clustered)


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows whose keys are not already in the table."""
    existing_df = scan_if_present(df.sparkSession, path, df.schema)
    df.join(existing_df, list(keys), "left_anti").hint("rebalance").write.parquet(
        path, mode="append"
    )


def merge_into(
    updates: DataFrame,
    path: str,
    partition_col: str,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows into a table, reading and rewriting only the affected partitions.

    ``resolve`` reduces the union of existing and new rows to one row per key. ``partition_col``
    must be part of that key and non-null. ``updates`` must not read from the target table, and
    concurrent writers are not supported.

    Overwriting Parquet partitions is not atomic, and the existing rows have no backup. The merged
    rows are therefore written to a journal first, so the next merge can recover an interrupted one.
    """
    spark = updates.sparkSession
    table = Location(spark, path)
    _recover_interrupted_merge(table, partition_col)
    if not table.partition_values(partition_col):
        overwrite_partitions(resolve(updates), path, [partition_col])
        return
    existing_df = scan_parquet(spark, path, updates.schema)
    affected_partitions = values_if_few(updates, partition_col)
    if affected_partitions is None:
        existing_df = existing_df.join(
            updates.select(partition_col).distinct(), partition_col, "semi"
        )
    elif affected_partitions:
        existing_df = existing_df.filter(col(partition_col).isin(*affected_partitions))
    else:
        return
    merged_df = resolve(updates.unionByName(existing_df))
    journal = ManagedFolder(spark, (table / "_journal").path, "merge")
    merged_df.write.parquet(journal.path, mode="append")
    (journal / COMPLETE_MARKER).touch()
    overwrite_partitions(
        scan_parquet(spark, journal.path, merged_df.schema), path, [partition_col]
    )
    journal.remove()


def _recover_interrupted_merge(table: Location, partition_col: str) -> None:
    for name in (table / "_journal").children():
        journal = table / f"_journal/{name}"
        if (journal / COMPLETE_MARKER).exists() and not (journal / _APPLIED).exists():
            overwrite_partitions(
                scan_parquet(table.spark, journal.path), table.path, [partition_col]
            )
            (journal / _APPLIED).touch()
