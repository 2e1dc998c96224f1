"""Duplicate detection within monthly player snapshots and change tracking across them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    get,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from hooplake.functions.casts import quoted
from hooplake.operators.cleansing import cast_player_columns, deduplicate, drop_missing
from hooplake.operators.filters import partition_values
from hooplake.schemas import PLAYERS

# When a key is duplicated within a month, keep the row that covers more of the season.
DEDUP_ORDER = ("g", "mp", "pts")


def _hash_rows(snapshots: DataFrame) -> DataFrame:
    """Return keyed rows with their points and a SHA-256 hash, to avoid shuffling every column."""
    values = struct(*map(quoted, snapshots.drop("ingest_date", *PLAYERS.key).columns))
    hashed = snapshots.withColumn("variant", unhex(sha2(to_json(values), 256)))
    keyed = cast_player_columns(drop_missing(hashed, PLAYERS.key))
    return keyed.select("ingest_date", *PLAYERS.key, "variant", "pts")


def find_duplicate_keys(snapshots: DataFrame) -> DataFrame:
    """Find duplicate keys within each snapshot. Multiple variants indicate conflicting values."""
    return (
        _hash_rows(snapshots)
        .groupBy("ingest_date", *PLAYERS.key)
        .agg(
            count("*").alias("copies"),
            count_distinct("variant").alias("variants"),
            F.min("pts").alias("min_pts"),
            F.max("pts").alias("max_pts"),
        )
        .filter(col("copies") > 1)
    )


def snapshot_changes(
    snapshots: DataFrame, old_month: str | None, new_month: str | None
) -> DataFrame:
    """Return the keys added, removed or changed between two months, ignoring exact duplicates."""
    month = col("ingest_date")
    in_old = col("in_old")
    in_new = col("in_new")
    variants = (
        _hash_rows(snapshots.filter(month.isin(old_month, new_month)))
        .groupBy(*PLAYERS.key, "variant", "pts")
        .agg(
            bool_or(month.eqNullSafe(old_month)).alias("in_old"),
            bool_or(month.eqNullSafe(new_month)).alias("in_new"),
        )
    )
    change_kind = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .when(bool_or(in_old != in_new), "changed")
    )
    changes = variants.groupBy(*PLAYERS.key).agg(
        change_kind.alias("change_kind"),
        F.max(when(in_old, col("pts"))).alias("old_pts"),
        F.max(when(in_new, col("pts"))).alias("new_pts"),
    )
    return drop_missing(changes, ["change_kind"])


def latest_changes(snapshots: DataFrame) -> DataFrame:
    """Run ``snapshot_changes`` on the latest two months. With one snapshot, all keys are added."""
    old_month, new_month = [None, None, *partition_values(snapshots, "ingest_date")][
        -2:
    ]
    return snapshot_changes(snapshots, old_month, new_month)


def stint_history(snapshots: DataFrame) -> DataFrame:
    """Build a monthly SCD Type 2 history of each stint's games, minutes and points.

    A version ends when a value changes or the key is missing from a snapshot. ``valid_to`` is
    exclusive, and null for the current version. The windows process one row per key and month.
    """
    months = lit(partition_values(snapshots, "ingest_date")).cast("array<string>")
    stint_stats = cast_player_columns(drop_missing(snapshots, PLAYERS.key)).select(
        *PLAYERS.key,
        array_position(months, col("ingest_date")).cast("int").alias("month_no"),
        *DEDUP_ORDER,
    )
    monthly_stats = deduplicate(stint_stats, [*PLAYERS.key, "month_no"], DEDUP_ORDER)
    # Gaps and islands: month_no - row_number is constant over consecutive months with equal stats.
    version_window = Window.partitionBy(*PLAYERS.key, *DEDUP_ORDER).orderBy("month_no")
    return (
        monthly_stats.withColumn(
            "run", col("month_no") - row_number().over(version_window)
        )
        .groupBy(*PLAYERS.key, *DEDUP_ORDER, "run")
        .agg(
            get(months, F.min("month_no") - 1).alias("valid_from"),
            get(months, F.max("month_no")).alias("valid_to"),
        )
        .select(*PLAYERS.key, "valid_from", "valid_to", *DEDUP_ORDER)
    )


def as_of(history: DataFrame, month: str) -> DataFrame:
    """Return the ``stint_history`` versions that were valid in ``month``."""
    valid_to = col("valid_to")
    return history.filter(
        (col("valid_from") <= month) & (valid_to.isNull() | (valid_to > month))
    )
