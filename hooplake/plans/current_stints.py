"""Upsert monthly snapshots into a table with one current row per stint.

Unlike Gold, which overwrites whole partitions from a snapshot, this table retains rows that are
missing from later snapshots.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hooplake.analytics.snapshots import DEDUP_ORDER
from hooplake.functions.casts import quoted
from hooplake.operators.cleansing import cast_player_columns, drop_missing
from hooplake.operators.filters import filter_month, partition_values
from hooplake.schemas import PLAYERS
from hooplake.sources.lake import Lake, JobCheckpoint
from hooplake.sources.readers import scan_dataset
from hooplake.sources.storage import Location, create_local_relation
from hooplake.sources.writers import merge_into

TABLE = "current_stints"


def merge_month(snapshots: DataFrame, lake: Lake, month: str) -> None:
    """Upsert one month into the table. Merges are idempotent and can be applied in any order."""
    updates = (
        drop_missing(cast_player_columns(filter_month(snapshots, month)), PLAYERS.key)
        .withColumns(
            {"first_month": col("ingest_date"), "last_month": col("ingest_date")}
        )
        .drop("ingest_date")
    )
    merge_into(updates, lake.silver_table(TABLE), "season", _deduplicate_stints)


def merge_new_months(snapshots: DataFrame, lake: Lake) -> None:
    """Merge the months that this job has not yet processed, oldest first."""
    checkpoint = JobCheckpoint(snapshots.sparkSession, lake.state(TABLE))
    for month in partition_values(snapshots, "ingest_date"):
        checkpoint.once(month, partial(merge_month, snapshots, lake, month))


def read_current_stints(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read each stint's typed player columns and the first and last month it appeared in."""
    path = lake.silver_table(TABLE)
    if Location(spark, path).partition_values("season"):
        return scan_dataset(spark, path, PLAYERS)
    month_columns = dict.fromkeys(["first_month", "last_month"], lit(""))
    return create_local_relation(spark, [], PLAYERS.schema).withColumns(month_columns)


def _deduplicate_stints(rows: DataFrame) -> DataFrame:
    """Keep each stint's most complete row from its latest month; other columns break ties."""
    order_by = ["last_month", *DEDUP_ORDER]
    tiebreakers = rows.drop(*PLAYERS.key, *order_by, "first_month").columns
    return (
        rows.groupBy(*PLAYERS.key)
        .agg(
            F.max(struct(*order_by, *map(quoted, tiebreakers))).alias("row"),
            F.min("first_month").alias("first_month"),
        )
        .select(*PLAYERS.key, "first_month", "row.*")
        .selectExpr(*map(quoted, rows.columns))
    )
