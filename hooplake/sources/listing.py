"""Queries over object listings: Silver inventory, latest files and the refresh backlog.

A listing has one row per object: ``object_key``, ``last_modified`` and ``size_bytes``. It comes
from ``list_files``, or from an object store inventory report when there are too many files to list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    regexp_extract,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from hooplake.operators.quality import QualityError
from hooplake.schemas import PLAYERS, TEAMS
from hooplake.sources.storage import Location, create_local_relation

PARQUET = ".parquet"
SILVER_FOLDER_COLUMNS = ("feed", "ingest_date", "dataset")
_MONTH = r"ingest_date=(\d{4}-\d\d)"
_DATASET = f"({PLAYERS.name}|{TEAMS.name})"
_BRONZE_KEY_PATTERN = rf"(?s)\A([^/]+)/bronze/stats/{_MONTH}/."
_SILVER_KEY_PATTERN = rf"\A([^/]+)/silver/{_MONTH}/{_DATASET}/"
_GOLD_KEY_PATTERN = rf"\A([^/]+)/gold/{_DATASET}/season=(\d{{4}})/"


def list_files(spark: SparkSession, prefix: str, suffix: str = PARQUET) -> DataFrame:
    """List all files under ``prefix`` that end in ``suffix``, without opening them.

    Raises ``QualityError`` if there are none.
    """
    files = [
        file for file in Location(spark, prefix).walk() if file.key.endswith(suffix)
    ]
    if not files:
        raise QualityError(f"no {suffix} file below {prefix}")
    return create_local_relation(
        spark, files, "object_key STRING, last_modified TIMESTAMP, size_bytes LONG"
    )


def latest_file(
    listing_df: DataFrame, by: Sequence[str] = (), suffix: str = PARQUET
) -> DataFrame:
    """Return the most recently modified file ending in ``suffix`` for each group.

    Ties are broken by the smallest object key.
    """
    age = -unix_micros("last_modified")
    latest = F.min(
        struct(age.alias("age"), "object_key", "last_modified", "size_bytes")
    )
    return (
        listing_df.filter(col("object_key").endswith(suffix))
        .groupBy(*by)
        .agg(latest.alias("file"))
        .filter(col("file").isNotNull())
        .select(*by, "file.object_key", "file.last_modified", "file.size_bytes")
    )


def latest_file_in(listing_df: DataFrame, folder: str) -> str:
    """Return the key of a folder's latest Parquet file, or raise ``QualityError`` if it has none."""
    folder_df = listing_df.filter(
        col("object_key").startswith(f"{folder.rstrip('/')}/")
    )
    latest = latest_file(folder_df).first()
    if latest is None:
        raise QualityError(f"no {PARQUET} file below {folder}")
    return latest.object_key


def filter_silver_objects(listing_df: DataFrame) -> DataFrame:
    """Return the objects in monthly Silver folders, with their feed, month and dataset."""
    return _parse_object_keys(listing_df, _SILVER_KEY_PATTERN, SILVER_FOLDER_COLUMNS)


def _parse_object_keys(
    listing_df: DataFrame, pattern: str, columns: Sequence[str]
) -> DataFrame:
    parsed_columns = {
        name: regexp_extract("object_key", pattern, n)
        for n, name in enumerate(columns, 1)
    }
    return listing_df.filter(col("object_key").rlike(pattern)).withColumns(
        parsed_columns
    )


def build_silver_inventory(listing_df: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes for each Silver folder.

    A folder that is not ``ready`` would cause a Gold refresh to fail.
    """
    is_parquet = col("object_key").endswith(PARQUET)
    return (
        filter_silver_objects(listing_df)
        .groupBy(*SILVER_FOLDER_COLUMNS)
        .agg(
            count_if(is_parquet).alias("parquet_files"),
            count_if(~is_parquet).alias("other_files"),
            F.sum(when(is_parquet, col("size_bytes")).otherwise(0)).alias(
                "parquet_bytes"
            ),
            count_if(is_parquet & (col("size_bytes") == 0)).alias("empty_files"),
            bool_or(is_parquet).alias("ready"),
        )
    )


def get_refresh_backlog(listing_df: DataFrame, seasons: range) -> DataFrame:
    """Return the pending pipeline step for each feed, ingested month and dataset.

    The next step is ``clean`` if Silver is missing or older than Bronze. Otherwise, for a feed's
    latest month, it is ``publish`` if any of the seasons is missing from Gold or older than
    Silver; ``stale_seasons`` then counts those seasons.
    """

    def get_last_modified(
        files_df: DataFrame, pattern: str, group_columns: Sequence[str], alias: str
    ) -> DataFrame:
        last_modified = F.max("last_modified").alias(alias)
        return (
            _parse_object_keys(files_df, pattern, group_columns)
            .groupBy(*group_columns)
            .agg(last_modified)
        )

    parquet_files_df = listing_df.filter(col("object_key").endswith(PARQUET))
    bronze_df = get_last_modified(
        listing_df, _BRONZE_KEY_PATTERN, ["feed", "ingest_date"], "landed_at"
    )
    silver_df = get_last_modified(
        parquet_files_df, _SILVER_KEY_PATTERN, SILVER_FOLDER_COLUMNS, "cleaned_at"
    )
    gold_df = (
        get_last_modified(
            parquet_files_df,
            _GOLD_KEY_PATTERN,
            ["feed", "dataset", "season"],
            "published_at",
        )
        .filter(col("season").try_cast("int").between(seasons[0], seasons[-1]))
        .groupBy("feed", "dataset")
        .agg(collect_list("published_at").alias("published"))
    )
    is_latest_month = col("ingest_date") == F.max("ingest_date").over(
        Window.partitionBy("feed")
    )
    fresh_count = array_size(F.filter("published", lambda ts: ts >= col("cleaned_at")))
    stale_count = len(seasons) - zeroifnull(fresh_count).cast("bigint")
    next_step = (
        when(
            col("cleaned_at").isNull() | (col("cleaned_at") < col("landed_at")), "clean"
        )
        .when(col("newest") & (stale_count > 0), "publish")
        .otherwise("none")
    )
    return (
        bronze_df.withColumn("newest", is_latest_month)
        .withColumn("dataset", explode(lit([PLAYERS.name, TEAMS.name])))
        .join(silver_df, list(SILVER_FOLDER_COLUMNS), "left")
        .join(gold_df, ["feed", "dataset"], "left")
        .select(
            *SILVER_FOLDER_COLUMNS,
            "landed_at",
            "cleaned_at",
            next_step.alias("next_step"),
            when(next_step == "publish", stale_count)
            .otherwise(0)
            .alias("stale_seasons"),
        )
    )
