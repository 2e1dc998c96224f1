"""Readers for stored tables and raw files."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructField, StructType

from hooplake.functions.casts import quoted
from hooplake.operators.cleansing import deduplicate, enforce_schema
from hooplake.operators.filters import filter_month, lookup_rows, latest_month
from hooplake.operators.quality import QualityError
from hooplake.schemas import PLAYERS, Dataset
from hooplake.sources.changelog import ChangeLog
from hooplake.sources.lake import Lake, month_folder
from hooplake.sources.storage import (
    Location,
    escape_path_segment,
    create_local_relation,
)
from hooplake.sources.stored_schema import IN_FULL, read_stored_schema


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder.

    An explicit ``schema`` sets the column types and order, including partition columns, and
    allows a table with no files to be read as an empty DataFrame.
    """
    if schema is None:
        return spark.read.parquet(path)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def scan_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    exists = Location(spark, path).exists()
    return (
        scan_parquet(spark, path, schema)
        if exists
        else create_local_relation(spark, [], schema)
    )


def open_snapshot_changelog(spark: SparkSession, path: str) -> ChangeLog:
    """Open a streamed Silver player snapshot's changelog, which tracks each row's file and line."""
    schema = (
        StructType(list(PLAYERS.schema))
        .add("file_id", "long")
        .add("line_no", "integer")
    )
    keep_latest = partial(deduplicate, keys=PLAYERS.key, prefer=["file_id", "line_no"])
    return ChangeLog(spark, path, schema, keep_latest)


def scan_dataset(
    spark: SparkSession, path: str, dataset: Dataset, subpath: str = ""
) -> DataFrame:
    """Read a stored dataset or one ``subpath`` of it, with schema columns first and extras last."""
    if (changelog := open_snapshot_changelog(spark, path)).exists():
        return changelog.current().select(*dataset.schema.names)
    reader = spark.read.option("basePath", path) if subpath else spark.read
    if schema := read_stored_schema(spark, path):
        reader = reader.schema(schema)
    no_files_error = QualityError(f"no Parquet file of {dataset.name} below {path}")
    if not Location(spark, path).exists():
        raise no_files_error
    try:
        df = reader.parquet(path + subpath)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise no_files_error from error
        raise
    if dict(df.dtypes).get("team", "string") != "string":
        # If all team codes look numeric, partition type inference would turn 007 into 7.
        team_field = StructField("team", StringType())
        fields = [team_field if field.name == "team" else field for field in df.schema]
        df = reader.schema(StructType(fields)).parquet(path + subpath)
    for name in dataset.partition_by:
        if name + IN_FULL in df.columns:
            df = df.withColumn(name, coalesce(name + IN_FULL, name)).drop(
                name + IN_FULL
            )
    schema_columns = [name for name in dataset.schema.names if name in df.columns]
    extra_columns = [name for name in df.columns if name not in schema_columns]
    return df.selectExpr(*map(quoted, schema_columns + extra_columns))


def scan_partition(
    spark: SparkSession, path: str, dataset: Dataset, **keys: object
) -> DataFrame:
    """Read one partition of a Gold table, such as ``season=2016`` or ``season=2016, team="BOS"``.

    Only that partition's folders are listed and read, and the partition columns stay in the
    result. Returns an empty DataFrame if the partition does not exist.
    """
    if not set(keys) <= set(dataset.partition_by):
        raise ValueError(
            f"{dataset.name} is partitioned by {', '.join(dataset.partition_by)} only"
        )
    subpath = ""
    for column in dataset.partition_by:
        child_subpath = f"{subpath}/{column}={escape_path_segment(keys.get(column))}"
        if (
            keys.get(column) is None
            or not Location(spark, path + child_subpath).exists()
        ):
            break
        subpath = child_subpath
    return lookup_rows(scan_dataset(spark, path, dataset, subpath), **keys)


def scan_snapshot(
    spark: SparkSession, path: str, month: str | None, dataset: Dataset
) -> DataFrame:
    """Read a full monthly Silver snapshot, using the latest month if ``month`` is None.

    ``path`` can be a Silver root with ``ingest_date=YYYY-MM/<dataset>`` folders, a table with an
    ``ingest_date`` column, or the file or folder of a single snapshot.
    """
    return scan_snapshot_with_month(spark, path, month, dataset)[1]


def scan_snapshot_with_month(
    spark: SparkSession, path: str, month: str | None, dataset: Dataset
) -> tuple[str | None, DataFrame]:
    """Return the resolved month (None if unknown) and the result of ``scan_snapshot``."""
    if months := _list_snapshot_months(spark, path, dataset):
        month = max(months) if month is None else month
        return month, scan_dataset(
            spark, f"{path}/{month_folder(month)}/{dataset.name}", dataset
        )
    df = scan_dataset(spark, path, dataset)
    if "ingest_date" not in df.columns:
        return month, df
    month = latest_month(df) if month is None else month
    return month, filter_month(df, month).drop("ingest_date")


def _list_snapshot_months(
    spark: SparkSession, silver_root: str, dataset: Dataset
) -> list[str]:
    root = Location(spark, silver_root)
    months = root.partition_values("ingest_date")
    return [m for m in months if (root / f"{month_folder(m)}/{dataset.name}").exists()]


def scan_all_snapshots(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Union all monthly Silver snapshots of a dataset, adding an ``ingest_date`` column."""
    snapshots = create_local_relation(spark, [], dataset.schema).withColumn(
        "ingest_date", lit("")
    )
    for month in _list_snapshot_months(spark, lake.silver, dataset):
        snapshot = scan_dataset(spark, lake.snapshot(month, dataset.name), dataset)
        typed_df = enforce_schema(snapshot, dataset.schema)
        snapshots = snapshots.union(typed_df.select(*dataset.schema.names, lit(month)))
    return snapshots


def scan_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a common header as strings, treating ``NA`` and empty fields as null.

    Large files are split across tasks unless ``multi_line`` allows line breaks inside quotes. A
    mismatched header fails the scan instead of being mapped by position; use
    ``raw_files.parse_csv_files`` for files with varying headers.
    """
    df = spark.read.csv(
        path,
        header=True,
        nullValue="NA",
        escape='"',
        enforceSchema=False,
        multiLine=multi_line,
    )
    return df.replace("", None)


def scan_json(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read JSON Lines or multiline JSON documents. Fields with the wrong type become null."""
    return spark.read.json(path, schema=schema, multiLine=multi_line)
