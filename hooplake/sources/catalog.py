"""Register Gold datasets as views and catalog tables for dashboards and ad-hoc SQL."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from hooplake.functions.casts import quoted
from hooplake.operators.quality import QualityError
from hooplake.schemas import PLAYERS, REPORTS, TEAMS, Dataset
from hooplake.sources.lake import Lake
from hooplake.sources.readers import scan_dataset, scan_parquet
from hooplake.sources.storage import Location
from hooplake.sources.stored_schema import read_stored_schema

GOLD_TABLES = {"gold_players": PLAYERS, "gold_teams": TEAMS}


def scan_report(spark: SparkSession, lake: Lake, report: Dataset) -> DataFrame | None:
    """Read a reporting table with its stored schema, or return None if it is not published."""
    schema = read_stored_schema(spark, lake.gold(report.name))
    return scan_parquet(spark, lake.gold(report.name), schema) if schema else None


def _iter_tables(
    spark: SparkSession, lake: Lake
) -> Iterator[tuple[str, Dataset, DataFrame]]:
    for name, dataset in GOLD_TABLES.items():
        yield name, dataset, scan_dataset(spark, lake.gold(dataset.name), dataset)
    for report in REPORTS:
        if (report_df := scan_report(spark, lake, report)) is not None:
            yield report.name, report, report_df


def register_views(spark: SparkSession, lake: Lake) -> None:
    """Register the current Gold datasets and reporting tables as temporary views."""
    for report in REPORTS:
        spark.catalog.dropTempView(report.name)
    for name, _, df in _iter_tables(spark, lake):
        df.createOrReplaceTempView(name)


def register_tables(spark: SparkSession, lake: Lake, database: str) -> None:
    """Register the Gold datasets and reports as external tables that other sessions can query.

    Call this again after a refresh to discover new partitions. A table whose location or schema
    has changed is dropped and recreated, leaving its data files untouched. A managed table with
    the same name raises ``QualityError``, because dropping it would delete its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name, dataset, df in _iter_tables(spark, lake):
        table = f"{quoted(database)}.{name}"
        location = Location(spark, lake.gold(dataset.name)).key
        if spark.catalog.tableExists(table):
            metadata = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
            )
            if metadata["type"] != "EXTERNAL":
                raise QualityError(f"{table} exists and is not an external table")
            schema_matches = dict(spark.table(table).dtypes) == dict(df.dtypes)
            if metadata["location"] != location or not schema_matches:
                spark.sql(f"DROP TABLE {table}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(dataset.partition_by)})"
            if dataset.partition_by
            else ""
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({df.schema.toDDL()})
            USING parquet {partition_clause} LOCATION :folder""",
            args={"folder": location},
        )
        if partition_clause:
            spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        spark.catalog.refreshTable(table)


def query_gold(
    spark: SparkSession,
    lake: Lake,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL over ``gold_players``, ``gold_teams`` and the published reporting tables.

    ``parameters`` are bound to ``:name`` markers, so dashboard filter values cannot inject SQL.
    """
    register_views(spark, lake)
    return spark.sql(sql, args=dict(parameters or {}))
