"""Deduplicate incoming game reports and monitor feed volume, corrections and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from hooplake.functions.dates import utc_date
from hooplake.operators.quality import row_counts
from hooplake.schemas import REPORT_FEED_SCHEMA
from hooplake.sources.changelog import ChangeLog, sum_by_key
from hooplake.sources.lake import Lake
from hooplake.sources.readers import scan_if_present
from hooplake.streaming.runner import start, start_foreach_batch

REPORTS_TABLE = "game_reports"
ARRIVALS_TABLE = "game_report_arrivals"

# A report is late if it is issued more than this many days after the game.
LATE_THRESHOLD_DAYS = 1


def start_intake(
    reports: DataFrame, lake: Lake, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two queries: one appends deduplicated reports to Silver, one counts all arrivals."""
    deduplicated_reports = reports.dropDuplicates(["game_id", "revision"])
    writer = deduplicated_reports.writeStream.format("parquet").option(
        "path", lake.silver_table(REPORTS_TABLE)
    )
    report_dates = reports.select(utc_date("reported_at").alias("report_date"))
    return (
        start(writer, reports.sparkSession, lake, REPORTS_TABLE, every),
        start_foreach_batch(report_dates, _count_arrivals, lake, ARRIVALS_TABLE, every),
    )


def _count_arrivals(days: DataFrame, lake: Lake, batch: int) -> None:
    _open_arrivals_changelog(days.sparkSession, lake).append(
        row_counts(days, ["report_date"]), batch
    )


def _open_arrivals_changelog(spark: SparkSession, lake: Lake) -> ChangeLog:
    schema = "report_date DATE, row_count BIGINT"
    return ChangeLog(
        spark, lake.silver_table(ARRIVALS_TABLE), schema, sum_by_key(["report_date"])
    )


def read_reports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the deduplicated reports from Silver, one row per game and revision."""
    return scan_if_present(spark, lake.silver_table(REPORTS_TABLE), REPORT_FEED_SCHEMA)


def summarize_feed_health(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return feed health metrics per UTC report date.

    Includes counts of reports, duplicates, corrections and late reports, and the maximum delay.
    """
    delay_days = datediff("report_date", "game_date")
    report_metrics = (
        read_reports(spark, lake)
        .withColumn("report_date", utc_date("reported_at"))
        .groupBy("report_date")
        .agg(
            count("*").alias("reports"),
            count_if(col("revision") > 1).alias("corrections"),
            count_if(delay_days > LATE_THRESHOLD_DAYS).alias("late_reports"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    arrival_counts = (
        _open_arrivals_changelog(spark, lake)
        .current()
        .withColumnRenamed("row_count", "arrivals")
    )
    # Clamp at zero: while the queries run, arrival counts may lag stored reports by a micro-batch.
    duplicate_count = greatest(col("arrivals") - col("reports"), lit(0)).alias("copies")
    return report_metrics.join(arrival_counts, "report_date", "left").select(
        "report_date",
        "reports",
        duplicate_count,
        "corrections",
        "late_reports",
        "max_delay_days",
    )
