"""Streaming ingestion of archives into Bronze and cleaning of player files into Silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hooplake.operators.filters import filter_month, partition_values
from hooplake.operators.quality import QualityError
from hooplake.plans.bronze import land_archives
from hooplake.plans.silver import csv_lines, quarantine, stage_lines, filter_valid_lines
from hooplake.schemas import PLAYERS
from hooplake.session import run_concurrently
from hooplake.sources.lake import Lake
from hooplake.sources.readers import open_snapshot_changelog
from hooplake.sources.storage import Location
from hooplake.streaming.runner import start_foreach_batch

REJECTED_LINES_TABLE = "streamed_playerdata"


def start_landing(
    archives: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Ingest downloaded archives into Bronze. Late arrivals never overwrite newer files."""
    return start_foreach_batch(archives, _land_batch, lake, "landing", every)


def _land_batch(archives: DataFrame, lake: Lake, _batch: int) -> None:
    land_archives(archives, lake)


def start_cleaning(
    files: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge each player CSV file into the Silver snapshot for its month.

    Each micro-batch appends only its own rows; ``scan_dataset`` and the other Silver readers
    deduplicate on read. A month is managed by either this job or the batch job, and each refuses
    to write to a month managed by the other.
    """
    return start_foreach_batch(files, clean_batch, lake, "cleaning", every)


def clean_batch(files: DataFrame, lake: Lake, batch: int) -> None:
    """Quarantine a micro-batch's invalid lines and append valid ones to their monthly snapshots."""
    spark = files.sparkSession
    with stage_lines(csv_lines(files, PLAYERS)) as lines:
        quarantine_path = f"{lake.quarantine(REJECTED_LINES_TABLE)}/batch={batch}"
        writes = [partial(quarantine, lines, PLAYERS, quarantine_path)]
        for month in partition_values(filter_valid_lines(lines), "ingest_date"):
            path = lake.snapshot(month, PLAYERS.name)
            if Location(spark, path).partition_values("season"):
                raise QualityError(f"{path} is kept by the batch job")
            month_df = filter_month(filter_valid_lines(lines), month)
            writes.append(
                partial(open_snapshot_changelog(spark, path).append, month_df, batch)
            )
        run_concurrently(spark, *writes)
