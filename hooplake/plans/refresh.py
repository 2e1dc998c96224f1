"""Scheduler entry points for refreshing both Gold tables or running the full monthly pipeline."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from hooplake.operators.filters import seasons_until
from hooplake.plans.bronze import land_archives, read_bronze
from hooplake.plans.gold import profile_player_snapshot, require_publishable, write_gold
from hooplake.plans.silver import bronze_to_silver
from hooplake.schemas import CSV_FILE_SPECS, FIRST_SEASON, PLAYERS, TEAMS, Dataset
from hooplake.session import run_concurrently
from hooplake.sources.archives import latest_download_month
from hooplake.sources.lake import Lake, JobCheckpoint
from hooplake.sources.readers import scan_dataset
from hooplake.sources.storage import cached


def refresh_gold_stepwise(
    players: DataFrame,
    teams: DataFrame,
    lake: Lake,
    seasons: range,
    run_id: str | None = None,
    seasons_per_step: int | None = None,
) -> Iterator[range]:
    """Run ``refresh_gold`` in steps, yielding each step's seasons once both tables are written.

    A caller may stop after any step, for instance at the end of a maintenance window.
    """
    spark = players.sparkSession
    checkpoint = JobCheckpoint(
        spark, lake.state(f"refresh/{run_id}") if run_id else None
    )

    def validate_table(
        silver: DataFrame, dataset: Dataset, profile: DataFrame | None
    ) -> int:
        return require_publishable(silver, dataset, seasons, profile)

    def write_step(
        silver: DataFrame,
        dataset: Dataset,
        profile: DataFrame | None,
        row_count: int,
        step: range,
    ) -> None:
        checkpoint.once(
            f"gold-{dataset.name}-{step[0]}-{step[-1]}",
            lambda: write_gold(
                silver, dataset, lake.gold(dataset.name), step, row_count, profile
            ),
        )

    with cached(profile_player_snapshot(players, seasons)) as profile:
        tables = [(players, PLAYERS, profile), (teams, TEAMS, None)]
        counts = run_concurrently(
            spark, *[partial(validate_table, *args) for args in tables]
        )
        step_size = seasons_per_step or len(seasons)
        for start in range(0, len(seasons), step_size):
            step = seasons[start : start + step_size]
            run_concurrently(
                spark,
                *[
                    partial(write_step, *args, count, step)
                    for args, count in zip(tables, counts)
                ],
            )
            yield step


def refresh_gold(
    players: DataFrame,
    teams: DataFrame,
    lake: Lake,
    seasons: range,
    run_id: str | None = None,
    seasons_per_step: int | None = None,
) -> None:
    """Publish the Silver player and team snapshots to Gold concurrently.

    Both tables are fully validated first. If either has an empty season, nothing is written, so
    dashboards never join tables from different months. Seasons are written ``seasons_per_step`` at
    a time, by default all at once. A restart with the same ``run_id`` skips completed steps;
    without a ``run_id`` it rewrites them, which is idempotent.
    """
    for _ in refresh_gold_stepwise(
        players, teams, lake, seasons, run_id, seasons_per_step
    ):
        pass


def monthly_refresh(
    archives: DataFrame,
    lake: Lake,
    month: str | None = None,
    first: int = FIRST_SEASON,
    last: int | None = None,
    run_id: str | None = None,
) -> str:
    """Process one month's downloads through Bronze, Silver and Gold, and return the month.

    ``month`` defaults to that of the latest download and is resolved once for all stages. ``last``
    defaults to that month's year. Each stage reads the previous stage's stored output and is
    idempotent, so the job is safe to rerun after any interruption. A rerun with the same ``run_id``
    skips completed stages.
    """
    spark = archives.sparkSession
    month = month or latest_download_month(archives)
    seasons = seasons_until(month, first, last)
    run_id = run_id and f"{run_id}/{month}"
    checkpoint = JobCheckpoint(
        spark, lake.state(f"refresh/{run_id}") if run_id else None
    )

    def build_silver(dataset: Dataset) -> None:
        file_names = [spec.file_name for spec in CSV_FILE_SPECS[dataset.name]]
        files = read_bronze(spark, lake, month, file_names)
        bronze_to_silver(files, lake, month, dataset, precedence="feed")

    def run_silver_stage(dataset: Dataset) -> DataFrame:
        checkpoint.once(f"silver-{dataset.name}", lambda: build_silver(dataset))
        return scan_dataset(spark, lake.snapshot(month, dataset.name), dataset)

    checkpoint.once("bronze", lambda: land_archives(archives, lake, month))
    players, teams = run_concurrently(
        spark, partial(run_silver_stage, PLAYERS), partial(run_silver_stage, TEAMS)
    )
    refresh_gold(players, teams, lake, seasons, run_id)
    return month
