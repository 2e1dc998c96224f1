"""Publish the aggregated Gold tables used by dashboards. Each job returns the stored data."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from hooplake import schemas
from hooplake.analytics import games, players
from hooplake.operators.quality import require_rows, require_schema
from hooplake.schemas import PLAYERS, TEAMS, Dataset
from hooplake.session import run_concurrently
from hooplake.sources.lake import Lake
from hooplake.sources.readers import scan_dataset, scan_parquet
from hooplake.sources.storage import cached
from hooplake.sources.stored_schema import record_schema
from hooplake.sources.writers import overwrite_partitions, replace_table


def refresh_reports(
    lake: Lake, game_reports: DataFrame, seasons: range
) -> dict[str, DataFrame]:
    """Rebuild all five reporting tables from the stored Gold tables and ``game_reports``.

    All tables are validated before any is written, and each is replaced in full, so an interrupted
    job is safe to rerun. Each table is also registered as a temporary view with the same name.
    """
    spark = game_reports.sparkSession
    stints, teams = (
        scan_dataset(spark, lake.gold(dataset.name), dataset)
        for dataset in (PLAYERS, TEAMS)
    )
    tables = [
        (schemas.PLAYER_DIMENSION, players.player_dimension(stints)),
        (schemas.SEASON_AVERAGES, players.player_season_averages(stints)),
        (schemas.CAREER_STATS, players.player_career_stats(stints)),
        (schemas.SHOOTING_PERCENTAGES, players.season_and_career_shooting(stints)),
        (
            schemas.TEAM_PERFORMANCE,
            games.team_performance(game_reports, teams, seasons),
        ),
    ]

    def validate_table(report: Dataset, table: DataFrame) -> int:
        require_schema(table, report.schema)
        return require_rows(table, name=report.name)

    with ExitStack() as stack:
        tables = [
            (report, stack.enter_context(cached(table))) for report, table in tables
        ]
        counts = run_concurrently(
            spark, *[partial(validate_table, *args) for args in tables]
        )
        writes = [
            partial(_replace, *args, lake, count) for args, count in zip(tables, counts)
        ]
        stored = dict(
            zip([report.name for report, _ in tables], run_concurrently(spark, *writes))
        )
    for name, table in stored.items():
        table.createOrReplaceTempView(name)
    return stored


def publish_season_averages(stints: DataFrame, lake: Lake) -> DataFrame:
    """Replace the table of per-game averages by player and season."""
    return _replace(
        schemas.SEASON_AVERAGES, players.player_season_averages(stints), lake
    )


def publish_player_dimension(stints: DataFrame, lake: Lake) -> DataFrame:
    """Replace the player dimension."""
    return _replace(schemas.PLAYER_DIMENSION, players.player_dimension(stints), lake)


def publish_career_stats(stints: DataFrame, lake: Lake) -> DataFrame:
    """Replace the career table, or fail without writing if no stint belongs to a known player."""
    require_rows(
        players.filter_identified_stints(stints), name=schemas.CAREER_STATS.name
    )
    return _replace(schemas.CAREER_STATS, players.player_career_stats(stints), lake)


def publish_team_performance(
    game_reports: DataFrame, teams: DataFrame, lake: Lake, seasons: range
) -> DataFrame:
    """Overwrite the team performance partitions for seasons with games; fail if there are none."""
    report = schemas.TEAM_PERFORMANCE
    spark = game_reports.sparkSession
    path = lake.gold(report.name)
    with cached(games.team_performance(game_reports, teams, seasons)) as performance:
        row_count = require_rows(performance, name=report.name)
        record_schema(spark, path, performance.schema)
        overwrite_partitions(performance, path, report.partition_by, row_count)
    return scan_parquet(spark, path, performance.schema)


def _replace(
    report: Dataset, table: DataFrame, lake: Lake, rows: int | None = None
) -> DataFrame:
    replace_table(table, lake.gold(report.name), report.partition_by, rows)
    return scan_parquet(table.sparkSession, lake.gold(report.name), table.schema)
