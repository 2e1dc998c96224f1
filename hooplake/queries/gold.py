"""Queries that publish the Gold tables and read them back."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from hooplake.operators.quality import control_totals, row_counts
from hooplake.plans import current_stints, gold, marts, refresh
from hooplake.queries import inputs, players, teams
from hooplake.queries.inputs import LAST_FULL_SEASON, PLAYER_CTES, SEASONS, TEAM_CTES
from hooplake.schemas import PLAYERS, TEAMS, Dataset
from hooplake.session import run_concurrently
from hooplake.sources.catalog import query_gold
from hooplake.sources.lake import Lake
from hooplake.sources.readers import scan_dataset, scan_partition

_SILVER_TABLES = {PLAYERS.name: "player_totals", TEAMS.name: "team_seasons"}


def _publish_to_temp_lake(
    spark: SparkSession, data_dir: str, dataset: Dataset, season: int | None
) -> str:
    """Publish one season (all if ``None``) to a temporary lake and return the Gold table path."""
    silver_path = inputs.path(data_dir, _SILVER_TABLES[dataset.name])
    gold_path = Lake.temporary(spark).gold(dataset.name)
    if season is None:
        gold.backfill_gold(
            spark, dataset, silver_path, gold_path, None, SEASONS[0], SEASONS[-1]
        )
    else:
        gold.publish_season(spark, dataset, season, silver_path, gold_path)
    return gold_path


def _read_latest_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        inputs.read_latest_snapshot(spark, data_dir, name)
        for name in _SILVER_TABLES.values()
    ]


def _read_gold(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    return scan_dataset(spark, lake.gold(dataset.name), dataset)


def player_gold_season(
    spark: SparkSession, data_dir: str, season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Publish one season of player stints, excluding combined rows and flagging trades."""
    return scan_dataset(
        spark, _publish_to_temp_lake(spark, data_dir, PLAYERS, season), PLAYERS
    )


PLAYER_GOLD_SEASON_SQL = (
    f"WITH {PLAYER_CTES} FROM stints WHERE season = {LAST_FULL_SEASON}"
)


def team_gold_season(
    spark: SparkSession, data_dir: str, season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Publish one season of teams with typed statistics."""
    return scan_dataset(
        spark, _publish_to_temp_lake(spark, data_dir, TEAMS, season), TEAMS
    )


TEAM_GOLD_SEASON_SQL = f"WITH {TEAM_CTES} FROM teams WHERE season = {LAST_FULL_SEASON}"


def player_gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every season of the Gold player table from the latest snapshot."""
    return scan_dataset(
        spark, _publish_to_temp_lake(spark, data_dir, PLAYERS, None), PLAYERS
    )


PLAYER_GOLD_BACKFILL_SQL = f"WITH {PLAYER_CTES} FROM stints"


def team_gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every season of the Gold team table from the latest snapshot."""
    return scan_dataset(
        spark, _publish_to_temp_lake(spark, data_dir, TEAMS, None), TEAMS
    )


TEAM_GOLD_BACKFILL_SQL = f"WITH {TEAM_CTES} FROM teams"


def gold_partition_read(
    spark: SparkSession, data_dir: str, season: int = 2016, team: str | None = "BOS"
) -> DataFrame:
    """Publish the Gold player table and read one season or season/team partition."""
    gold_path = _publish_to_temp_lake(spark, data_dir, PLAYERS, None)
    return scan_partition(spark, gold_path, PLAYERS, season=season, team=team)


GOLD_PARTITION_READ_SQL = (
    f"WITH {PLAYER_CTES} FROM stints WHERE season = 2016 AND team = 'BOS'"
)


def gold_refresh_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 2020
) -> DataFrame:
    """Interrupt and resume a refresh of both Gold tables, then return control totals per season."""
    lake = Lake.temporary(spark)
    refresh_args = (*_read_latest_snapshots(spark, data_dir), lake, SEASONS)
    refresh_kwargs = {"run_id": "restart-drill", "seasons_per_step": 5}
    for written_seasons in refresh.refresh_gold_stepwise(
        *refresh_args, **refresh_kwargs
    ):
        if stop_after in written_seasons:
            break
    refresh.refresh_gold(*refresh_args, **refresh_kwargs)

    def aggregate_by_season(
        dataset: Dataset, partition_count: Column, measure_col: str
    ) -> DataFrame:
        return (
            _read_gold(spark, lake, dataset)
            .groupBy(lit(dataset.name).alias("dataset"), "season")
            .agg(
                count("*").alias("row_count"),
                partition_count.cast("bigint").alias("partitions"),
                F.sum(measure_col).cast("double").alias("total"),
            )
        )

    return aggregate_by_season(PLAYERS, count_distinct("team"), "pts").union(
        aggregate_by_season(TEAMS, lit(1), "w")
    )


GOLD_REFRESH_RESTART_SQL = f"""
    WITH {PLAYER_CTES}, {TEAM_CTES}
    SELECT 'playerdata' AS dataset, season, count(*) AS row_count,
        count(DISTINCT team) AS partitions, sum(pts) AS total
    FROM stints GROUP BY season
    UNION ALL
    SELECT 'teamdata', season, count(*), 1, sum(w)::DOUBLE FROM teams GROUP BY season
"""


def monthly_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest month's archives through to Gold and return totals per partition."""
    lake = Lake.temporary(spark)
    archives_df = inputs.table(spark, data_dir, "source_archives")
    refresh.monthly_refresh(archives_df, lake, first=SEASONS[0], last=SEASONS[-1])
    team_counts_df = row_counts(
        _read_gold(spark, lake, TEAMS), ["season", "abbreviation"]
    )
    return (
        _read_gold(spark, lake, PLAYERS)
        .groupBy("season", "team")
        .agg(
            count("*").alias("stints"),
            F.sum("changed_team").alias("traded_stints"),
            F.sum("pts").alias("pts"),
        )
        .join(
            team_counts_df.toDF("season", "team", "club_rows"),
            ["season", "team"],
            "left",
        )
        .fillna(0, ["club_rows"])
    )


def gold_monthly_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshots in order and return each Gold partition's source month and totals."""
    lake = Lake.temporary(spark)
    snapshots_df = inputs.table(spark, data_dir, "player_totals")
    return (
        gold.publish_each_month(snapshots_df, PLAYERS, lake.gold(PLAYERS.name), SEASONS)
        .groupBy("season", "team", "source_month")
        .agg(
            count("*").alias("row_count"),
            F.sum("changed_team").alias("traded_rows"),
            F.sum("pts").alias("pts"),
        )
    )


GOLD_MONTHLY_OVERWRITE_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT season, team, ingest_date AS source_month, count(*) AS row_count,
        sum(changed_team)::BIGINT AS traded_rows, sum(pts) AS pts
    FROM monthly_stints GROUP BY season, team, ingest_date
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY season, team)
"""

PLAYOFF_SCORING_BY_POSITION = """
    SELECT season, pos, count(*) AS stints, count(DISTINCT player_id) AS players, sum(pts) AS pts
    FROM gold_players p
    WHERE EXISTS (
        SELECT 1 FROM gold_teams t
        WHERE t.playoffs AND t.lg = p.lg AND t.season = p.season AND t.abbreviation = p.team
    )
    GROUP BY season, pos
"""

TRADED_SHARE_OF_POINTS = """
    SELECT p.lg, p.season, p.team, t.w, t.l, p.pts,
        p.traded_pts / nullif(p.pts, 0) AS traded_share
    FROM (
        SELECT lg, season, team, sum(pts) AS pts, sum(pts * changed_team) AS traded_pts
        FROM gold_players GROUP BY lg, season, team
    ) p
    JOIN (
        SELECT lg, season, abbreviation, max(w) AS w, max(l) AS l
        FROM gold_teams GROUP BY lg, season, abbreviation
    ) t ON t.lg = p.lg AND t.season = p.season AND t.abbreviation = p.team
"""

GOLD_TABLES = f"""
    {PLAYER_CTES}, {TEAM_CTES}, gold_players AS (FROM stints), gold_teams AS (FROM teams)
"""


def gold_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = TRADED_SHARE_OF_POINTS,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Publish Gold and run ``sql`` on it (default: traded players' share of each team's points)."""
    lake = Lake.temporary(spark)

    def publish(dataset: Dataset) -> None:
        silver_df = inputs.read_latest_snapshot(
            spark, data_dir, _SILVER_TABLES[dataset.name]
        )
        gold.publish_partial(silver_df, dataset, lake.gold(dataset.name), SEASONS)

    run_concurrently(spark, partial(publish, PLAYERS), partial(publish, TEAMS))
    return query_gold(spark, lake, sql, parameters)


GOLD_ADHOC_SQL_SQL = f"WITH {GOLD_TABLES} {TRADED_SHARE_OF_POINTS}"


def gold_catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a dashboard query over both Gold tables: scoring by position on playoff teams."""
    return gold_adhoc_sql(spark, data_dir, PLAYOFF_SCORING_BY_POSITION)


GOLD_CATALOG_SQL_SQL = f"WITH {GOLD_TABLES} {PLAYOFF_SCORING_BY_POSITION}"


# Reporting table -> (season column to group by, measure column to sum, equivalent SQL).
_REPORT_TOTALS = {
    "player_dimension": ("last_season", "name_variants", players.PLAYER_DIMENSION_SQL),
    "player_season_averages": (
        "season",
        "pts_per_game",
        players.PLAYER_SEASON_AVERAGES_SQL,
    ),
    "player_career_stats": ("last_season", "pts", players.PLAYER_CAREER_STATS_SQL),
    "shooting_percentages": (
        "season",
        "e_fg_percent",
        players.SHOOTING_PERCENTAGES_SQL,
    ),
    "team_performance_table": (
        "season",
        "longest_win_streak",
        teams.TEAM_PERFORMANCE_TABLE_SQL,
    ),
}


def gold_reporting_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, rebuild the five reporting tables, and return their control totals by season."""
    lake = Lake.temporary(spark)
    refresh.refresh_gold(*_read_latest_snapshots(spark, data_dir), lake, SEASONS)
    report_tables = marts.refresh_reports(
        lake, inputs.load_game_reports(spark, data_dir), SEASONS
    )
    totals = [
        control_totals(
            report_tables[name],
            [lit(name).alias("table_name"), col(season_col).alias("season")],
            measure_col,
        )
        for name, (season_col, measure_col, _) in _REPORT_TOTALS.items()
    ]
    return reduce(DataFrame.union, totals)


GOLD_REPORTING_REFRESH_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, {season_col} AS season, count(*) AS row_count,
        sum(filled)::BIGINT AS filled_cells, sum({measure_col})::DOUBLE AS total
    FROM (SELECT *, list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS filled FROM ({sql}))
    GROUP BY {season_col}
    """ for name, (season_col, measure_col, sql) in _REPORT_TOTALS.items())


def player_stint_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each monthly snapshot, in order, into the current stints table."""
    lake = Lake.temporary(spark)
    current_stints.merge_new_months(
        inputs.table(spark, data_dir, "player_totals"), lake
    )
    stints_df = current_stints.read_current_stints(spark, lake)
    return stints_df.select(*PLAYERS.key, "g", "mp", "pts", "first_month", "last_month")


PLAYER_STINT_UPSERT_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, season, team, g, mp, pts,
        min(ingest_date) OVER stint AS first_month, ingest_date AS last_month
    FROM typed_players
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND team IS NOT NULL
    WINDOW stint AS (PARTITION BY player_id, season, team)
    QUALIFY 1 = row_number() OVER (stint ORDER BY ingest_date DESC, g DESC, mp DESC, pts DESC)
"""
