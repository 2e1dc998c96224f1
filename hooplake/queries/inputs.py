"""Shared query inputs, as DataFrames and as SQL CTEs.

``data_dir`` holds a Parquet file or folder ``<table>.parquet`` for each of ``player_totals`` and
``team_seasons`` (monthly Silver snapshots), ``game_reports``, ``bronze_files``, ``source_archives``
and ``lake_objects``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from hooplake.operators.filters import filter_month, season_range
from hooplake.plans.gold import get_publishable_stints, build_team_gold
from hooplake.schemas import COMBINED_MARKERS, PLAYERS, TEAM_CODES, TEAMS, Dataset
from hooplake.sources.readers import scan_parquet

# Seasons covered by the queries. The last one is still in progress.
SEASONS = season_range(2016, 2026)
LAST_FULL_SEASON = SEASONS[-2]


def path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return scan_parquet(spark, path(data_dir, table_name))


def read_latest_snapshot(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the latest monthly snapshot of a Silver table without casting its columns."""
    return filter_month(table(spark, data_dir, table_name)).drop("ingest_date")


def load_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold stints from the latest snapshot, without the trade flag."""
    return get_publishable_stints(
        read_latest_snapshot(spark, data_dir, "player_totals"), SEASONS
    )


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_team_gold(
        read_latest_snapshot(spark, data_dir, "team_seasons"), SEASONS
    )


def load_game_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "game_reports")


def sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def sql_cast(text: str, sql_type: str) -> str:
    """Build SQL that casts ``text`` to double, int or boolean using the library's casting rules."""
    number_pattern = r"[-+]?(\d+\.?\d*|\.\d+)"
    double_expr = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    normalized_expr = f"lower(trim({text}, ' '))"
    return {
        "string": text,
        "double": rf"""CASE WHEN regexp_full_match({text}, ' *{number_pattern}([eE][-+]?\d+)? *')
            AND isfinite({double_expr}) THEN {double_expr} END""",
        "int": f"""CASE WHEN regexp_full_match({text}, ' *{number_pattern} *')
            THEN TRY_CAST(trunc({double_expr}) AS INTEGER) END""",
        "boolean": f"""CASE WHEN {normalized_expr} IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN {normalized_expr} IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    }[sql_type]


def sql_column(field: StructField, text: str | None = None) -> str:
    return (
        f"{sql_cast(text or field.name, field.dataType.simpleString())} AS {field.name}"
    )


def sql_ratio(numerator: str, denominator: str) -> str:
    non_null_filter = (
        f"FILTER (({numerator}) IS NOT NULL AND ({denominator}) IS NOT NULL)"
    )
    return f"sum({numerator}) {non_null_filter} / nullif(sum({denominator}) {non_null_filter}, 0)"


def sql_latest_snapshot(table_name: str) -> str:
    return f"""(SELECT * EXCLUDE (ingest_date) FROM {table_name}
        WHERE ingest_date = (SELECT max(ingest_date) FROM {table_name}))"""


def sql_schema_check(table_name: str, dataset: Dataset, by: str = "ingest_date") -> str:
    return " UNION ALL ".join(f"""
        SELECT {by}, '{field.name}' AS column_name,
            '{field.dataType.simpleString()}' AS target_type,
            count(*) FILTER (coalesce(trim({field.name}, ' '), '') IN ('', 'NA')) AS missing,
            count({sql_cast(field.name, field.dataType.simpleString())}) AS readable,
            count(*) - missing - readable AS unreadable
        FROM {table_name} GROUP BY {by}
        """ for field in dataset.stat_schema)


def _sql_typed_table(table_name: str, dataset: Dataset) -> str:
    return f"(SELECT * REPLACE ({', '.join(map(sql_column, dataset.stat_schema))}) FROM {table_name})"


IN_SEASONS = f"season BETWEEN {SEASONS[0]} AND {SEASONS[-1]}"
IS_CURRENT_TEAM = f"team IN ({sql_list(TEAM_CODES)})"
IS_COMBINED = f"team IN ({sql_list(COMBINED_MARKERS)})"

PLAYER_CTES = f"""
    typed_players AS {_sql_typed_table("player_totals", PLAYERS)},
    newest_players AS {sql_latest_snapshot("typed_players")},
    monthly_stints AS (
        SELECT *, 1 AS team_count, EXISTS (
            FROM player_totals other
            WHERE other.{IS_COMBINED} AND other.ingest_date = own.ingest_date
                AND other.player_id = own.player_id AND other.season = own.season
        )::INTEGER AS changed_team
        FROM typed_players own WHERE {IN_SEASONS} AND {IS_CURRENT_TEAM}
    ),
    stints AS (
        SELECT * EXCLUDE (ingest_date) FROM monthly_stints
        WHERE ingest_date = (SELECT max(ingest_date) FROM player_totals)
    ),
    known_stints AS (FROM stints WHERE player_id IS NOT NULL)
"""

TEAM_CTES = f"""
    typed_teams AS {_sql_typed_table("team_seasons", TEAMS)},
    teams AS (FROM {sql_latest_snapshot("typed_teams")} WHERE {IN_SEASONS}),
    clubs AS (FROM teams WHERE lg IS NOT NULL AND abbreviation IS NOT NULL)
"""

GAME_CTES = """
    games AS (
        FROM (SELECT DISTINCT ON (game_id) * FROM game_reports ORDER BY game_id, revision DESC)
        WHERE lg IS NOT NULL AND season IS NOT NULL AND game_date IS NOT NULL
            AND home_team <> away_team AND home_pts <> away_pts
    ),
    sides AS (
        SELECT *, own > other AS won FROM (
            SELECT game_id, lg, season, game_date, possessions,
                home_team AS team, home_pts::BIGINT AS own, away_pts AS other, true AS at_home
            FROM games
            UNION ALL
            SELECT game_id, lg, season, game_date, possessions, away_team, away_pts, home_pts, false
            FROM games
        )
    )
"""
