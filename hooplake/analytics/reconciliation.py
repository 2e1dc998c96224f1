"""Reconciliation checks between datasets that report the same statistics.

Both sides are aggregated to one row per key before joining, so duplicates cannot cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide, when

from hooplake.analytics.audits import SHOOTING_PERCENT_TOLERANCE
from hooplake.analytics.games import (
    CLUB_SEASON,
    key_by_club_season,
    club_games,
    played_games,
)
from hooplake.functions.measures import all_present
from hooplake.operators.cleansing import cast_player_columns, drop_missing
from hooplake.operators.filters import filter_season_range
from hooplake.operators.trades import PLAYER_SEASON, extract_team_count
from hooplake.schemas import COMBINED_MARKERS, PLAYERS


def reconcile_trade_totals(snapshot: DataFrame) -> DataFrame:
    """Reconcile each traded player's combined row with their stints. Gold keeps only the stints."""
    is_combined = col("team").isin(*COMBINED_MARKERS)
    per_team = (
        cast_player_columns(drop_missing(snapshot, PLAYERS.key))
        .groupBy(*PLAYERS.key)
        .agg(when(is_combined, F.max("pts")).otherwise(F.sum("pts")).alias("pts"))
    )
    declared_teams = col("declared_teams")
    stint_teams = col("stint_teams")
    pts_diff = F.abs(col("combined_pts") - col("stint_pts"))
    status = (
        when(declared_teams.isNull(), "no_combined_row")
        .when(declared_teams != stint_teams, "team_count_differs")
        .when(pts_diff.isNull(), "points_unknown")
        .when(pts_diff > SHOOTING_PERCENT_TOLERANCE, "points_differ")
        .otherwise("ok")
    )
    return (
        extract_team_count(per_team)
        .groupBy(*PLAYER_SEASON)
        .agg(
            F.max(when(is_combined, col("team_count"))).alias("declared_teams"),
            count_if(~is_combined).alias("stint_teams"),
            F.max(when(is_combined, col("pts"))).alias("combined_pts"),
            F.sum(when(~is_combined, col("pts"))).alias("stint_pts"),
        )
        .filter(declared_teams.isNotNull() | (stint_teams > 1))
        .withColumn("status", status)
    )


def reconcile_team_points(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Compare each club's points with its players' total to detect missing or duplicate stints."""
    player_totals = (
        drop_missing(stints, ["lg"])
        .groupBy(*CLUB_SEASON)
        .agg(count("*").alias("stints"), F.sum("pts").alias("player_pts"))
    )
    club_totals = (
        key_by_club_season(teams)
        .groupBy(*CLUB_SEASON)
        .agg(
            count("*").alias("team_rows"),
            F.max(expr("pts_per_game * g")).alias("team_pts"),
        )
    )
    return (
        player_totals.join(club_totals, list(CLUB_SEASON), "full")
        .fillna(0, ["stints", "team_rows"])
        .select(*CLUB_SEASON, "stints", "team_rows", "player_pts", "team_pts")
        .withColumn("coverage", try_divide("player_pts", "team_pts"))
    )


def reconcile_team_records(
    teams: DataFrame, reports: DataFrame, seasons: range
) -> DataFrame:
    """Return clubs whose published wins and losses do not match the game feed, with the reason."""
    published_records = (
        key_by_club_season(teams)
        .groupBy(*CLUB_SEASON)
        .agg(F.max("w").alias("published_w"), F.max("l").alias("published_l"))
        .withColumn("listed", lit(True))
    )
    feed_records = (
        club_games(filter_season_range(played_games(reports), seasons[0], seasons[-1]))
        .groupBy(*CLUB_SEASON)
        .agg(count_if("won").alias("game_w"), count_if(~col("won")).alias("game_l"))
    )
    problem = (
        when(col("listed").isNull(), "no_team_row")
        .when(col("game_w").isNull(), "no_games")
        .when(~all_present("published_w", "published_l"), "record_unknown")
        .when(expr("published_w != game_w OR published_l != game_l"), "record_differs")
    )
    joined = published_records.join(feed_records, list(CLUB_SEASON), "full").withColumn(
        "problem", problem
    )
    return (
        drop_missing(joined, ["problem"]).fillna(0, ["game_w", "game_l"]).drop("listed")
    )
