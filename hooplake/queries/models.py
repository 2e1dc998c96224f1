"""Rating and ML model queries. They have no SQL equivalent, so tests verify them by brute force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hooplake.models import elo, positions, schedule, scoring, styles, winning
from hooplake.queries import inputs
from hooplake.queries.inputs import LAST_FULL_SEASON, SEASONS


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating and win probability for every game."""
    return elo.elo_ratings(inputs.load_game_reports(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring margin per season, adjusted for strength of schedule."""
    return schedule.opponent_adjusted_ratings(inputs.load_game_reports(spark, data_dir))


def four_factor_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much shooting, turnovers, rebounding and free throws contribute to winning."""
    return winning.four_factor_win_model(inputs.load_teams(spark, data_dir))


def playoff_probability(
    spark: SparkSession, data_dir: str, last_training_season: int = 2023
) -> DataFrame:
    """Predict each team's playoff probability for recent and in-progress seasons."""
    return winning.playoff_probability(
        inputs.load_teams(spark, data_dir), last_training_season
    )


def similar_players(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each established player's ``k`` nearest neighbors by career statistics."""
    return styles.similar_players(inputs.load_stints(spark, data_dir), k)


def player_archetypes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster established players into ``k`` playing styles by their per-minute statistics."""
    return styles.player_archetypes(inputs.load_stints(spark, data_dir), k)


def next_season_scoring_forecast(
    spark: SparkSession, data_dir: str, season: int = SEASONS[-1]
) -> DataFrame:
    """Forecast each player's points per game for the coming season from historical career data."""
    return scoring.scoring_forecast(inputs.load_stints(spark, data_dir), season)


def position_imputation(
    spark: SparkSession, data_dir: str, check_season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Predict positions for stints without a valid position and for a holdout season."""
    return positions.impute_positions(inputs.load_stints(spark, data_dir), check_season)
