"""Per-possession player stats, which remove the bias towards fast-paced clubs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from hooplake.analytics.games import CLUB_SEASON, key_by_club_season
from hooplake.analytics.players import HEADLINE_STATS
from hooplake.operators.cleansing import drop_missing
from hooplake.operators.joins import join_lookup
from hooplake.operators.trades import PLAYER_SEASON

# The share of free throws that end a play (Kubatko, Oliver, Pelton and Rosenbaum, 2007).
_PLAYS_PER_FREE_THROW = 0.44
_PLAYERS_ON_COURT = 5


def _plays(suffix: str = "") -> Column:
    shots, free_throws, turnovers = (
        col(stat + suffix) for stat in ("fga", "fta", "tov")
    )
    return shots + _PLAYS_PER_FREE_THROW * free_throws + turnovers


def pace_adjusted_stats(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute stats per 100 possessions and ``usage`` (share of club plays) per player and season.

    A stint's possessions are estimated from its minutes and its club's pace. Only stints with
    positive minutes, all required stats and a known club pace are included.
    """

    def avg_per_minute(per_game: Column) -> Column:
        return avg(_PLAYERS_ON_COURT * per_game / col("mp_per_game"))

    club_plays = _plays("_per_game")
    club_rates = (
        key_by_club_season(teams)
        .filter(club_plays.isNotNull() & (col("pace") > 0) & (col("mp_per_game") > 0))
        .groupBy(*CLUB_SEASON)
        .agg(
            avg_per_minute(col("pace")).alias("tempo"),
            avg_per_minute(club_plays).alias("play_rate"),
        )
    )
    stints_with_minutes = stints.filter(col("mp") > 0).withColumn("plays", _plays())
    complete_stints = drop_missing(
        stints_with_minutes, ["player_id", "plays", *HEADLINE_STATS]
    )
    possessions = F.sum(col("mp") * col("tempo"))
    return (
        join_lookup(complete_stints, club_rates, CLUB_SEASON, "inner")
        .groupBy(*PLAYER_SEASON)
        .agg(
            count("*").alias("stints"),
            possessions.alias("possessions"),
            *[
                try_divide(100 * F.sum(stat), possessions).alias(f"{stat}_per_100")
                for stat in HEADLINE_STATS
            ],
            try_divide(F.sum("plays"), F.sum(col("mp") * col("play_rate"))).alias(
                "usage"
            ),
        )
    )
