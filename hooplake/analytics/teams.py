"""Team ratings and trends computed from Gold teams.

Leagues reuse team codes, so a club is keyed by league and code. League average rows have no code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    count_distinct,
    desc,
    try_divide,
)

from hooplake.functions.measures import paired_sum, ratio_of_sums
from hooplake.operators.cleansing import drop_missing
from hooplake.operators.distribution import exact_median
from hooplake.operators.filters import distinct_values
from hooplake.operators.joins import join_lookup
from hooplake.operators.sequences import win_loss_streaks

CLUB = ("lg", "abbreviation")


def team_ratings(teams: DataFrame, by: Sequence[str] = CLUB) -> DataFrame:
    """Compute win-loss records and offensive, defensive and net ratings weighted by games."""
    wins = paired_sum("w", "l")
    losses = paired_sum("l", "w")
    off_rating = ratio_of_sums("o_rtg * g", "g")
    def_rating = ratio_of_sums("d_rtg * g", "g")
    return (
        drop_missing(teams, by)
        .groupBy(*by)
        .agg(
            count_distinct("season").alias("seasons"),
            wins.alias("w"),
            losses.alias("l"),
            try_divide(wins, wins + losses).alias("win_percent"),
            off_rating.alias("o_rtg"),
            def_rating.alias("d_rtg"),
            (off_rating - def_rating).alias("net_rtg"),
        )
    )


def team_scoring_trend(teams: DataFrame, last_n: int = 10) -> DataFrame:
    """Return each club's points per game for the latest ``last_n`` seasons in the table."""
    recent_seasons = (
        distinct_values(teams, "season").orderBy(desc("season")).limit(last_n)
    )
    return (
        drop_missing(teams, CLUB)
        .join(broadcast(recent_seasons), "season", "left_semi")
        .groupBy(*CLUB, "season")
        .agg(F.max("team").alias("team"), avg("pts_per_game").alias("pts_per_game"))
    )


def winning_season_streaks(teams: DataFrame) -> DataFrame:
    """Find each club's winning and non-winning season streaks, skipping seasons with no record."""
    seasons = (
        drop_missing(teams, CLUB)
        .groupBy(*CLUB, "season")
        .agg((paired_sum("w", "l") > paired_sum("l", "w")).alias("winning"))
    )
    streaks = win_loss_streaks(seasons, CLUB, ["season"], "winning", splitting=None)
    return streaks.selectExpr(
        *CLUB,
        "start AS first_season",
        "end AS last_season",
        "winning",
        "length AS seasons",
    )


def playoff_team_profile(teams: DataFrame) -> DataFrame:
    """Compute summary stats for playoff and non-playoff teams in each season."""
    clubs = drop_missing(teams, ["abbreviation"])
    by = ["season", "playoffs"]
    means = [
        avg(s).alias(s) for s in ("o_rtg", "d_rtg", "pace", "x3p_ar", "pts_per_game")
    ]
    profile = clubs.groupBy(*by).agg(count("*").alias("team_rows"), *means)
    return join_lookup(profile, exact_median(clubs, by, "n_rtg", "median_n_rtg"), by)
