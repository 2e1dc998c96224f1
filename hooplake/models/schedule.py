"""Scoring margins adjusted for strength of schedule (Massey, 1997).

A club's rating is its mean margin plus the mean rating of its opponents, which gives one linear
system per league and season. Games are first aggregated to one row per club and opponent, so the
size of a system depends on the number of clubs rather than the number of games.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hooplake.analytics.games import (
    CLUB_SEASON,
    LEAGUE_SEASON,
    club_games,
    played_games,
)
from hooplake.operators.components import min_component_labels

AVERAGE_RATING = 100.0

# The solver stops once the squared residual norm falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-26
# In exact arithmetic, the solver would need at most one iteration per club.
_MAX_ITERATIONS_PER_CLUB = 20
_SOLUTION_SCHEMA = (
    "lg STRING, season INT, team STRING, games BIGINT, points BIGINT, strength DOUBLE"
)


def opponent_adjusted_ratings(reports: DataFrame) -> DataFrame:
    """Return ``margin``, ``schedule_strength`` and their sum, ``rating``, per club and season.

    Ratings average 100 within each connected component of the schedule graph.
    """
    strengths = (
        club_games(played_games(reports))
        .groupBy(*CLUB_SEASON, "opponent")
        .agg(
            count("*").alias("games"),
            F.sum(expr("pts_for - pts_against")).alias("points"),
        )
        .groupBy(*LEAGUE_SEASON)
        .applyInArrow(_solve_season, _SOLUTION_SCHEMA)
    )
    margin = col("points") / col("games")
    rating = col("strength") + AVERAGE_RATING
    return strengths.select(
        *CLUB_SEASON,
        "games",
        margin.alias("margin"),
        (rating - margin).alias("schedule_strength"),
        rating.alias("rating"),
    )


def _solve_season(pairs: pa.Table) -> pa.Table:
    team_columns = [pairs[name].combine_chunks() for name in ("team", "opponent")]
    encoded = pa.concat_arrays(team_columns).dictionary_encode()
    team_idx, opponent_idx = np.split(encoded.indices.to_numpy(), 2)
    pair_games = pairs["games"].to_numpy()
    games = np.bincount(team_idx, pair_games)
    point_diff = np.bincount(team_idx, pairs["points"].to_numpy())
    key_columns = {key: pa.repeat(pairs[key][0], len(games)) for key in LEAGUE_SEASON}
    totals = {"games": games.astype(np.int64), "points": point_diff.astype(np.int64)}
    strength = _solve_strengths(team_idx, opponent_idx, pair_games, point_diff)
    return pa.table(
        {**key_columns, "team": encoded.dictionary, **totals, "strength": strength}
    )


def _solve_strengths(
    team_idx: np.ndarray,
    opponent_idx: np.ndarray,
    pair_games: np.ndarray,
    point_diff: np.ndarray,
) -> np.ndarray:
    """Solve the sparse Massey system by conjugate gradients, preconditioned by games played."""
    games = np.bincount(team_idx, pair_games)
    labels = min_component_labels(len(point_diff), team_idx, opponent_idx)

    def demean(values: np.ndarray) -> np.ndarray:
        return (
            values - np.bincount(labels, values)[labels] / np.bincount(labels)[labels]
        )

    strength = np.zeros(len(point_diff))
    residual = point_diff
    direction = point_diff / games
    error = initial_error = residual @ direction
    for _ in range(_MAX_ITERATIONS_PER_CLUB * len(point_diff)):
        if error <= _CONVERGENCE_TOLERANCE * initial_error:
            return demean(strength)
        matvec = np.bincount(
            team_idx, pair_games * (direction[team_idx] - direction[opponent_idx])
        )
        step = error / (direction @ matvec)
        # Residuals sum to 0 in each connected component; demeaning removes rounding drift.
        strength = strength + step * direction
        residual = demean(residual - step * matvec)
        previous_error = error
        error = residual @ (residual / games)
        direction = residual / games + error / previous_error * direction
    raise ArithmeticError(
        f"the ratings of a season of {len(point_diff)} clubs do not converge"
    )
