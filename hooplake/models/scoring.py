"""Forecast each player's points per game for the next season."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lead,
    lit,
    nanvl,
    try_divide,
    when,
    zeroifnull,
)

from hooplake.analytics.players import filter_identified_stints
from hooplake.functions.measures import paired_sum, ratio_of_sums
from hooplake.models.features import clip, linear_predictor, clip_outliers
from hooplake.models.regression import fit_least_squares
from hooplake.operators.trades import PLAYER_SEASON
from hooplake.sources.storage import materialize

# Per-game statistics that are predictive of the next season.
_FORECAST_STATS = ("pts", "fga", "mp")
# Weight of each season in the career mean, relative to the previous season.
_RECENCY_FACTOR = 1.5
# Sample size, in games, at which a statistic is about half signal and half noise.
_SHRINKAGE_GAMES = 8.0
_PRIME_AGE = 27.0
# Strength of the prior that players score their career mean, in equivalent training rows.
_PRIOR_ROWS = 20


def scoring_forecast(stints: DataFrame, season: int) -> DataFrame:
    """Return forecast and actual scoring to date in ``season`` for the previous season's players.

    The forecast is the career mean plus a correction for form, role and age. The correction comes
    from a single ridge regression on all earlier pairs of consecutive seasons, and shrinks toward
    zero when there is little training data. Its inputs are clipped to bounds from the training set
    so that typos cannot distort it. The career mean itself is not clipped. No data from ``season``
    leaks into the forecast.
    """
    history, features = _build_career_features(
        stints.filter(col("season") <= season), season
    )
    history = materialize(history, "careers")
    train_df = history.filter(
        (col("season") < season - 1) & col("next_scoring").isNotNull()
    )
    train_df = train_df.withColumn("surprise", col("next_scoring") - col("career_pts"))
    clipped = clip_outliers(train_df, [*features, "surprise"])
    fit = fit_least_squares(
        train_df.withColumns(clipped), features, "surprise", _PRIOR_ROWS
    )
    correction = linear_predictor(
        fit.intercept, fit.coefficients.values(), map(clipped.get, features)
    )
    estimate = col("career_pts") + nanvl(correction, lit(0.0))
    return history.filter(col("season") == season - 1).select(
        "player_id",
        col("scoring").alias("last_scoring"),
        col("next_scoring").alias("actual_scoring"),
        clip(estimate, 0.0, sys.float_info.max).alias("forecast"),
    )


def _build_career_features(
    stints: DataFrame, season: int
) -> tuple[DataFrame, list[str]]:
    """Build point-in-time features and next-season scoring for each player and season."""
    player_seasons = (
        filter_identified_stints(stints)
        .groupBy(*PLAYER_SEASON)
        .agg(
            paired_sum("g", "pts").alias("games"),
            avg("age").alias("age"),
            *[ratio_of_sums(stat, "g").alias(stat) for stat in _FORECAST_STATS],
        )
        .filter(col("games") > 0)
    )
    window = Window.partitionBy("player_id").orderBy("season")
    games = col("games")
    weight = (
        games
        / (games + _SHRINKAGE_GAMES)
        * F.pow(_RECENCY_FACTOR, col("season") - season)
    )
    shrinkage = _SHRINKAGE_GAMES / (F.sum(games).over(window) + _SHRINKAGE_GAMES)
    years_past_prime = zeroifnull(col("age") - _PRIME_AGE)

    features = {"doubt": shrinkage, "past_prime": years_past_prime}
    for stat in _FORECAST_STATS:
        stat_value = when(col(stat) >= 0, col(stat))
        stat_weight = when(stat_value.isNotNull(), weight)
        mean = try_divide(
            F.sum(stat_weight * stat_value).over(window),
            F.sum(stat_weight).over(window),
        )
        features[f"last_{stat}"] = coalesce(stat_value, mean, lit(0.0))
        features[f"career_{stat}"] = coalesce(mean, lit(0.0))
    features["doubted_pts"] = shrinkage * features["career_pts"]
    features["aged_pts"] = years_past_prime * features["career_pts"]

    has_next_season = lead("season").over(window) == col("season") + 1
    features_df = player_seasons.select(
        *PLAYER_SEASON,
        col("pts").alias("scoring"),
        when(has_next_season, lead("pts").over(window)).alias("next_scoring"),
        *[value.alias(name) for name, value in features.items()],
    )
    return features_df, list(features)
