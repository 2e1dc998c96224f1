"""Team performance models: four-factor win regression and playoff probability."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, exp, lit, when

from hooplake.models.features import linear_predictor, robust_scale
from hooplake.models.regression import fit_least_squares
from hooplake.operators.cleansing import drop_missing
from hooplake.sources.storage import materialize, create_local_relation

# Shooting, turnovers, rebounding and free throws, on offence and on defence (Oliver, 2004).
FOUR_FACTORS = (
    *("e_fg_percent", "tov_percent", "orb_percent", "ft_fga"),
    *("opp_e_fg_percent", "opp_tov_percent", "drb_percent", "opp_ft_fga"),
)


def four_factor_win_model(teams: DataFrame) -> DataFrame:
    """Regress win rate on the four factors. Estimates are null if the fit is not unique."""
    games = col("w").cast("bigint") + col("l")
    seasons = teams.select(
        *FOUR_FACTORS, when(games > 0, col("w") / games).alias("win_share")
    )
    training_df = drop_missing(materialize(seasons, "factors"), seasons.columns)
    fit = fit_least_squares(training_df, FOUR_FACTORS, "win_share")
    terms = {"intercept": fit.intercept, **fit.coefficients}
    rows = [
        (
            (term, value, fit.rows, fit.r_squared)
            if fit.unique
            else (term, None, fit.rows, None)
        )
        for term, value in terms.items()
    ]
    schema = "term STRING, coefficient DOUBLE, rows_used BIGINT, r_squared DOUBLE"
    return create_local_relation(teams.sparkSession, rows, schema)


def playoff_probability(teams: DataFrame, last_training_season: int) -> DataFrame:
    """Train through ``last_training_season`` and predict playoff probability for later seasons.

    The win-loss record is excluded from the features because it almost determines the label. Net
    rating is both read from its column and derived from offensive and defensive ratings, with each
    serving as a fallback for the other.
    """
    margin = col("o_rtg") - col("d_rtg")
    inputs = {"net": coalesce("n_rtg", margin), "margin": coalesce(margin, "n_rtg")}
    inputs |= {name: col(name) for name in FOUR_FACTORS}
    base_cols = ["lg", "season", "abbreviation", "playoffs"]
    df = drop_missing(teams, ["abbreviation"]).withColumns(inputs)
    df = materialize(
        df.selectExpr(*base_cols, *inputs, "double(playoffs) AS label"), "clubs"
    )
    is_training = col("season") <= last_training_season
    training_df = drop_missing(df.filter(is_training), ["label"])
    scoring_df = df.filter(~is_training)

    base_rate = training_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        fallback = 0.5 if base_rate is None else base_rate
        return scoring_df.select(*base_cols, lit(fallback).alias("probability"))
    scaled = robust_scale(training_df, list(inputs))
    features = array_to_vector(array(*scaled.values()))
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    model = estimator.fit(training_df.withColumn("features", features))
    log_odds = linear_predictor(
        model.intercept, model.coefficients.toArray(), scaled.values()
    )
    return scoring_df.select(
        *base_cols, (1 / (1 + exp(-log_odds))).alias("probability")
    )
