"""Impute missing positions from player statistics so that position filters cover all players."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from hooplake.models.features import clip, linear_predictor, robust_scale
from hooplake.operators.filters import partition_values
from hooplake.schemas import POSITIONS
from hooplake.sources.storage import materialize

ROLE_STATS = ("x2pa", "x3pa", "fta", "orb", "drb", "trb", "ast", "stl", "blk", "tov")

# Minutes a stint needs for full sample weight; rates from shorter stints are noisy.
_RELIABLE_MINUTES = 200.0


def impute_positions(stints: DataFrame, holdout_season: int | None = None) -> DataFrame:
    """Return the stints that lack a valid position, with a ``predicted_pos`` column.

    Trains a multinomial logistic regression on the per-minute rates of the labelled stints. Stints
    in ``holdout_season`` are excluded from training and also predicted, for model evaluation.
    """
    base_columns = ["player_id", "season", "team", "pos", "mp"]
    rate_exprs = [f"if(mp > 0, {stat} / mp, NULL) AS {stat}" for stat in ROLE_STATS]
    rates = materialize(stints.selectExpr(*base_columns, *rate_exprs), "rates")
    positions = lit(list(POSITIONS))
    label = coalesce(array_position(positions, col("pos")), lit(0)) - 1
    is_train = (label >= 0) & ~col("season").eqNullSafe(holdout_season)
    weight = clip(zeroifnull("mp"), 1.0, _RELIABLE_MINUTES) / _RELIABLE_MINUTES
    train_df = rates.filter(is_train).withColumns({"label": label, "weight": weight})
    inference_df = rates.filter(~is_train)

    classes = partition_values(train_df, "label")
    if len(classes) < 2:
        fallback_pos = POSITIONS[classes[0] if classes else len(POSITIONS) // 2]
        return inference_df.select(
            *base_columns, lit(fallback_pos).alias("predicted_pos")
        )
    scaled = robust_scale(train_df, ROLE_STATS)
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-4, maxIter=25, tol=1e-3
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*scaled.values())))
    )
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    class_scores = [
        struct(
            linear_predictor(intercepts[label], weights[label], map(col, scaled)).alias(
                "evidence"
            ),
            lit(POSITIONS[label]).alias("pos"),
        )
        for label in classes
    ]
    prediction = greatest(*class_scores)["pos"]
    return inference_df.withColumns(scaled).select(
        *base_columns, prediction.alias("predicted_pos")
    )
