"""Preparing dirty statistics for a model, and applying what it has learned."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    col,
    lit,
    percentile,
    percentile_approx,
    rint,
    sinh,
    when,
    zeroifnull,
)

# Scores are held within this many spreads (from the 10th to the 90th percentile) of the median.
_CLIP_FACTOR = 1.5


def clip(value: Column, low: float, high: float) -> Column:
    """``value`` held between two bounds; null stays null."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def linear_predictor(
    intercept: float, coefficients: Iterable[float], terms: Iterable[Column]
) -> Column:
    """A fitted linear function as a plain expression, which scores rows in generated code."""
    products = (term * float(value) for value, term in zip(coefficients, terms))
    return sum(products, lit(float(intercept)))


def robust_scale(training: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Centre, scale and clip each column by its quantiles in ``training``; a null becomes typical.

    Quantiles keep a mistyped value from moving the scale, and clipping from dominating the fit.
    """
    quantiles = [percentile_approx(name, [0.1, 0.5, 0.9], 1_000) for name in names]
    scores = {}
    for name, found in zip(names, training.agg(*quantiles).first()):
        low, median, high = found or (0.0, 0.0, 0.0)
        score = zeroifnull((col(name) - median) / (high - low or 1.0))
        scores[name] = clip(score, -_CLIP_FACTOR, _CLIP_FACTOR)
    return scores


def clip_outliers(training: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Hold each column within the reach of its quantiles in ``training``, in its own units.

    The quantiles are exact on a fine logarithmic grid, and so do not depend on partitioning.
    """
    grid = [sinh(rint(asinh(name) * 200) / 200) for name in names]
    found = training.agg(
        *[percentile(value, [0.1, 0.5, 0.9]) for value in grid]
    ).first()
    held = {}
    for name, quantiles in zip(names, found):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        reach = _CLIP_FACTOR * (high - low)
        held[name] = clip(col(name), median - reach, median + reach)
    return held
