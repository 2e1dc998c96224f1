"""Least-squares regression from a Gram matrix aggregated in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hooplake.models.features import linear_predictor

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If ``unique`` is false, this is the minimum-norm solution."""

    intercept: float
    coefficients: dict[str, float]
    rows: int
    r_squared: float | None
    unique: bool

    def prediction(self) -> Column:
        return linear_predictor(
            self.intercept, self.coefficients.values(), map(col, self.coefficients)
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, prior_rows: float = 0
) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept. Inputs must not contain nulls.

    A positive ``prior_rows`` applies ridge regularisation, shrinking the fit toward 0 as if that
    many pseudo-observations with a target of 0 had been added.

    Columns are centred before computing cross products. This costs a second pass but keeps the sums
    accurate enough to detect rank deficiency, which MLlib's solver does not report.
    """
    columns = [*features, target]
    n_rows, *stats = df.selectExpr(
        "count(*)",
        *[f"struct(avg({name}), min({name}) < max({name}))" for name in columns],
    ).first()
    fallback_fit = LinearFit(0.0, dict.fromkeys(features, 0.0), n_rows, None, False)
    if n_rows == 0:
        return fallback_fit
    means = np.array([mean for mean, _ in stats])
    centred = df.withColumns(
        {
            c: col(c) - mean if varies else lit(0.0)
            for c, (mean, varies) in zip(columns, stats)
        }
    )
    row_idx, col_idx = np.triu_indices(len(columns))
    sums = centred.selectExpr(
        *[f"sum({columns[i]} * {columns[j]})" for i, j in zip(row_idx, col_idx)]
    )
    gram = np.zeros((len(columns), len(columns)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = list(sums.first())
    if not np.isfinite(gram).all():
        return fallback_fit

    xtx = gram[:-1, :-1]
    xty = gram[:-1, -1]
    ss_total = gram[-1, -1]
    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1
    correlations = xtx / np.outer(scale, scale) + prior_rows / n_rows * np.eye(
        len(scale)
    )
    solution, _, rank, _ = np.linalg.lstsq(
        correlations, xty / scale, rcond=_RANK_TOLERANCE
    )
    slopes = solution / scale
    return LinearFit(
        intercept=float(
            means[-1] * (n_rows / (n_rows + prior_rows)) - means[:-1] @ slopes
        ),
        coefficients=dict(zip(features, slopes.tolist())),
        rows=n_rows,
        r_squared=float(slopes @ xty / ss_total) if ss_total > 0 else None,
        unique=bool(rank == len(features) < n_rows),
    )
