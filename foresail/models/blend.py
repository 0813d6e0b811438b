"""A blend of the baseline forecasters, weighted to minimise hold-out RMSE."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.operators.baselines import MODELS
from foresail.operators.evaluation import model_error


def fit_blend(fitted_df: DataFrame) -> DataFrame:
    """Return one row per model with its RMSE, its ``weight`` and the blend's RMSE; empty if nothing was scored.

    The weights sum to one, so the blend's error is the weighted sum of the model errors. Its MSE therefore
    follows from the second moments of those errors, a small matrix that Spark aggregates in one pass.
    """
    errors = [model_error(model) for model in MODELS]
    moments_expr = F.array(
        *[F.array(*[F.avg(left * right) for right in errors]) for left in errors]
    )
    n_scored, moments = (
        fitted_df.select("*", F.inline("held_out"))
        .agg(F.count("actual"), moments_expr)
        .first()
    )
    moments = np.array(moments) if n_scored else np.zeros((len(MODELS), len(MODELS)))
    weights = solve_blend_weights(moments)
    blend = {
        "model": list(MODELS),
        "model_rmse": np.sqrt(moments.diagonal()),
        "weight": weights,
        "blend_rmse": np.full(
            len(MODELS), np.sqrt(max(weights @ moments @ weights, 0.0))
        ),
    }
    return fitted_df.sparkSession.createDataFrame(pa.table(blend)).filter(
        F.lit(n_scored > 0)
    )


def solve_blend_weights(moments: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to one and minimise ``w @ moments @ w``.

    The non-negativity constraints are inactive for the models that the optimum uses, so trying every subset is exact.
    """
    model_indices = range(len(moments))
    subsets = (
        list(subset)
        for size in model_indices
        for subset in combinations(model_indices, size + 1)
    )
    return min(
        (_solve_subset_weights(moments, subset) for subset in subsets),
        key=lambda w: w @ moments @ w,
    )


def _solve_subset_weights(moments: np.ndarray, subset: list[int]) -> np.ndarray:
    """Solve for a subset's weights with a Lagrange multiplier, then clip negative weights and renormalise."""
    submatrix = moments[np.ix_(subset, subset)]
    ones = np.ones((len(subset), 1))
    kkt_matrix = np.block([[submatrix / (submatrix.max() or 1.0), ones], [ones.T, 0.0]])
    solution = np.linalg.lstsq(
        kkt_matrix, np.r_[np.zeros(len(subset)), 1.0], rcond=None
    )[0]
    weights = np.zeros(len(moments))
    weights[subset] = solution[:-1].clip(min=0.0)
    return weights / weights.sum()
