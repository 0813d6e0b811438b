"""A one-step autoregressive model shared by all series, with recursive multi-step forecasting."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.functions.arrays import explode_horizon
from foresail.operators.history import to_contexts
from foresail.operators.windows import lags


@dataclass(frozen=True)
class Autoregression:
    """``y[t] = intercept + coefficients[0] * y[t-1] + coefficients[1] * y[t-2] + ...``, fitted on ``n_rows``."""

    intercept: float
    coefficients: tuple[float, ...]
    n_rows: int

    @classmethod
    def fit(cls, history: DataFrame, order: int) -> Autoregression:
        """Fit minimum-norm least squares from first and second moments aggregated in a single pass."""
        columns = ["y", *(f"lag_{k}" for k in range(1, order + 1))]
        # Shift by an arbitrary observed value so that a large mean does not cause precision loss in the covariances.
        (shift,) = history.select("y").first() or (0.0,)
        lagged_df = lags(history.withColumn("y", F.col("y") - shift), order).dropna(
            subset=columns[-1]
        )
        terms = [
            *columns,
            *(
                f"{left} * {right}"
                for left, right in combinations_with_replacement(columns, 2)
            ),
        ]
        n_rows, *sums = lagged_df.selectExpr(
            "count(*)", *[f"sum({term})" for term in terms]
        ).first()
        if not n_rows:
            return cls(0.0, (0.0,) * order, 0)
        means, upper_triangle = np.split(np.array(sums) / n_rows, [len(columns)])
        second_moments = np.zeros((len(columns), len(columns)))
        second_moments[np.triu_indices(len(columns))] = upper_triangle
        covariance = (
            second_moments + np.triu(second_moments, 1).T - np.outer(means, means)
        )
        coefficients = np.linalg.lstsq(
            covariance[1:, 1:], covariance[1:, 0], rcond=1e-12
        )[0]
        intercept = means[0] + shift - coefficients @ (means[1:] + shift)
        return cls(float(intercept), tuple(coefficients.tolist()), n_rows)

    def forecast(self, history: DataFrame, horizon: int) -> DataFrame:
        """Return ``item_id``, ``h`` and ``forecast`` for series with enough history; empty if fitted on no rows."""
        order = len(self.coefficients)
        contexts = to_contexts(history, order).filter(
            (F.size("context") == order) & F.lit(self.n_rows > 0)
        )
        weights_by_step = F.from_json(
            F.lit(json.dumps(self._unrolled(horizon).tolist())), "array<array<double>>"
        )
        weights = weights_by_step[F.col("h") - 1]
        forecast = weights[order] + sum(
            weights[i] * F.col("context")[i] for i in range(order)
        )
        return contexts.select("*", explode_horizon(horizon)).select(
            "item_id", "h", forecast.alias("forecast")
        )

    def _unrolled(self, horizon: int) -> np.ndarray:
        """Unroll the recursion into linear weights per step: the context values, oldest first, then a constant."""
        *terms, constant = np.eye(len(self.coefficients) + 1)
        for _ in range(horizon):
            weighted_lags = sum(
                weight * term
                for weight, term in zip(self.coefficients, reversed(terms))
            )
            terms.append(self.intercept * constant + weighted_lags)
        return np.array(terms[-horizon:])
