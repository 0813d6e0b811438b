"""Global direct multi-step linear forecaster, with quantiles estimated from its residuals.

Each forecast step has its own linear model from the context to the value at that step, both relative to the
context's last value. The model therefore applies at any level and scale, and a constant series stays constant.

Fitting takes two passes, regardless of the horizon. The first accumulates the Gram matrix of features and
labels, which is sufficient to solve every regression; the second builds a histogram of the residuals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from foresail.defaults import DECILES
from foresail.models.calibration import calibrate_bands, random_walk_deciles, rms_change
from foresail.models.forecaster import TrainableForecaster
from foresail.models.passes import Batches, TrainingSet

# Each context length has its own weights. A series uses the longest one that it has enough history for.
SENSOR_CONTEXT_LENGTHS = (1, 2, 4, 12, 48, 144)
MONTHLY_CONTEXT_LENGTHS = (1, 2, 6, 12, 13, 25, 37)

# Ridge penalty = _MIN_PENALTY + _PENALTY_PER_NOISE * context length * residual variance.
_MIN_PENALTY = 1.0
_PENALTY_PER_NOISE = 4.0


class LinearForecaster(TrainableForecaster):
    """Linear model with ``weights[tier][lag][step]`` and ``bands[tier][step][decile]``, one tier per entry of ``lengths``.

    Bands are scaled by the context's RMS change per step, so they have zero width for a constant context.
    """

    kind = "linear"

    @classmethod
    def untrained(
        cls, horizon: int, lengths: Sequence[int] = SENSOR_CONTEXT_LENGTHS
    ) -> LinearForecaster:
        """Create the initial model for training: a naive forecast with random-walk bands."""
        lengths = sorted({1, *lengths})
        return cls(
            {
                "lengths": np.array(lengths, np.int64),
                "weights": np.zeros((len(lengths), lengths[-1], horizon)),
                "bands": np.tile(random_walk_deciles(horizon), (len(lengths), 1, 1)),
            }
        )

    @property
    def horizon(self) -> int:
        return self.tensors["weights"].shape[2]

    @property
    def context_length(self) -> int:
        return self.tensors["weights"].shape[1]

    def fit_windows(self, windows: TrainingSet) -> LinearForecaster:
        """Fit a ridge regression that shrinks towards the current weights, then calibrate bands on the residuals."""
        model = LinearForecaster(
            self.tensors | {"weights": self._solve_weights(windows)}
        )
        return LinearForecaster(
            model.tensors
            | calibrate_bands(windows, model._errors_by_tier, self.tensors["bands"])
        )

    def _next_steps(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.full((len(contexts), self.horizon), np.nan)
        offsets = np.zeros((*mean.shape, len(DECILES)))
        tiers = self._tiers(contexts)
        for tier in set(tiers.tolist()) - {-1}:
            mask = tiers == tier
            length = self.tensors["lengths"][tier]
            recent = contexts[mask, -length:]
            # Unlike a BLAS product, einsum sums in a fixed order, so a forecast does not depend on its batch.
            delta = np.einsum(
                "bl,lh->bh",
                recent - recent[:, -1:],
                self.tensors["weights"][tier, -length:],
            )
            mean[mask] = recent[:, -1:] + delta
            offsets[mask] = (
                rms_change(recent)[:, None, None] * self.tensors["bands"][tier]
            )
        return mean, offsets

    def _tiers(self, contexts: np.ndarray) -> np.ndarray:
        """Return the longest tier that each context has enough values for, or -1 for an empty context."""
        return np.isfinite(contexts[:, -self.tensors["lengths"]]).sum(axis=1) - 1

    def _solve_weights(self, windows: TrainingSet) -> np.ndarray:
        lengths = self.tensors["lengths"]
        horizon = self.horizon
        shape = (
            len(lengths),
            self.context_length + horizon,
            self.context_length + horizon,
        )

        def compute_tier_statistics(batches: Batches) -> np.ndarray:
            counts = np.zeros(len(lengths))
            grams = np.zeros(shape)
            for contexts, labels, sample_weights in batches:
                deltas = np.hstack([contexts, labels]) - contexts[:, -1:]
                tiers = self._tiers(contexts)
                for tier, width in enumerate(lengths + horizon):
                    rows = deltas[tiers == tier, -width:]
                    row_weights = sample_weights[tiers == tier]
                    counts[tier] += row_weights.sum()
                    grams[tier, -width:, -width:] += (rows.T * row_weights) @ rows
            return np.concatenate([counts, np.triu(grams).ravel()])

        sums = windows.add_up(compute_tier_statistics, (len(lengths) + np.prod(shape),))
        counts = sums[: len(lengths)]
        grams = sums[len(lengths) :].reshape(shape)
        weights = self.tensors["weights"].copy()
        for tier, length in enumerate(lengths):
            # Include windows from longer tiers, which also have enough history for this one.
            upper = grams[tier:, -length - horizon :, -length - horizon :].sum(axis=0)
            weights[tier, -length:] = solve_ridge(
                upper + np.triu(upper, 1).T,
                counts[tier:].sum(),
                weights[tier, -length:],
            )
        return weights

    def _errors_by_tier(
        self, contexts: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tier's residuals and their scale for a batch of windows."""
        contexts, labels = contexts - contexts[:, -1:], labels - contexts[:, -1:]
        for weights, length in zip(self.tensors["weights"], self.tensors["lengths"]):
            yield labels - contexts[:, -length:] @ weights[-length:], rms_change(
                contexts[:, -length:]
            )


def solve_ridge(gram: np.ndarray, n_windows: float, prior: np.ndarray) -> np.ndarray:
    """Solve for weights from the Gram matrix of features and labels. Noisier labels shrink them more towards ``prior``."""
    n_features = len(prior)
    xtx = gram[:n_features, :n_features]
    xty = gram[:n_features, n_features:]
    yty = gram[n_features:, n_features:]

    def solve(penalty: float) -> np.ndarray:
        return np.linalg.solve(
            xtx + penalty * np.eye(n_features), xty + penalty * prior
        )

    initial_fit = solve(_MIN_PENALTY)
    squared_error = np.trace(
        yty - 2 * initial_fit.T @ xty + initial_fit.T @ xtx @ initial_fit
    )
    residual_variance = squared_error / len(yty) / max(n_windows - n_features, 1)
    return solve(_MIN_PENALTY + _PENALTY_PER_NOISE * n_features * residual_variance)
