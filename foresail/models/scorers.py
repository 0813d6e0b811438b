"""Example custom scorer for ``operators.scoring``. It requires no training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class MeanRevertingScorer:
    """Scorer whose forecasts decay exponentially from the last value towards the context's mean and quantiles."""

    def __init__(self, persistence: float = 0.5):
        self._persistence = persistence

    def __call__(
        self, contexts: Sequence[np.ndarray], horizon: int, levels: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        observed = [
            context[np.isfinite(context)].astype(np.float64) for context in contexts
        ]
        last = np.array([values[-1] for values in observed])[:, None]
        mean = np.array([values.mean() for values in observed])[:, None]
        quantiles = np.array([np.quantile(values, levels) for values in observed])[
            :, None, :
        ]
        decay = self._persistence ** np.arange(1, horizon + 1)
        return (decay * last)[..., None] + (1 - decay)[
            :, None
        ] * quantiles, decay * last + (1 - decay) * mean
