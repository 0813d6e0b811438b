"""Base classes for global forecasters."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.models.calibration import interpolate_quantiles
from foresail.models.passes import TrainingSet
from foresail.operators.arrow import forward_fill_array
from foresail.operators.history import to_contexts
from foresail.operators.scoring import score_contexts


class IncompleteModelError(ValueError):
    """Raised when a saved model exists but is incomplete."""


class Forecaster(ABC):
    """A global model that is trained on many series and forecasts any series from its recent values alone.

    Its state consists of a few named arrays whose size does not depend on the data. It implements the scorer
    interface of ``operators.scoring`` for any horizon and quantile levels.
    """

    kind: ClassVar[str]

    def __init__(self, tensors: Mapping[str, np.ndarray]):
        self.tensors = dict(tensors)

    @property
    @abstractmethod
    def horizon(self) -> int:
        """The number of steps that the model forecasts in a single pass."""

    @property
    @abstractmethod
    def context_length(self) -> int:
        """The number of recent values that the model takes as input."""

    @abstractmethod
    def _next_steps(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return means ``[B][H]`` and ascending decile offsets from them, given contexts left-padded with NaN."""

    def __call__(
        self, contexts: Sequence[np.ndarray], horizon: int, levels: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return quantiles ``[B][horizon][levels]`` and means ``[B][horizon]``; NaN for contexts with no values."""
        return next(self.stretches(contexts, horizon, levels, horizon))

    def stretches(
        self,
        contexts: Sequence[np.ndarray],
        horizon: int,
        levels: Sequence[float],
        chunk_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield quantiles and means in chunks of about ``chunk_size`` steps to bound memory use for any horizon.

        Beyond the model's native horizon, the prediction band widens at the rate of a random walk.
        """
        padded = np.full((len(contexts), self.context_length), np.nan)
        for row, context in zip(padded, contexts):
            values = self._recent_values(np.asarray(context))
            row[len(row) - len(values) :] = values
        first_means, offsets = self._next_steps(padded)
        offsets = interpolate_quantiles(offsets, levels)
        means = self._fed_back(padded, first_means)
        passes_per_chunk = -(-chunk_size // self.horizon)
        for start in range(0, horizon, passes_per_chunk * self.horizon):
            steps = np.arange(
                start, min(start + passes_per_chunk * self.horizon, horizon)
            )
            mean = np.hstack(list(islice(means, -(-len(steps) // self.horizon))))[
                :, : len(steps)
            ]
            step_scale = np.sqrt(np.maximum((steps + 1) / self.horizon, 1))[:, None]
            yield mean[..., None] + offsets[
                :, np.minimum(steps, self.horizon - 1)
            ] * step_scale, mean

    def forecast(
        self, history: DataFrame, horizon: int, levels: Sequence[float]
    ) -> DataFrame:
        """Return ``item_id``, ``h``, the mean ``forecast`` and ``quantiles`` for the steps after each series ends."""
        contexts = to_contexts(history, self.context_length).drop("held_out")
        return score_contexts(contexts, lambda: self, horizon, levels)

    def forecast_holdout(
        self, history: DataFrame, holdout: int, levels: Sequence[float]
    ) -> DataFrame:
        """Forecast the last ``holdout`` steps from the preceding values, and include each step's ``actual``."""
        scored_df = score_contexts(
            to_contexts(history, self.context_length, holdout),
            lambda: self,
            holdout,
            levels,
        )
        actual = F.col("held_out")[F.col("h") - 1]["actual"]
        return scored_df.select(
            "item_id", "h", actual.alias("actual"), "forecast", "quantiles"
        )

    def _recent_values(self, context: np.ndarray) -> np.ndarray:
        """Forward-fill a context and return its last ``context_length`` values."""
        return forward_fill_array(context)[-self.context_length :]

    def _fed_back(self, contexts: np.ndarray, mean: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``mean``, then recursive forecasts indefinitely, appending each one to the contexts.

        Each pass's change is clipped to ``horizon`` times the initial context's range to keep unstable models finite.
        """
        max_change = (
            self.horizon
            * (np.fmax.reduce(contexts, axis=1) - np.fmin.reduce(contexts, axis=1))[
                :, None
            ]
        )
        converged = False
        while True:
            yield mean
            if not converged:
                previous = contexts
                contexts = np.hstack([contexts, mean])[:, -self.context_length :]
                converged = previous.tobytes() == contexts.tobytes()
                mean = np.clip(
                    self._next_steps(contexts)[0],
                    contexts[:, -1:] - max_change,
                    contexts[:, -1:] + max_change,
                )


class TrainableForecaster(Forecaster):
    """A forecaster that this library can train. Its ``measured`` tensor flags the bands calibrated by the last fit."""

    @abstractmethod
    def fit_windows(self, windows: TrainingSet) -> Self:
        """Return a new, calibrated model trained on all windows, warm-started from this model's parameters."""

    def windows(self, history: DataFrame) -> TrainingSet:
        """Build this model's training windows from ``history``."""
        return TrainingSet(history, self.context_length, self.horizon)

    def fit(self, history: DataFrame) -> Self:
        """Run ``fit_windows`` on the full history."""
        return self.fit_windows(self.windows(history))
