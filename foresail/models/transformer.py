"""Pretrained patch transformer, with weights loaded from a table with one row per matrix.

The encoder is frozen, and fine-tuning fits only the linear forecasting head. This is a ridge regression solved
from sums over all windows, so the result does not depend on the number or order of tasks. A second pass
calibrates each quantile to its nominal coverage of the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.defaults import DECILES
from foresail.functions.numbers import MIN_SPREAD
from foresail.models.calibration import calibrate_bands
from foresail.models.forecaster import IncompleteModelError, TrainableForecaster
from foresail.models.linear import solve_ridge
from foresail.models.passes import Batches, TrainingSet

# Expected shape of each weight matrix.
TENSOR_SHAPES = {
    "embed": (16, 16),
    "position": (8, 16),
    "query": (16, 16),
    "key": (16, 16),
    "value": (16, 16),
    "expand": (16, 32),
    "reduce": (32, 16),
    "head": (128, 240),
    "bias": (1, 240),
}

_PATCH_LENGTH = 8
# For each step, the head outputs the mean followed by the deciles.
_OUTPUTS_PER_STEP = 1 + len(DECILES)


class TransformerForecaster(TrainableForecaster):
    """A single attention block over patches of a standardised context and its missing-value mask."""

    kind = "transformer"

    @classmethod
    def from_table(cls, weights: DataFrame) -> TransformerForecaster:
        """Load the model from rows of ``tensor``, ``n_rows``, ``n_cols`` and ``weights``, ignoring unknown tensors."""
        rows = (
            weights.filter(F.col("tensor").isin(*TENSOR_SHAPES))
            .distinct()
            .limit(len(TENSOR_SHAPES) + 1)
            .collect()
        )
        tensors = {}
        for name, shape in TENSOR_SHAPES.items():
            matches = [row for row in rows if row.tensor == name]
            values = np.array(
                matches[0].weights if len(matches) == 1 else [], np.float64
            )
            if (
                values.size == np.prod(shape)
                and (matches[0].n_rows, matches[0].n_cols) == shape
                and np.isfinite(values).all()
            ):
                tensors[name] = values.reshape(shape)
        if invalid_names := [name for name in TENSOR_SHAPES if name not in tensors]:
            raise IncompleteModelError(
                f"These matrices are missing, ambiguous or malformed: {', '.join(invalid_names)}"
            )
        return cls(tensors)

    @property
    def horizon(self) -> int:
        return self.tensors["bias"].size // _OUTPUTS_PER_STEP

    @property
    def context_length(self) -> int:
        return len(self.tensors["position"]) * _PATCH_LENGTH

    def fit_windows(self, windows: TrainingSet) -> TransformerForecaster:
        """Regress the mean forecast's residuals on the encoder output and apply each step's correction to all its outputs."""
        n_features = len(self.tensors["head"]) + 1
        width = n_features + self.horizon
        sums = windows.add_up(self._sum_products, (1 + width * width,))
        correction = solve_ridge(
            sums[1:].reshape(width, width),
            sums[0],
            np.zeros((n_features, self.horizon)),
        )
        head = np.vstack(
            [self.tensors["head"], self.tensors["bias"]]
        ) + correction.repeat(_OUTPUTS_PER_STEP, axis=1)
        model = TransformerForecaster(
            self.tensors | {"head": head[:-1], "bias": head[-1:]}
        )

        zero_bands = np.zeros((len(DECILES), self.horizon, len(DECILES)))
        calibration = calibrate_bands(windows, model._errors_by_level, zero_bands)
        offsets = np.pad(
            np.einsum("lhl->hl", calibration["bands"]), ((0, 0), (1, 0))
        ).reshape(1, -1)
        return TransformerForecaster(
            model.tensors
            | {"bias": head[-1:] + offsets, "measured": calibration["measured"]}
        )

    def _recent_values(self, context: np.ndarray) -> np.ndarray:
        """Truncate to the context length, leaving gaps as NaN. If all are missing, put the last observed value first."""
        observed = np.isfinite(context)
        recent = np.where(observed, context, np.nan)[-self.context_length :]
        if observed.any() and np.isnan(recent).all():
            recent[0] = context[observed][-1]
        return recent

    def _next_steps(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        outputs = self._apply(contexts)[-1]
        return outputs[..., 0], np.sort(outputs[..., 1:]) - outputs[..., :1]

    def _apply(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning context scales, encoder outputs and forecasts ``[B][step][mean and deciles]``."""
        observed = np.isfinite(contexts)
        weights = self.tensors
        with np.errstate(invalid="ignore"):
            loc = contexts.sum(axis=1, where=observed) / observed.sum(axis=1)
            centred = np.where(observed, contexts - loc[:, None], 0)
            scale = np.sqrt(np.square(centred).sum(axis=1) / observed.sum(axis=1)).clip(
                min=MIN_SPREAD
            )
        patches = [
            channel.reshape(len(contexts), -1, _PATCH_LENGTH)
            for channel in (centred / scale[:, None], observed)
        ]
        hidden = (
            np.concatenate(patches, axis=2) @ weights["embed"] + weights["position"]
        )
        scores = (
            hidden
            @ weights["query"]
            @ (hidden @ weights["key"]).mT
            / np.sqrt(hidden.shape[2])
        )
        attention = np.exp(scores - scores.max(axis=2, keepdims=True))
        hidden = (
            hidden
            + attention
            / attention.sum(axis=2, keepdims=True)
            @ hidden
            @ weights["value"]
        )
        encoded = (
            hidden + np.maximum(hidden @ weights["expand"], 0) @ weights["reduce"]
        ).reshape(len(contexts), 1, -1)
        outputs = (encoded @ weights["head"] + weights["bias"]).reshape(
            len(contexts), self.horizon, -1
        )
        return scale, encoded[:, 0], outputs * scale[:, None, None] + loc[:, None, None]

    def _sum_products(self, batches: Batches) -> np.ndarray:
        """Return the total sample weight followed by the flattened Gram matrix of features and residuals, in series units."""
        total_weight = 0.0
        gram = np.zeros((len(self.tensors["head"]) + 1 + self.horizon,) * 2)
        for contexts, labels, sample_weights in batches:
            scale, encoded, outputs = self._apply(contexts)
            rows = np.column_stack(
                [encoded * scale[:, None], scale, labels - outputs[..., 0]]
            )
            total_weight += sample_weights.sum()
            gram += (rows.T * sample_weights) @ rows
        return np.append(total_weight, gram)

    def _errors_by_level(
        self, contexts: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scale, _, outputs = self._apply(contexts)
        for output_index in range(1, _OUTPUTS_PER_STEP):
            yield labels - outputs[..., output_index], scale * (scale > MIN_SPREAD)
