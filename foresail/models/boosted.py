"""A global forecaster built on gradient-boosted regression trees, with the forecast step as a feature.

The other features are the binned offsets of three trailing averages from the last value, scaled by the RMS change
per step. Windows with the same combination of bins form a *cell*. Under squared loss, training on the cells'
weighted means is equivalent to training on the windows, so the data is read once and Spark ML trains on a table
whose size does not depend on it. The model is stored as a lookup table of the trees' predictions for all cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import SparkSession

from foresail.models.calibration import calibrate_bands, random_walk_deciles
from foresail.models.forecaster import TrainableForecaster
from foresail.models.passes import Batches, TrainingSet
from foresail.session import checkpoint

# Window lengths of the trailing averages.
_SPANS = (4, 24, 192)
# Bins have equal width on the asinh(x) scale, which is linear near zero and logarithmic far from it.
_BINS_PER_UNIT = 2
_OUTERMOST_BIN = 5
_GRID_SHAPE = (2 * _OUTERMOST_BIN + 1,) * len(_SPANS)
_BOOSTING_PARAMS = {
    "maxIter": 6,
    "maxDepth": 4,
    "stepSize": 0.6,
    "minWeightFractionPerNode": 0.005,
    "seed": 0,
}


class BoostedForecaster(TrainableForecaster):
    """Stores ``changes[cell][step]`` from the last value and ``bands[0][step][decile]``, in units of RMS change."""

    kind = "boosted"

    @classmethod
    def untrained(cls, horizon: int) -> BoostedForecaster:
        """Create the initial model: a naive last-value forecast with random-walk prediction bands."""
        return cls(
            {
                "changes": np.zeros((np.prod(_GRID_SHAPE), horizon)),
                "bands": random_walk_deciles(horizon)[None],
            }
        )

    @property
    def horizon(self) -> int:
        return self.tensors["changes"].shape[1]

    @property
    def context_length(self) -> int:
        return max(_SPANS)

    def fit_windows(self, windows: TrainingSet) -> BoostedForecaster:
        """Fit additional trees to the current residuals, then calibrate the bands on the remaining errors."""
        sums = windows.add_up(
            self._sum_errors, (np.prod(_GRID_SHAPE), 1 + self.horizon)
        )
        changes = self.tensors["changes"] + _fit_boosted_trees(
            windows.spark, sums[:, :1], sums[:, 1:]
        )
        model = BoostedForecaster(self.tensors | {"changes": changes})
        bands = calibrate_bands(
            windows, lambda *batch: [model._errors(*batch)[1:]], self.tensors["bands"]
        )
        return BoostedForecaster(model.tensors | bands)

    def _next_steps(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells, scale = _assign_cells(contexts)
        mean = contexts[:, -1:] + scale[:, None] * self.tensors["changes"][cells]
        return mean, scale[:, None, None] * self.tensors["bands"]

    def _errors(
        self, contexts: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cell index, forecast errors and scale (RMS change) of each window."""
        cells, scale = _assign_cells(contexts)
        return (
            cells,
            labels - contexts[:, -1:] - scale[:, None] * self.tensors["changes"][cells],
            scale,
        )

    def _sum_errors(self, batches: Batches) -> np.ndarray:
        """Accumulate per-cell least-squares sums for regressing errors on scale: the weight, then one sum per step."""
        sums = np.zeros((np.prod(_GRID_SHAPE), 1 + self.horizon))
        for contexts, labels, weights in batches:
            cells, errors, scale = self._errors(contexts, labels)
            for column, terms in enumerate([scale, *errors.T]):
                sums[:, column] += np.bincount(
                    cells, weights * scale * terms, len(sums)
                )
        return sums


def _assign_cells(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and the RMS change per step of each padded context."""
    is_observed = np.isfinite(contexts)
    length = np.maximum(is_observed.sum(axis=1), 1)
    offsets = np.where(is_observed, contexts - contexts[:, -1:], 0.0)
    changes = np.diff(offsets, axis=1) * is_observed[:, :-1]
    scale = np.sqrt(np.einsum("bl,bl->b", changes, changes) / np.maximum(length - 1, 1))
    averages = np.stack(
        [offsets[:, -span:].sum(axis=1) / np.minimum(length, span) for span in _SPANS]
    )
    bins = np.rint(
        _BINS_PER_UNIT * np.arcsinh(averages / np.where(scale > 0, scale, 1.0))
    ).astype(int)
    return np.ravel_multi_index(bins + _OUTERMOST_BIN, _GRID_SHAPE, mode="clip"), scale


def _fit_boosted_trees(
    spark: SparkSession, weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Fit trees to the mean errors ``sums / weights`` of the non-empty cells and return predictions for all cells."""
    if not weights.any():
        return np.zeros_like(sums)
    feature_cols = [*(f"average_{span}" for span in _SPANS), "step"]
    columns = dict(zip(feature_cols, np.indices((*_GRID_SHAPE, sums.shape[1]))))
    columns["place"] = np.arange(sums.size)
    # Cast to float32 to drop the low-order digits, which depend on the order in which task results were summed.
    columns["weight"] = np.broadcast_to(weights, sums.shape).astype(np.float32)
    columns["label"] = (sums / np.where(weights > 0, weights, 1.0)).astype(np.float32)
    grid_df = spark.createDataFrame(
        pa.table({name: values.ravel() for name, values in columns.items()})
    )
    # Use one partition: the grid always has 1,331 rows per step, too few to justify a task per core at each tree level.
    grid_df = checkpoint(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            grid_df.coalesce(1)
        )
    )
    gbt_model = GBTRegressor(weightCol="weight", **_BOOSTING_PARAMS).fit(
        grid_df.filter("weight > 0")
    )
    predictions = (
        gbt_model.transform(grid_df)
        .select("place", "prediction")
        .toArrow()
        .sort_by("place")
    )
    return predictions["prediction"].to_numpy().reshape(sums.shape)
