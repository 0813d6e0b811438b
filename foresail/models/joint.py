"""Multivariate linear forecaster that predicts each of an item's measures from the history of all of them.

A *joint history* has ``item_id``, ``ts``, ``age`` and two arrays with one entry per measure: ``targets`` (observed) and
``ys`` (forward-filled). Measures are standardised per chunk, so their units do not matter. The features are the
differences between each measure's lagged averages and its last value; an all-null measure contributes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.functions.arrays import evaluate_once, collect_ordered_list
from foresail.models.passes import CHUNK_SIZE, compute_recency_weights, sum_over_tasks
from foresail.operators.arrow import to_arrays, to_nested_lists
from foresail.operators.blocks import BlockedWindow
from foresail.operators.chunks import replicate_to_chunks

# Boundaries of the averaging spans, as lags. They are denser near the latest values and around a lag of one day.
_SPAN_BOUNDARIES = np.array(
    [1, 2, 3, 5, 8, 12, 18, 24, 36, 48, 72, 96, 108, 120, 126, 132, 138, 144]
)
# Chunks are hashed into folds to cross-validate these ridge penalties. Ties go to the penalty listed first.
_N_FOLDS = 4
_RIDGE_PENALTIES = (100, 10, 1_000, 10_000, 100_000, 1_000_000)


def to_joint_history(series: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Build the joint history of a keyed series with one column per measure. Nulls are treated as missing values."""
    names = [f"measure_{index}" for index in range(len(measures))]
    blocks = BlockedWindow.of_series(
        series.select("item_id", "ts", *measures).toDF("item_id", "ts", *names)
    )
    scanned = blocks.scan(
        within=[
            f"last({name}) IGNORE NULLS OVER {blocks.rows_so_far} AS near_{name}"
            for name in names
        ],
        summary=[
            f"max_by({name}, if({name} IS NULL, NULL, ts)) AS edge_{name}"
            for name in names
        ],
        across=[
            f"last(edge_{name}) IGNORE NULLS OVER {blocks.earlier} AS far_{name}"
            for name in names
        ],
    )
    filled = F.array(*(F.coalesce(f"near_{name}", f"far_{name}") for name in names))
    return scanned.select(
        "item_id", "ts", "age", F.array(*names).alias("targets"), filled.alias("ys")
    )


class JointForecaster:
    """Linear model whose ``weights[measure][feature][step]`` predict the change from each measure's last value."""

    kind = "joint"
    context_length = int(_SPAN_BOUNDARIES[-1])

    def __init__(self, tensors: Mapping[str, np.ndarray]):
        self.tensors = dict(tensors)
        self.n_measures, _, self.horizon = self.tensors["weights"].shape

    @classmethod
    def fit(cls, history: DataFrame, n_measures: int, horizon: int) -> JointForecaster:
        """Fit one ridge regression per measure in a single pass over all windows of all items.

        Each penalty is chosen by cross-validation, so the forecast of an unpredictable measure stays near its last value.
        """
        n_features = n_measures * (len(_SPAN_BOUNDARIES) - 1)
        shape = (n_measures, _N_FOLDS, n_features + horizon, n_features + horizon)

        def compute_gram_matrices(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            grams = np.zeros(shape)
            for batch in batches:
                chunk_folds = zip(batch["chunk"].to_pylist(), batch["fold"].to_pylist())
                for (chunk, fold), values in zip(
                    chunk_folds, to_arrays(batch["values"])
                ):
                    _accumulate_products(
                        grams[:, fold],
                        values.reshape(-1, n_measures),
                        chunk * CHUNK_SIZE,
                        horizon,
                    )
            return grams

        chunks = replicate_to_chunks(
            history, cls.context_length + horizon - 1, 0, CHUNK_SIZE
        ).groupBy("item_id", "chunk")
        chunks = chunks.agg(
            F.flatten(collect_ordered_list(F.col("ys"), -F.col("age"))).alias("values")
        )
        chunks = chunks.withColumn(
            "fold", F.pmod(F.xxhash64("item_id", "chunk"), F.lit(_N_FOLDS))
        )
        sums = sum_over_tasks(
            chunks.filter(F.size("values") > n_measures * horizon),
            compute_gram_matrices,
            shape,
        )
        return cls(
            {
                "weights": np.stack(
                    [_fit_ridge_cv(fold_grams, n_features) for fold_grams in sums]
                )
            }
        )

    def forecast(self, history: DataFrame) -> DataFrame:
        """Forecast past the end of each item, skipping measures that have no value.

        Returns the columns ``item_id``, ``measure_no``, ``h`` and ``forecast``.
        """
        weights = self.tensors["weights"]
        n_measures = self.n_measures

        @F.arrow_udf("array<array<double>>")
        def forecast_udf(contexts: pa.Array) -> pa.Array:
            forecasts = []
            for values in to_arrays(contexts):
                standardised, std = _standardise(values.reshape(-1, n_measures))
                deltas = (
                    _extract_features(standardised, np.array([len(standardised) - 1]))[
                        0
                    ]
                    @ weights
                )
                forecasts.append(
                    np.nan_to_num(
                        values[-n_measures:, None] + std[:, None] * deltas, nan=np.nan
                    )
                )
            return to_nested_lists(np.stack(forecasts))

        contexts = history.filter(F.col("age") < CHUNK_SIZE).groupBy("item_id")
        contexts = contexts.agg(
            F.flatten(collect_ordered_list(F.col("ys"), -F.col("age"))).alias("values")
        )
        return (
            contexts.select("item_id", evaluate_once(by_measure=forecast_udf("values")))
            .select("item_id", F.posexplode("by_measure").alias("measure_no", "steps"))
            .select(
                "item_id", "measure_no", F.posexplode("steps").alias("step", "forecast")
            )
            .select("item_id", "measure_no", (F.col("step") + 1).alias("h"), "forecast")
            .dropna(subset="forecast")
        )


def _fit_ridge_cv(fold_grams: np.ndarray, n_features: int) -> np.ndarray:
    """Fit ridge weights from per-fold Gram matrices of features and labels, using the best cross-validated penalty."""
    total = fold_grams.sum(axis=0)
    identity = np.eye(fold_grams.shape[1])

    def solve(gram: np.ndarray, penalty: float) -> np.ndarray:
        xtx, xty = np.hsplit((gram + penalty * identity)[:n_features], [n_features])
        return np.linalg.solve(xtx, xty)

    def squared_error(fold_gram: np.ndarray, penalty: float) -> float:
        residual = identity[:, n_features:] - identity[:, :n_features] @ solve(
            total - fold_gram, penalty
        )
        return np.trace(residual.T @ fold_gram @ residual)

    return solve(
        total,
        min(
            _RIDGE_PENALTIES,
            key=lambda penalty: sum(
                squared_error(gram, penalty) for gram in fold_grams
            ),
        ),
    )


def _standardise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values[row][measure]`` scaled to unit variance, and each measure's standard deviation.

    Values are relative to the measure's first observation, and rows before it are 0.
    """
    first = values[np.isfinite(values).argmax(axis=0), np.arange(values.shape[1])]
    max_abs = np.fmax(np.fmax.reduce(np.abs(values)), np.finfo(float).tiny)
    scaled = np.nan_to_num(values / max_abs - first / max_abs)
    std = scaled.std(axis=0)
    return scaled / np.where(std > 0, std, 1), std * max_abs


def _extract_features(standardised: np.ndarray, origins: np.ndarray) -> np.ndarray:
    max_lag = _SPAN_BOUNDARIES[-1]
    cumsums = np.cumsum(np.pad(standardised, ((max_lag, 0), (0, 0))), axis=0)
    averages = (
        -np.diff(cumsums[origins[:, None] + max_lag - _SPAN_BOUNDARIES], axis=1)
        / np.diff(_SPAN_BOUNDARIES)[:, None]
    )
    return (averages - standardised[origins, None]).reshape(len(origins), -1)


def _accumulate_products(
    grams: np.ndarray, values: np.ndarray, end_age: int, horizon: int
) -> None:
    """Add the windows that end in this chunk, excluding its overlap, to each measure's Gram matrix in place.

    A measure is skipped if it is constant in the chunk or missing at the window's origin.
    """
    standardised, std = _standardise(values)
    origins = np.arange(max(len(values) - CHUNK_SIZE, horizon), len(values)) - horizon
    features = _extract_features(standardised, origins)
    sample_weights = compute_recency_weights(
        end_age + origins[-1] - origins, _SPAN_BOUNDARIES[-1]
    )
    labels = (
        sliding_window_view(standardised, horizon, axis=0)[origins + 1]
        - standardised[origins, :, None]
    )
    for measure in np.flatnonzero(std):
        rows = np.column_stack([features, labels[:, measure]])
        grams[measure] += (
            rows.T * (sample_weights * np.isfinite(values[origins, measure]))
        ) @ rows
