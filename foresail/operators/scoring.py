"""Run batch inference over contexts on the executors, using a saved forecaster or a custom scorer.

A *scorer* is any callable ``scorer(contexts, horizon, levels)``. It takes a list of B one-dimensional arrays,
ordered oldest first with NaN for missing values, and returns quantiles of shape ``[B][horizon][levels]`` and
means of shape ``[B][horizon]``. Operators take a function that *loads* the scorer and call it once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.functions.arrays import evaluate_once
from foresail.operators.arrow import group_into_lists, list_lengths, to_arrays

Scorer = Callable[
    [list[np.ndarray], int, Sequence[float]], tuple[np.ndarray, np.ndarray]
]

# Maximum number of contexts per scorer call.
SCORER_BATCH_SIZE = 256


def score_batches(
    batch: Column,
    horizon: Column,
    load_scorer: Callable[[], Scorer],
    levels: Sequence[float],
) -> Column:
    """Score a column of context batches into a struct of ``quantiles[series][step][level]`` and ``mean[series][step]``.

    Contexts with the same horizon are batched together across rows.
    """

    @F.arrow_udf("quantiles array<array<array<double>>>, mean array<array<double>>")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scorer = load_scorer()
        for batches, horizons in columns:
            n_series = list_lengths(batches)
            n_steps = np.repeat(horizons.fill_null(0).to_numpy(), n_series)
            quantiles, mean = score_all(
                scorer, to_arrays(batches.flatten()), n_steps, levels
            )
            by_step = group_into_lists(
                pa.array(quantiles.ravel()), np.full(len(mean), len(levels))
            ), pa.array(mean)
            by_row = [
                group_into_lists(group_into_lists(step_values, n_steps), n_series)
                for step_values in by_step
            ]
            yield pa.StructArray.from_arrays(by_row, ["quantiles", "mean"])

    return score(batch, horizon)


def score_contexts(
    contexts_df: DataFrame,
    load_scorer: Callable[[], Scorer],
    horizon: int,
    levels: Sequence[float],
) -> DataFrame:
    """Replace the ``context`` column with one row per step ``h``, holding the mean ``forecast`` and ``quantiles``."""
    passthrough_cols = [name for name in contexts_df.columns if name != "context"]
    predictions = score_batches(F.array("context"), F.lit(horizon), load_scorer, levels)
    return (
        contexts_df.select(*passthrough_cols, evaluate_once(scored=predictions))
        .select("*", F.posexplode(F.col("scored.mean")[0]).alias("step", "forecast"))
        .select(
            *passthrough_cols,
            (F.col("step") + 1).alias("h"),
            "forecast",
            F.col("scored.quantiles")[0][F.col("step")].alias("quantiles"),
        )
    )


def score_all(
    scorer: Scorer,
    contexts: list[np.ndarray],
    n_steps: np.ndarray,
    levels: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return quantiles and means with one row per context and step, preserving input order."""
    offsets = np.cumsum(n_steps) - n_steps
    quantiles = np.empty((n_steps.sum(), len(levels)))
    mean = np.empty(n_steps.sum())
    for horizon in np.unique(n_steps).tolist():
        indices = np.flatnonzero(n_steps == horizon)
        for batch_indices in np.split(
            indices, range(SCORER_BATCH_SIZE, len(indices), SCORER_BATCH_SIZE)
        ):
            predictions = scorer(
                [contexts[index] for index in batch_indices], horizon, levels
            )
            shapes = [np.shape(output) for output in predictions]
            expected_shapes = [
                (len(batch_indices), horizon, len(levels)),
                (len(batch_indices), horizon),
            ]
            if shapes != expected_shapes:
                raise ValueError(
                    f"The scorer returned the shapes {shapes} instead of {expected_shapes}"
                )
            row_indices = offsets[batch_indices, None] + np.arange(horizon)
            quantiles[row_indices], mean[row_indices] = predictions
    return quantiles, mean
