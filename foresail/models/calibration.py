"""Prediction band calibration for global forecasters. Bands are error deciles scaled by a context's RMS change."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from statistics import NormalDist

import numpy as np

from foresail.defaults import DECILES
from foresail.models.passes import Batches, TrainingSet

_ERROR_BINS = 256
# Bands with fewer error samples than this are left unchanged.
_MIN_ERRORS = 30


def rms_change(contexts: np.ndarray) -> np.ndarray:
    """Return the root mean square of each context's first differences: 0 for a single value, NaN if it is padded."""
    changes = np.diff(contexts, axis=1)
    return np.sqrt(np.einsum("bl,bl->b", changes, changes) / max(changes.shape[1], 1))


def random_walk_deciles(horizon: int) -> np.ndarray:
    """Return the deciles ``[step][level]`` of a standard Gaussian random walk, used as an untrained model's band."""
    return np.sqrt(np.arange(1, horizon + 1))[:, None] * _normal_scores(DECILES)


def calibrate_bands(
    windows: TrainingSet,
    error_fn: Callable[
        [np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
    ],
    bands: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return new ``bands[variant][step][decile]`` estimated from error histograms built in one pass, and a
    ``measured`` mask of the bands that had enough samples.

    ``error_fn(contexts, labels)`` returns the errors ``[B][step]`` and their scales ``[B]`` for each model variant.
    Scaled errors are mapped monotonically onto (-1, 1) by softsign, ``x / (1 + |x|)``, and counted in equal-width bins.
    """
    n_variants, horizon, _ = bands.shape
    step_scale = np.sqrt(np.arange(1, horizon + 1))
    bin_offsets = np.arange(horizon) * _ERROR_BINS

    def build_histograms(batches: Batches) -> np.ndarray:
        counts = np.zeros((n_variants, horizon * _ERROR_BINS))
        for contexts, labels, weights in batches:
            for histogram, (errors, scale) in zip(counts, error_fn(contexts, labels)):
                is_valid = scale > 0
                softsign = errors[is_valid] / (
                    scale[is_valid, None] * step_scale + np.abs(errors[is_valid])
                )
                bins = (
                    np.minimum(
                        (softsign + 1) * (_ERROR_BINS / 2), _ERROR_BINS - 1
                    ).astype(np.int64)
                    + bin_offsets
                )
                histogram += np.bincount(
                    bins.ravel(), weights[is_valid].repeat(horizon), len(histogram)
                )
        return counts

    cumulative = np.cumsum(
        windows.add_up(build_histograms, (n_variants, horizon, _ERROR_BINS)), axis=2
    )
    edges = np.linspace(-1, 1, _ERROR_BINS + 1)
    bands = bands.copy()
    has_enough_samples = cumulative[..., -1] >= _MIN_ERRORS
    for variant, step in np.argwhere(has_enough_samples):
        softsign = np.interp(
            DECILES,
            np.r_[0, cumulative[variant, step]] / cumulative[variant, step, -1],
            edges,
        )
        bands[variant, step] = softsign / (1 - np.abs(softsign)) * step_scale[step]
    return {"bands": bands, "measured": has_enough_samples.astype(np.uint8)}


def interpolate_quantiles(deciles: np.ndarray, levels: Sequence[float]) -> np.ndarray:
    """Interpolate quantiles from the deciles linearly in z-score space, extrapolating into the tails."""
    decile_z = _normal_scores(DECILES)
    target_z = _normal_scores(levels)
    lower = np.clip(
        np.searchsorted(decile_z, target_z, "right") - 1, 0, len(decile_z) - 2
    )
    fraction = (target_z - decile_z[lower]) / (decile_z[lower + 1] - decile_z[lower])
    return (
        deciles[..., lower] + (deciles[..., lower + 1] - deciles[..., lower]) * fraction
    )


def _normal_scores(levels: Sequence[float]) -> np.ndarray:
    return np.array([NormalDist().inv_cdf(level) for level in levels])
