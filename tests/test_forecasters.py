"""Tests for the shared forecasters: training, common invariants and persistence."""

import tarfile
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foresail.defaults import (
    INTERVAL_QUANTILE_LEVELS,
    CONFIG_FILE,
    DECILES,
    WEIGHTS_FILE,
)
from foresail.models.linear import LinearForecaster
from foresail.models.passes import TrainingSet
from foresail.models.store import (
    FORECASTERS,
    IncompleteModelError,
    load_config,
    load_forecaster,
    save_forecaster,
)
from foresail.sources import files
from foresail.sources.versions import current_version
from tests.builders import make_history, make_mean_reverting_series, rmse

HORIZON = 4


@pytest.fixture(scope="module")
def history(spark):
    """Build series with the same dynamics at very different scales, plus degenerate series with no training signal."""
    items = {
        f"walk {seed}": make_mean_reverting_series(3000, seed) * 10.0**seed
        for seed in range(8)
    }
    return make_history(
        spark,
        items
        | {"flat": [5] * 50, "short": [1, 2], "extreme": [0] * 20 + [1e308, -1e308]},
    )


@pytest.fixture(scope="module", params=FORECASTERS)
def model(request, history):
    return FORECASTERS[request.param].untrained(HORIZON).fit(history)


def test_trained_model_beats_naive_baseline_and_is_calibrated_on_holdout(model):
    holdout = np.array(
        [make_mean_reverting_series(200 + HORIZON, seed) for seed in range(100, 500)]
    )
    contexts = holdout[:, :-HORIZON]
    actual = holdout[:, -HORIZON:]
    quantiles, mean = model(contexts, HORIZON, INTERVAL_QUANTILE_LEVELS)
    assert rmse(actual, mean) < 0.92 * rmse(actual, contexts[:, -1:])
    assert (
        0.74
        < np.mean((quantiles[..., 0] <= actual) & (actual <= quantiles[..., 2]))
        < 0.86
    )


def test_forecasts_are_finite_and_ordered_for_any_context_horizon_and_level(model):
    contexts = [
        make_mean_reverting_series(length, length) for length in (1, 2, 13, 500)
    ] + [np.array([np.nan, 1, np.inf, 3])]
    quantiles, mean = model(contexts, 1000, (0.01, *DECILES, 0.975))
    assert (
        quantiles.shape == (5, 1000, 11)
        and np.isfinite(quantiles).all()
        and np.isfinite(mean).all()
    )
    assert (np.diff(quantiles) >= 0).all()
    assert_array_equal(model(contexts, 6, DECILES)[1], mean[:, :6])


def test_constant_context_returns_constant_and_empty_context_returns_nan(model):
    _, mean = model(
        [np.full(300, 0.1), np.array([np.nan]), np.array([])],
        9,
        INTERVAL_QUANTILE_LEVELS,
    )
    assert (mean[0] == 0.1).all() and np.isnan(mean[1:]).all()


def test_batched_forecasts_match_individual_forecasts(model):
    contexts = [
        make_mean_reverting_series(length, length) for length in range(1, 300, 7)
    ]
    batched = model(contexts, 9, DECILES)[0]
    assert_array_equal(
        np.concatenate([model([context], 9, DECILES)[0] for context in contexts]),
        batched,
    )


def test_forecasts_are_shift_and_scale_equivariant(model):
    context = make_mean_reverting_series(60, seed=9)
    original, transformed = model(
        [context, 1000 * context - 7], HORIZON, INTERVAL_QUANTILE_LEVELS
    )[0]
    assert_allclose(transformed, 1000 * original - 7, rtol=1e-6)


@pytest.mark.parametrize("name", ["folder", "packed.tar.gz"])
def test_save_load_round_trip_preserves_forecasts(spark, model, tmp_path, name):
    path = str(tmp_path / name)
    contexts = [make_mean_reverting_series(200, seed=9)]
    save_forecaster(spark, LinearForecaster.untrained(2), path)
    save_forecaster(spark, model, path, target="kW")
    assert_array_equal(
        load_forecaster(spark, path)(contexts, 9, DECILES)[0],
        model(contexts, 9, DECILES)[0],
    )
    assert (
        load_config(spark, path).items()
        >= {"kind": model.kind, "horizon": HORIZON, "target": "kW"}.items()
    )


def test_fit_without_windows_keeps_parameters_and_reports_no_measured_bands(
    spark, model, tmp_path
):
    refitted = model.fit(make_history(spark, {"short": [1, 2, 3]}))
    for name in model.tensors.keys() - {"measured"}:
        assert_allclose(refitted.tensors[name], model.tensors[name])
    save_forecaster(spark, refitted, str(tmp_path))
    assert (
        model.tensors["measured"][-1].all()
        and load_config(spark, str(tmp_path))["bands_measured"] == 0
    )


def test_chunked_forecast_matches_full_forecast(model):
    contexts = [make_mean_reverting_series(200, seed=9), np.array([1.0, 2.0])]
    chunked_outputs = zip(*model.stretches(contexts, 999, DECILES, 70))
    for chunks, expected in zip(
        chunked_outputs, model(contexts, 999, DECILES), strict=True
    ):
        assert len(chunks) == 14
        assert_array_equal(np.hstack(chunks), expected)


def test_chunked_series_yield_each_training_window_exactly_once(spark):
    lengths = (2, 4, 5, 16, 17, 100)
    history = make_history(
        spark,
        {str(length): make_mean_reverting_series(length, length) for length in lengths},
    )

    def count_by_context_length(batches):
        context_lengths = [
            length
            for contexts, *_ in batches
            for length in np.isfinite(contexts).sum(axis=1)
        ]
        return np.bincount(np.array(context_lengths, int), minlength=13)

    counts = TrainingSet(history, 12, HORIZON, chunk_size=8).add_up(
        count_by_context_length, (13,)
    )
    assert_array_equal(
        counts,
        np.bincount(
            [min(n, 12) for length in lengths for n in range(1, length - HORIZON + 1)]
        ),
    )


def test_long_outlier_series_does_not_dominate_training(spark):
    items = {
        str(seed): make_mean_reverting_series(100, seed, persistence=0.0)
        for seed in range(200)
    }
    history = make_history(spark, items | {"long": np.arange(20_000) % 50})
    model = LinearForecaster.untrained(HORIZON, [12]).fit(history)
    holdout = np.array(
        [
            make_mean_reverting_series(12 + HORIZON, seed, persistence=0.0)
            for seed in range(200, 1200)
        ]
    )
    (low, high), actual = (
        model(holdout[:, :12], HORIZON, (0.1, 0.9))[0].transpose(2, 0, 1),
        holdout[:, 12:],
    )
    assert rmse(actual, (low + high) / 2) < 0.76 * rmse(actual, holdout[:, 11:12])
    assert 0.77 < np.mean((low <= actual) & (actual <= high)) < 0.83


def test_failed_save_preserves_previous_archive(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "model.tar.gz")
    original_write = files._write

    def fail_mid_write(file_system, location, content):
        original_write(file_system, location, content[: len(content) // 2])
        raise OSError("stopped by the test")

    save_forecaster(spark, LinearForecaster.untrained(7), path)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(files, "_write", fail_mid_write)
        save_forecaster(spark, LinearForecaster.untrained(9), path)
    assert load_forecaster(spark, path).horizon == 7


def test_overwrites_archive_on_hadoop_only_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./store", tmp_path.as_uri()
    )
    for horizon in (7, 9):
        save_forecaster(
            spark, LinearForecaster.untrained(horizon), "viewfs://models/store/a.tar.gz"
        )
    assert load_forecaster(spark, "viewfs://models/store/a.tar.gz").horizon == 9


def save_model_version(spark, path):
    save_forecaster(spark, LinearForecaster.untrained(7), str(path))
    return Path(current_version(spark, str(path)))


def test_loads_model_from_plain_directory_and_nested_archive_path(spark, tmp_path):
    version_dir = save_model_version(spark, tmp_path / "model")
    with tarfile.open(tmp_path / "nested.tar.gz", "w:gz") as archive:
        archive.add(version_dir / CONFIG_FILE, f"./a/{CONFIG_FILE}")
        archive.add(version_dir, "./b/deep")
    assert [
        load_forecaster(spark, str(path)).horizon
        for path in (version_dir, tmp_path / "nested.tar.gz")
    ] == [7, 7]


def test_load_rejects_missing_and_incomplete_models(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_forecaster(spark, str(tmp_path / "nothing"))

    # Deliberately corrupt the saved models.
    (save_model_version(spark, tmp_path / "no weights") / WEIGHTS_FILE).unlink()
    files.write_bytes(
        spark,
        str(save_model_version(spark, tmp_path / "wrong weights") / WEIGHTS_FILE),
        b"of another model",
    )
    files.write_bytes(
        spark,
        str(save_model_version(spark, tmp_path / "other kind") / CONFIG_FILE),
        b'{"kind": "other"}',
    )
    save_forecaster(spark, LinearForecaster.untrained(7), str(tmp_path / "cut.tar.gz"))
    files.write_bytes(
        spark,
        str(tmp_path / "cut.tar.gz"),
        (tmp_path / "cut.tar.gz").read_bytes()[:300],
    )
    for name in ("no weights", "wrong weights", "other kind", "cut.tar.gz"):
        with pytest.raises(IncompleteModelError):
            load_forecaster(spark, str(tmp_path / name))
