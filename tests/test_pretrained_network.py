"""Tests for the pretrained transformer: weight loading, inference and head fine-tuning."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from foresail.defaults import INTERVAL_QUANTILE_LEVELS, DECILES
from foresail.models.forecaster import IncompleteModelError
from foresail.models.transformer import TENSOR_SHAPES, TransformerForecaster
from foresail.plans import shared_models
from foresail.sources.tables import read_table
from tests.builders import make_history, make_mean_reverting_series, rmse, to_pandas


def reference_forward(weights, context):
    """Run a reference forward pass on one context and return outputs indexed as ``[step][mean and deciles]``."""
    window = np.r_[np.full(64, np.nan), context][-64:]
    observed = np.isfinite(window)
    loc = window[observed].mean()
    scale = max(window[observed].std(), 1e-6)
    scaled = np.where(observed, (window - loc) / scale, 0)
    embedded = (
        np.hstack([scaled.reshape(8, 8), observed.reshape(8, 8)]) @ weights["embed"]
        + weights["position"]
    )
    exp_scores = np.exp(
        (embedded @ weights["query"]) @ (embedded @ weights["key"]).T / 4
    )
    attended = (
        embedded
        + exp_scores
        / exp_scores.sum(axis=1, keepdims=True)
        @ embedded
        @ weights["value"]
    )
    hidden = attended + np.maximum(attended @ weights["expand"], 0) @ weights["reduce"]
    return ((hidden.ravel() @ weights["head"] + weights["bias"]) * scale + loc).reshape(
        24, 10
    )


def test_forecasts_match_reference_forward_pass(spark, tiny_dir, network):
    result = to_pandas(
        shared_models.pretrained_network_forecast(spark, tiny_dir)
    ).sort_values(["h", "level_pct"])
    contexts = read_table(spark, tiny_dir, "series_contexts").select(
        "context_id", F.col("points").cast("array<float>")
    )
    contexts = {
        key: np.array(points or [], float) for key, points in contexts.collect()
    }
    assert set(result["context_id"]) == {
        key for key, points in contexts.items() if np.isfinite(points).any()
    }
    assert np.isfinite(result["forecast"]).all()
    for key, rows in result.groupby("context_id"):
        if np.isfinite(contexts[key][-64:]).any():
            expected = reference_forward(network.tensors, contexts[key])[:12]
            assert_allclose(rows["point_forecast"][::9], expected[:, 0], rtol=1e-7)
            assert_allclose(
                rows["forecast"], np.sort(expected[:, 1:]).ravel(), rtol=1e-7
            )


def test_long_trailing_gap_falls_back_to_last_observed_value(network):
    _, mean = network(
        [np.r_[1, 5, np.full(99, np.nan)], np.array([np.nan])], 30, DECILES
    )
    assert mean[0] == pytest.approx(5) and np.isnan(mean[1]).all()


def test_incomplete_weights_error_lists_invalid_tensors(spark, tiny_dir):
    # Deliberately corrupt the weights.
    weights = read_table(spark, tiny_dir, "network_weights").where("tensor != 'key'")
    corrupted = weights.withColumn(
        "n_rows", F.when(F.col("tensor") == "head", 1).otherwise(F.col("n_rows"))
    )
    with pytest.raises(IncompleteModelError, match="key, head$"):
        TransformerForecaster.from_table(corrupted.union(corrupted))


def test_fine_tuning_calibrates_head_independently_of_partition_count(
    spark, network, monkeypatch
):
    history = make_history(
        spark, {str(seed): make_mean_reverting_series(400, seed) for seed in range(100)}
    )
    tuned = []
    for n_partitions in (4, 64):
        monkeypatch.setattr(
            "foresail.models.passes.use_all_cores",
            lambda chunks: chunks.repartition(n_partitions),
        )
        tuned.append(network.fit(history))
    for name in TENSOR_SHAPES:
        assert_allclose(tuned[0].tensors[name], tuned[1].tensors[name], atol=1e-9)
    assert_array_equal(tuned[0].tensors["query"], network.tensors["query"])

    holdout = np.array(
        [make_mean_reverting_series(124, seed) for seed in range(100, 500)]
    )
    contexts = holdout[:, :100]
    actual = holdout[:, 100:]
    quantiles, mean = tuned[0](contexts, 24, INTERVAL_QUANTILE_LEVELS)
    assert rmse(actual, mean) < rmse(actual, network(contexts, 24, ())[1])
    assert (
        0.74
        < np.mean((quantiles[..., 0] <= actual) & (actual <= quantiles[..., 2]))
        < 0.86
    )
