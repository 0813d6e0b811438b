"""Test per-series forecasters on known inputs, plus optimizations and approximations with no SQL equivalent."""

from datetime import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foresail.defaults import DEFAULT_ITEM
from foresail.models.blend import solve_blend_weights
from foresail.operators import baselines
from foresail.operators.series import SeriesColumns, to_series
from foresail.plans import backtests, shared_models, spreads
from foresail.plans.inputs_sql import TURBINE_HISTORY, TURBINE_SERIES
from tests.builders import (
    assert_within_rank_error,
    filled_values,
    make_history,
    to_pandas,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def turbines(awkward_dir):
    return filled_values(TURBINE_HISTORY, awkward_dir)


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        ("naive", [50, 50, 50]),
        ("seasonal_naive", [40, 50, 40]),
        ("drift", [60, 70, 80]),
        ("trend", [60, 70, 80]),
        ("mean", [30, 30, 30]),
        ("ses", [40.625] * 3),
    ],
)
def test_baseline_forecasts_on_linear_series(spark, model, expected):
    fitted_df = baselines.fit(
        make_history(spark, {"a": [10, 20, 30, 40, 50]}), season_length=2, alpha=0.5
    )
    assert_allclose(
        to_pandas(baselines.forecast(fitted_df, model, 3)).sort_values("h")["forecast"],
        expected,
    )


def test_table_without_item_column_is_treated_as_single_series(spark):
    raw_df = spark.createDataFrame(
        [("2018-01-01 00:10:00+02:00", "1.5"), ("2018-01-01 00:20:00", "x")],
        ["at", "kW"],
    )
    assert sorted(
        map(tuple, to_series(raw_df, SeriesColumns(None, "at", "kW")).collect())
    ) == [
        (DEFAULT_ITEM, datetime(2018, 1, 1, 0, 10), 1.5),
        (DEFAULT_ITEM, datetime(2018, 1, 1, 0, 20), None),
    ]


def test_approx_residual_quantiles_are_within_rank_error(spark, awkward_dir, turbines):
    actual = to_pandas(spreads.approx_residual_quantiles(spark, awkward_dir))
    assert len(actual) == 9 * sum(
        min(len(values) - 1, 24) for values in turbines.values()
    )
    for (item, h), rows in actual.sort_values("level_pct").groupby(["item_id", "h"]):
        residuals = turbines[item][h:] - turbines[item][:-h]
        assert rows["residual"].is_monotonic_increasing and set(
            rows["n_residuals"]
        ) == {len(residuals)}
        for row in rows.itertuples():
            assert_within_rank_error(row.residual, residuals, row.level_pct / 100)


def test_approx_power_quantiles_are_within_rank_error(spark, awkward_dir):
    observed = run_sql(
        f"WITH {TURBINE_SERIES} FROM series WHERE target IS NOT NULL", awkward_dir
    ).to_pandas()
    groups = {("item", item): rows for item, rows in observed.groupby("item_id")} | {
        ("fleet", ""): observed
    }
    actual = spreads.approx_series_quantiles(spark, awkward_dir).collect()
    assert sorted((row.kind, row.item_id) for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row.kind, row.item_id]["target"].to_numpy()
        assert row.n_known == len(values)
        for level, estimate in ((0.1, row.q10), (0.5, row.q50), (0.9, row.q90)):
            assert_within_rank_error(estimate, values, level)


@pytest.mark.parametrize("seed", range(5))
def test_blend_weights_minimize_squared_error(seed):
    rng = np.random.default_rng(seed)
    errors = rng.normal(0, 1, (3 + 10 * seed, 6)) * rng.uniform(0.1, 1000, 6)
    errors[:, 5] = errors[:, 0]
    gram_matrix = errors.T @ errors
    weights = solve_blend_weights(gram_matrix)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    # At the optimum, moving weight towards any one model cannot lower the error.
    assert (
        gram_matrix @ weights
        >= weights @ gram_matrix @ weights - 1e-9 * gram_matrix.max()
    ).all()


def test_blend_rmse_does_not_exceed_best_model_rmse(spark, awkward_dir):
    blend = (
        to_pandas(backtests.ensemble_weights(spark, awkward_dir))
        .set_index("model")
        .sort_index()
    )
    leaderboard = (
        to_pandas(backtests.leaderboard(spark, awkward_dir))
        .set_index("model")
        .sort_index()
    )
    assert_allclose(blend["model_rmse"], leaderboard["rmse"])
    assert blend["weight"].sum() == pytest.approx(1)
    assert (blend["blend_rmse"] <= leaderboard["rmse"].min() + 1e-9).all()


def test_recursive_long_forecast_matches_numpy_least_squares(
    spark, awkward_dir, turbines
):
    windows = np.array(
        [
            values[t - 6 : t + 1]
            for values in turbines.values()
            for t in range(6, len(values))
        ]
    )
    weights = np.linalg.lstsq(
        np.c_[windows[:, :6], np.ones(len(windows))], windows[:, 6], rcond=None
    )[0]
    actual = to_pandas(
        shared_models.recursive_long_forecast(spark, awkward_dir)
    ).sort_values("h")
    assert set(actual["item_id"]) == {
        item for item, values in turbines.items() if len(values) >= 6
    }
    for item, item_forecasts in actual.groupby("item_id"):
        values = list(turbines[item])
        for _ in range(144):
            values.append(weights @ [*values[-6:], 1])
        assert_allclose(item_forecasts["forecast"], values[-144:], rtol=1e-8)
