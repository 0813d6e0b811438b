"""Test the timestamp-based and multivariate training jobs."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from foresail.jobs.dated_training import train_dated_forecaster
from foresail.jobs.joint_training import train_joint_forecaster
from foresail.models.store import IncompleteModelError, load_config, load_forecaster
from foresail.operators.series import SeriesColumns
from foresail.plans import shared_models
from foresail.plans.inputs_sql import TURBINE_HISTORY
from foresail.sources.outputs import read_output
from tests.builders import make_mean_reverting_series, rmse, to_pandas
from tests.comparison import run_sql

START = datetime(2025, 3, 8)


def with_last_known_value(rows, measure, data_dir):
    """Add the last known value of a measure before each item's first row."""
    statement = f"WITH {TURBINE_HISTORY} SELECT item_id, ts AS start, y AS last_value FROM history ORDER BY ts"
    history = run_sql(statement.replace("active_power", measure), data_dir).to_pandas()
    prior_rows = history.merge(
        rows.groupby("item_id", as_index=False)["ts"].min()
    ).query("start < ts")
    return rows.merge(
        prior_rows.groupby("item_id", as_index=False)["last_value"].last(),
        validate="many_to_one",
    )


def test_dated_training_preserves_gaps_and_per_item_frequency(spark, tmp_path):
    def forecast(last_value):
        steps = [*range(90), *range(105, 110)]
        rows = [
            ("outage", START + timedelta(minutes=10 * n, seconds=7), n % 9.0)
            for n in steps
        ]
        rows += [
            ("hourly", START + timedelta(hours=n), None if n < 20 else 1.0 * n)
            for n in range(40)
        ]
        rows += [
            ("outage", START + timedelta(minutes=1095), last_value),
            ("single", START, 1.0),
        ]
        rows += [("dead", START, None), ("dead", START + timedelta(days=1), None)]
        series = spark.createDataFrame(
            rows, "item_id string, ts timestamp_ntz, target double"
        )
        return to_pandas(train_dated_forecaster(series, str(tmp_path))).sort_values(
            ["item_id", "ts", "level_pct"]
        )

    rows = forecast(3.0)
    outage, hourly = (
        rows.query(f"item_id == '{item_id}' and level_pct == 50")
        for item_id in ("outage", "hourly")
    )
    assert (
        len(rows) == 9 * 72
        and outage["kind"].tolist() == ["holdout"] * 24 + ["future"] * 24
    )
    assert outage["ts"].tolist() == [
        START + timedelta(minutes=10 * n) for n in range(86, 134)
    ]
    assert hourly["ts"].tolist() == [START + timedelta(hours=n) for n in range(40, 64)]
    np.testing.assert_array_equal(
        outage["actual"][:24], [5, 6, 7, 8, *[np.nan] * 15, 6, 7, 8, 0, 2]
    )
    skipped = read_output(spark, f"{tmp_path}/skipped")
    assert dict(skipped.collect()) == {"single": "one_time", "dead": "no_known_target"}
    assert load_config(spark, f"{tmp_path}/model")["holdout_rmse"] > 0
    holdout_forecasts = [
        result.query("kind == 'holdout'")["forecast"].tolist()
        for result in (rows, forecast(1e6))
    ]
    assert holdout_forecasts[0] == holdout_forecasts[1]


def test_dated_forecasts_beat_baseline_and_are_calibrated_on_holdout(spark, small_dir):
    rows = to_pandas(shared_models.dated_fleet_forecast(spark, small_dir)).sort_values(
        "level_pct"
    )
    assert np.isfinite(rows["forecast"]).all()
    assert rows.groupby(["item_id", "ts"])["forecast"].is_monotonic_increasing.all()
    scored = with_last_known_value(
        rows.query("kind == 'holdout'"), "active_power", small_dir
    ).dropna()
    coverage = (
        (scored["actual"] <= scored["forecast"]).groupby(scored["level_pct"]).mean()
    )
    median = scored.query("level_pct == 50")
    assert (
        0.68
        < coverage[90]
        - scored.query("level_pct == 10").eval("actual < forecast").mean()
        < 0.92
    )
    assert rmse(median["actual"], median["forecast"]) < 0.95 * rmse(
        median["actual"], median["last_value"]
    )


def test_joint_model_forecasts_measure_from_leading_indicator(spark, tmp_path):
    def forecast(holdout_value):
        tables = []
        for item_id in range(30):
            wind = make_mean_reverting_series(
                5_000 if item_id == 0 else 300, item_id, persistence=0.0
            )
            columns = {
                "wind": wind[1:],
                "power": 1000 * wind[:-1] + 7,
                "dead": np.full(len(wind) - 1, np.nan),
            }
            for values in columns.values():
                values[-1] = holdout_value
            tables.append(
                pa.table(
                    {
                        "name": np.full(len(wind) - 1, item_id),
                        "t": np.arange(len(wind) - 1),
                        **columns,
                    }
                )
            )
        raw_df = spark.createDataFrame(pa.concat_tables(tables))
        columns = SeriesColumns("name", "t", "power")
        result = train_joint_forecaster(
            raw_df, columns, ["power", "wind", "dead"], str(tmp_path), horizon=2
        )
        return to_pandas(result).sort_values(["item_id", "measure", "h"])

    rows = forecast(np.inf)
    first_step = rows.query("measure == 'power' and h == 1")
    assert len(rows) == 30 * 2 * 2 and rows.query("h == 2")["actual"].isna().all()
    assert (
        rmse(first_step["actual"], first_step["forecast"])
        < 0.3 * first_step["actual"].std()
    )
    assert forecast(5.0)["forecast"].to_numpy() == pytest.approx(
        rows["forecast"].to_numpy(), rel=1e-9
    )
    with pytest.raises(IncompleteModelError, match="none of the kinds"):
        load_forecaster(spark, str(tmp_path))


def test_fleet_forecasts_beat_baseline_for_power_and_wind_and_match_it_for_temperature(
    spark, small_dir
):
    """Temperature is close to a random walk, for which no forecast beats the last-value baseline."""
    rows = to_pandas(shared_models.multivariate_fleet_forecast(spark, small_dir))
    assert np.isfinite(rows["forecast"]).all() and rows["measure"].nunique() == 3
    for measure, measure_rows in rows.groupby("measure"):
        scored = with_last_known_value(measure_rows, measure, small_dir)
        assert len(scored) == len(measure_rows)
        relative_rmse = rmse(scored["actual"], scored["forecast"]) / rmse(
            scored["actual"], scored["last_value"]
        )
        assert relative_rmse < (1.03 if measure == "air_temp" else 0.92)
