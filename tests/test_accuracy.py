"""Test that trained forecasters beat the last-value baseline and are well calibrated on holdout data."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pandas.testing import assert_frame_equal
from foresail.models.linear import MONTHLY_CONTEXT_LENGTHS, LinearForecaster
from foresail.operators.evaluation import score
from foresail.operators.history import exclude_holdout
from foresail.plans import shared_models
from foresail.plans.inputs import route_history
from foresail.plans.inputs_sql import HISTORY, ROUTE_HISTORY, TURBINE_HISTORY
from foresail.plans.streams_sql import STREAM_CSV_INGEST
from tests.builders import rmse, to_pandas
from tests.comparison import run_sql

EXPORT_HISTORY_SQL = f"series AS ({STREAM_CSV_INGEST}), {HISTORY}"


def with_last_value(result, history_sql, holdout_size, data_dir):
    """Join the last value before the holdout, and assert that the result's rows and actuals match the holdout."""
    statement = f"""WITH {history_sql}
        SELECT item_id, later.t - origin.t AS h, later.target::DOUBLE AS truth, origin.y::DOUBLE AS last_value
        FROM history origin JOIN history later USING (item_id)
        WHERE origin.t = origin.total - 1 - {holdout_size} AND later.t > origin.t"""
    rows = result.rename(columns={"route_id": "item_id"})
    joined = rows.merge(
        run_sql(statement, data_dir).to_pandas(), how="outer", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    np.testing.assert_array_equal(joined["actual"], joined["truth"])
    assert np.isfinite(joined.filter(like="forecast")).all(axis=None)
    return joined


def relative_rmse(rows, column="forecast"):
    return rmse(rows["actual"], rows[column]) / rmse(rows["actual"], rows["last_value"])


def write_table(output_dir, table_name, statement, data_dir):
    pq.write_table(run_sql(statement, data_dir), output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "history_sql"),
    [
        pytest.param(shared_models.train_fleet_forecaster, TURBINE_HISTORY, id="fleet"),
        pytest.param(
            shared_models.train_forecaster_from_csv, EXPORT_HISTORY_SQL, id="exports"
        ),
    ],
)
def test_training_job_beats_baseline_and_forecasts_every_series(
    spark, small_dir, query, history_sql
):
    result = to_pandas(query(spark, small_dir))
    holdout = with_last_value(
        result.query("kind == 'holdout'"), history_sql, 24, small_dir
    )
    future = result.query("kind == 'future'")
    assert relative_rmse(holdout) < 0.95
    assert (
        len(future)
        == 24
        * run_sql(
            f"WITH {history_sql} SELECT DISTINCT item_id FROM history", small_dir
        ).num_rows
    )
    assert future["actual"].isna().all() and np.isfinite(future["forecast"]).all()
    if "low" in result:
        assert (result["low"] <= result["high"]).all()
        assert 0.7 < holdout.dropna().eval("low <= actual <= high").mean() < 0.9


@pytest.mark.parametrize(
    "query",
    [shared_models.global_direct_forecast, shared_models.global_boosted_forecast],
)
def test_fleet_models_beat_baseline_without_holdout_leakage(
    spark, small_dir, tmp_path, query
):
    result = to_pandas(query(spark, small_dir))
    assert relative_rmse(with_last_value(result, TURBINE_HISTORY, 24, small_dir)) < 0.9

    perturbed_sql = f"""WITH {TURBINE_HISTORY}
        SELECT t AS reading_id, item_id, ts::VARCHAR AS time_text, if(t < total - 24, target, t) AS active_power
        FROM history"""
    rerun = to_pandas(
        query(
            spark, write_table(tmp_path, "turbine_readings", perturbed_sql, small_dir)
        )
    )
    forecasts = [
        rows.set_index(["item_id", "h"])[["forecast"]].sort_index()
        for rows in (result, rerun)
    ]
    assert_frame_equal(*forecasts, rtol=1e-12)


@pytest.mark.parametrize(
    "query",
    [shared_models.fine_tune_base_model, shared_models.fine_tune_pretrained_network],
)
def test_fine_tuning_improves_on_base_model(spark, small_dir, query):
    rows = with_last_value(
        to_pandas(query(spark, small_dir)), TURBINE_HISTORY, 24, small_dir
    )
    assert relative_rmse(rows, "tuned_forecast") < min(
        relative_rmse(rows, "base_forecast"), 0.9
    )


def test_monthly_quantiles_are_calibrated_without_holdout_leakage(
    spark, small_dir, tmp_path
):
    result = to_pandas(shared_models.global_quantile_forecast(spark, small_dir))
    rows = with_last_value(result, ROUTE_HISTORY, 12, small_dir).sort_values(
        "level_pct"
    )
    assert rows.groupby(["item_id", "h"])["forecast"].is_monotonic_increasing.all()
    assert relative_rmse(rows.query("level_pct == 50")) < 0.6
    for level_pct, scored in rows.dropna().groupby("level_pct"):
        assert (
            abs(100 * (scored["actual"] <= scored["forecast"]).mean() - level_pct) < 10
        )

    perturbed_sql = f"""WITH {ROUTE_HISTORY}
        SELECT item_id AS route_id, ts AS row_no, if(t < total - 12, target, t) AS passengers FROM history"""
    perturbed_dir = write_table(tmp_path, "monthly_counts", perturbed_sql, small_dir)
    rerun = to_pandas(shared_models.global_quantile_forecast(spark, perturbed_dir))
    forecasts = [
        rows.set_index(["route_id", "h", "level_pct"])[["forecast"]].sort_index()
        for rows in (result, rerun)
    ]
    assert_frame_equal(*forecasts, rtol=1e-12)


def test_zero_shot_forecasts_beat_baseline_and_are_independent_within_fold(
    spark, small_dir, tmp_path
):
    result = to_pandas(shared_models.zero_shot_forecast(spark, small_dir))
    assert relative_rmse(with_last_value(result, ROUTE_HISTORY, 12, small_dir)) < 0.6

    perturbed_id = result["route_id"].min()
    perturbed_sql = f"SELECT route_id, row_no, if(route_id = {perturbed_id}, row_no % 5, passengers) AS passengers"
    perturbed_dir = write_table(
        tmp_path, "monthly_counts", f"{perturbed_sql} FROM monthly_counts", small_dir
    )
    rerun = to_pandas(shared_models.zero_shot_forecast(spark, perturbed_dir))
    same_fold = f"route_id % 2 == {perturbed_id % 2} and route_id != {perturbed_id}"
    forecasts = [
        rows.query(same_fold).set_index(["route_id", "h"]).sort_index()
        for rows in (result, rerun)
    ]
    assert_frame_equal(*forecasts, check_exact=True)


def test_monthly_outlook_covers_holdout_year(spark, small_dir, tmp_path):
    numbered_sql = """SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY row_no) - 1 AS step,
        row_number() OVER (PARTITION BY route_id ORDER BY row_no DESC) > 12 AS kept
        FROM (SELECT DISTINCT route_id, row_no, passengers FROM monthly_counts)"""
    truncated_dir = write_table(
        tmp_path, "monthly_counts", f"FROM ({numbered_sql}) WHERE kept", small_dir
    )
    result = to_pandas(shared_models.monthly_history_and_forecast(spark, truncated_dir))
    ground_truth = run_sql(numbered_sql, small_dir).to_pandas()
    rows = result.merge(ground_truth, validate="one_to_one")
    history = rows.query("kind == 'history'")
    future = rows.query("kind == 'forecast'").dropna(subset="passengers")

    assert len(rows) == len(result) and len(history) == ground_truth["kept"].sum()
    np.testing.assert_array_equal(history["actual"], history["passengers"])
    assert future.eval("low <= median <= high").all()
    assert 0.7 < future.eval("low <= passengers <= high").mean() < 0.9
    last_value = future["route_id"].map(
        history.sort_values("step").groupby("route_id")["actual"].last()
    )
    assert rmse(future["passengers"], future["median"]) < 0.6 * rmse(
        future["passengers"], last_value
    )


def test_all_forecasters_beat_baseline_and_best_is_published(spark, small_dir):
    ranking = to_pandas(
        shared_models.shared_model_leaderboard(spark, small_dir)
    ).sort_values("rmse")
    assert (
        ranking["published"].tolist() == [True, False, False]
        and ranking["model"].iloc[-1] == "last_value"
    )


def test_served_scores_match_direct_model_scores(spark, small_dir):
    served = (
        to_pandas(shared_models.served_holdout_scores(spark, small_dir))
        .set_index("h")
        .sort_index()
    )
    history = route_history(spark, small_dir)
    model = LinearForecaster.untrained(12, MONTHLY_CONTEXT_LENGTHS).fit(
        exclude_holdout(history, 12)
    )
    direct = (
        to_pandas(score(model.forecast_holdout(history, 12, ()), "h"))
        .set_index("h")
        .sort_index()
    )
    assert_frame_equal(served[["n_scored", "rmse"]], direct, rtol=1e-5)
    assert 0.7 < served["coverage"].mean() < 0.9


@pytest.mark.parametrize(
    "query", [shared_models.global_boosted_forecast, shared_models.fine_tune_base_model]
)
def test_edge_case_series_have_finite_forecasts(spark, awkward_dir, query):
    with_last_value(
        to_pandas(query(spark, awkward_dir)), TURBINE_HISTORY, 24, awkward_dir
    )
