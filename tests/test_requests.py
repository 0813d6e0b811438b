"""Tests for request parsing, scoring and response serialization."""

import json
import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from foresail.jobs.serving import build_responses, serve_last_values, write_responses
from foresail.models.linear import LinearForecaster
from foresail.models.scorers import MeanRevertingScorer
from foresail.models.store import load_forecaster
from foresail.operators.requests import parse_requests
from foresail.operators.response_texts import MAX_CHUNK_STEPS
from foresail.operators.responses import (
    answer,
    answer_with_last_values,
    route_by_endpoint,
)
from foresail.operators.scoring import score_contexts
from foresail.plans import serving, serving_sql, streams
from foresail.sources.outputs import read_output
from tests import awkward_tables
from tests.builders import assert_within_rank_error
from tests.comparison import assert_same_rows, run_sql

# Synthetic request bodies; most are deliberately invalid.
REJECTION_REASONS = {
    None: "bad_json",
    "not json": "bad_json",
    "{'series': [1]}": "bad_json",
    '{"series": [1,]}': "bad_json",
    '{"series": [01]}': "bad_json",
    '{"series": [-Infinity]}': "bad_json",
    '{"series": [1]}{}': "bad_json",
    '{"series": [1], "note": "a\tb"}': "bad_json",
    "[" * 100_000: "bad_json",
    "null": "missing_series",
    '"series"': "missing_series",
    '{"instances": [1, 2, 3, 4]}': "missing_series",
    '{"series": []}': "empty_or_not_list",
    '{"series": 5}': "empty_or_not_list",
    '{"series": [1], "series": null}': "empty_or_not_list",
    '{"series": ["a"]}': "not_numeric",
    '{"series": [null]}': "not_numeric",
    '{"series": [[], [null]]}': "not_numeric",
    '{"series": [[1], 2]}': "not_numeric",
    '{"series": [[[1]]]}': "not_numeric",
    '{"series": [[1, null], ["x"]]}': "not_numeric",
    '{"series": [null, 1]}': "null_element",
    '{"series": [[1, null], [2]]}': "null_element",
    '{"series": [[1, 2, 3], [4]], "prediction_length": 0}': "ragged",
    '{"series": [1], "prediction_length": true}': "bad_horizon",
    '{"series": [1], "prediction_length": "3"}': "bad_horizon",
    '{"series": [1], "prediction_length": 1e1}': "bad_horizon",
    '{"series": [1], "prediction_length": -1}': "bad_horizon",
    '{"series": [1], "prediction_length": 2147483648}': "bad_horizon",
    '{"series": [1], "prediction_length": 2147483647}': None,
    '{"series": null, "s\\u0065ries": [false]}': None,
}


def parse(spark, *bodies):
    return parse_requests(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )


def load_valid_requests(data_dir):
    """Return the horizon and series batch of each valid request, as parsed by DuckDB."""
    rows = run_sql(f"WITH {serving_sql.REQUESTS} FROM valid", data_dir).to_pylist()
    return {
        row["request_id"]: (row["horizon"], np.array(row["batch"], np.float32))
        for row in rows
    }


def test_reports_first_validation_error_per_request(spark):
    assert {
        row.body: row.reason for row in parse(spark, *REJECTION_REASONS).collect()
    } == REJECTION_REASONS


def test_values_are_cast_to_float32(spark):
    row = parse(
        spark,
        f'{{"series": [0.1, true, 16777217, -1e999, {10**400}, 1e-60, {"9" * 4400}]}}',
    ).first()
    assert row.series == [
        [float(np.float32(0.1)), 1.0, 16777216.0, -math.inf, math.inf, 0.0, math.inf]
    ]
    assert (row.input_rank, row.horizon, row.default_horizon) == (1, 3, True)


def test_quarantines_oversized_response_and_serves_remaining_requests(spark, tmp_path):
    bodies = [
        '{"series": [1], "prediction_length": 2147483647}',
        '{"series": [-3e38, 3e38]}',
    ]
    requests = spark.createDataFrame(
        list(enumerate(bodies)), "request_id long, body string"
    )
    responses = build_responses(
        parse_requests(requests), LinearForecaster.untrained(24)
    )
    oversized, extreme = sorted(write_responses(responses, f"{tmp_path}/a").collect())
    assert (
        oversized.ok,
        oversized.horizon,
        oversized.response,
        oversized.mean_response,
    ) == (True, 2147483647, None, None)
    assert np.isfinite(
        np.array(json.loads(extreme.response)["forecast"][0], float)
    ).all()
    assert [
        row.response is None
        for row in sorted(serve_last_values(requests, f"{tmp_path}/b").collect())
    ] == [1, 0]
    for name in "ab":
        assert read_output(spark, f"{tmp_path}/{name}/quarantine").collect() == [
            (0, "response_too_large", bodies[0])
        ]


def test_response_is_omitted_only_when_max_bytes_is_exceeded(spark):
    parsed = parse(spark, '{"series": [[1, 2], [3, 45]], "prediction_length": 40000}')
    model = LinearForecaster.untrained(24)
    full = answer(parsed, lambda: model).first()
    naive = answer_with_last_values(parsed).first()
    assert_response_matches_model(
        full, 40_000, np.array([[1, 2], [3, 45]], np.float32), model
    )
    for excess_bytes in (0, 1):
        row = answer(
            parsed,
            lambda: model,
            max_bytes=len(full.response + full.mean_response) - excess_bytes,
        ).first()
        assert (row.response is None, row.mean_response) == (
            excess_bytes,
            full.mean_response,
        )
        assert (
            answer_with_last_values(parsed, len(naive.response) - excess_bytes)
            .first()
            .response
            is None
        ) == excess_bytes


@pytest.mark.parametrize(
    ("query", "numbers_per_step"),
    [
        (serving.json_responses, 1),
        (serving.serve_requests_batch, 10),
        (streams.serve_requests_stream, 10),
    ],
)
def test_serves_multi_million_step_horizon(spark, tmp_path, query, numbers_per_step):
    row = (
        1,
        "a",
        awkward_tables.START,
        '{"series": [2, 2], "prediction_length": 2000001}',
    )
    responses = query(
        spark, awkward_tables.add_file(tmp_path, "forecast_requests", [row])
    )
    (n_twos,) = responses.selectExpr(
        "length(response) - length(replace(response, '2'))"
    ).first()
    assert n_twos == 2_000_001 * numbers_per_step


def test_long_horizon_requests_are_scored_in_chunks(spark):
    def bounded_scorer(contexts, horizon, levels):
        assert len(contexts) * horizon <= 2 * MAX_CHUNK_STEPS
        return np.zeros((len(contexts), horizon, len(levels))), np.zeros(
            (len(contexts), horizon)
        )

    parsed = parse(
        spark, *['{"series": [1], "prediction_length": 30000}'] * 40
    ).coalesce(1)
    sizes = (
        answer(parsed, lambda: bounded_scorer, [0.5]).select("response_bytes").collect()
    )
    assert (
        sizes == [(30_000 * len("[0],0,") + len('{"forecast":[[[]],[[]]]}') - 2,)] * 40
    )


def assert_response_matches_model(row, horizon, batch, model):
    """Assert that the full response and any mean-only response match a direct model call."""
    quantiles, means = (
        np.array(part, np.float32) for part in json.loads(row.response)["forecast"]
    )
    assert row.ok and (row.n_series, row.horizon) == (len(batch), horizon)
    for actual, expected in zip(
        (quantiles, means), model(batch, horizon, np.arange(1, 10) / 10), strict=True
    ):
        limit = np.finfo(np.float32).max
        np.testing.assert_array_equal(
            actual, expected.clip(-limit, limit).astype(np.float32), strict=True
        )
    if "mean_response" in row:
        assert json.loads(row.mean_response) == {
            "forecast": json.loads(row.response)["forecast"][1]
        }
    return quantiles, means


def validate_and_collect_series(responses, data_dir, model):
    """Check all rows and model-independent invariants, yielding ``(values, quantiles, mean)`` per finite series."""
    valid_requests = load_valid_requests(data_dir)
    rows = responses.collect()
    assert (
        len(rows)
        == run_sql(
            "SELECT DISTINCT request_id FROM forecast_requests", data_dir
        ).num_rows
    )
    for row in rows:
        if row.request_id not in valid_requests:
            assert not row.ok and set(row[2:]) == {None}
            continue
        horizon, batch = valid_requests[row.request_id]
        for values, quantiles, mean in zip(
            batch, *assert_response_matches_model(row, horizon, batch, model)
        ):
            if np.isfinite(values).all():
                assert (
                    np.isfinite(quantiles).all()
                    and (quantiles[:, 1:] >= quantiles[:, :-1]).all()
                )
                assert values.min() < values.max() or (mean == values[0]).all()
                yield values.astype(float), quantiles, mean


def test_batch_and_stream_responses_match_and_are_well_formed(spark, mixed_dir):
    responses = serving.serve_requests_batch(spark, mixed_dir)
    assert_same_rows(
        responses.toArrow(), streams.serve_requests_stream(spark, mixed_dir).toArrow()
    )
    assert list(
        validate_and_collect_series(
            responses, mixed_dir, LinearForecaster.untrained(24)
        )
    )


def test_trained_model_responses_match_published_model(
    spark, mixed_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "run_folder", lambda _, name: str(tmp_path / name))
    responses = serving.serve_trained_model(spark, mixed_dir)
    series = validate_and_collect_series(
        responses,
        mixed_dir,
        load_forecaster(spark, str(tmp_path / "trained-model.tar.gz")),
    )
    checks = [
        (
            abs(mean[0] - values[-1]) <= np.ptp(values),
            mean[0] != values[-1],
            quantiles[0, -1] > quantiles[0, 0],
        )
        for values, quantiles, mean in series
        if np.ptp(values)
    ]
    assert (np.mean(checks, axis=0) > 0.9).all()


def test_endpoint_routing_returns_every_step_of_long_horizon(spark):
    parsed = parse(spark, '{"series": [1, 2], "prediction_length": 131073}').selectExpr(
        "*", "0 AS request_id"
    )
    endpoints = spark.sql(
        "SELECT 'a' AS endpoint, 'drift' AS model_name, 1 AS season_length, 1D AS alpha"
    )
    rows = (
        route_by_endpoint(parsed.selectExpr("*", "'a' AS endpoint"), endpoints)
        .toArrow()
        .sort_by("h")
    )
    assert rows["forecast"].to_pylist() == list(range(3, 131073 + 3))


def test_mean_only_responses_deserialize_to_last_values(spark, awkward_dir):
    valid_requests = load_valid_requests(awkward_dir)
    rows = serving.json_responses(spark, awkward_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(valid_requests)
    for row in rows:
        horizon, batch = valid_requests[row.request_id]
        forecast = json.loads(row.response, parse_constant=pytest.fail)["forecast"]
        assert (
            np.array(forecast, np.float32).tolist()
            == np.repeat(batch[:, -1:], horizon, axis=1).tolist()
        )
        assert (row.n_series, row.horizon, row.response_bytes) == (
            len(batch),
            horizon,
            len(row.response.encode()),
        )


def test_approx_request_sizes_are_within_rank_error(spark, tiny_dir):
    statement = f"""WITH {serving_sql.REQUESTS}
        SELECT endpoint, list(n_series * series_length) AS sizes
        FROM checked JOIN valid USING (request_id) GROUP BY 1"""
    expected = {
        row["endpoint"]: np.array(row["sizes"])
        for row in run_sql(statement, tiny_dir).to_pylist()
    }
    rows = serving.approx_request_sizes(spark, tiny_dir).collect()
    assert sorted(row.endpoint for row in rows) == sorted(expected)
    for row in rows:
        sizes = expected[row.endpoint]
        assert (row.n_requests, row.max_size) == (len(sizes), sizes.max())
        for level, estimate in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert_within_rank_error(estimate, sizes, level)


def test_scorer_is_loaded_once_per_task(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_scorer():
        load_count.add(1)
        return MeanRevertingScorer()

    contexts = spark.range(1000, numPartitions=2).selectExpr(
        "id", "array(double(id)) AS context"
    )
    rows = score_contexts(contexts, load_scorer, 2, [0.5]).collect()
    assert sorted((row.id, row.h, row.forecast) for row in rows) == [
        (n, h, n) for n in range(1000) for h in (1, 2)
    ]
    assert load_count.value == 2


def test_invalid_scorer_output_shape_fails_job(spark):
    def transposed_scorer(contexts, horizon, levels):
        return np.zeros((len(contexts), len(levels), horizon)), np.zeros(
            (len(contexts), horizon)
        )

    with pytest.raises(PythonException, match="returned the shapes"):
        score_contexts(
            spark.sql("SELECT array(1.0D) AS context"),
            lambda: transposed_scorer,
            2,
            [0.5],
        ).collect()
