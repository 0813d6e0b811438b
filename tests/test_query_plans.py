"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from foresail.plans import backtests, serving, shared_models, spreads
from foresail.sources.measurements import read_measurement_lines
from foresail.sources.request_files import read_request_lines


@pytest.fixture
def executed_plans(spark, tiny_dir, monkeypatch):
    """Provide a function that runs a query and returns the final physical plans of its checkpoints and result."""
    df_class, captured_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def capture_and_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    def run(query):
        captured_dfs.append(query(spark, tiny_dir))
        captured_dfs[-1].toArrow()
        plans = (
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )
        return "".join(plan.split("== Initial Plan ==")[0] for plan in plans)

    monkeypatch.setattr(df_class, "checkpoint", capture_and_checkpoint)
    return run


@pytest.mark.parametrize(
    "query",
    [
        spreads.residual_quantiles,
        backtests.leaderboard,
        backtests.rolling_origin_backtest,
        shared_models.train_fleet_forecaster,
    ],
)
def test_readings_are_scanned_once_parsed_once_and_never_broadcast(
    executed_plans, query
):
    plan = executed_plans(query)
    assert plan.count("FileScan") == 1
    assert plan.count("RLIKE") == 1
    assert "loaded_at" not in plan
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan)


@pytest.mark.parametrize("read", [read_measurement_lines, read_request_lines])
def test_line_numbering_scans_text_files_once(executed_plans, tmp_path, read):
    (tmp_path / "lines.csv").write_text("a\nb\n")
    assert (
        executed_plans(lambda spark, _: read(spark, str(tmp_path))).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [serving.json_requests, serving.request_facts, serving.endpoint_routed_forecast],
)
def test_request_bodies_are_parsed_once(executed_plans, query):
    assert executed_plans(query).count("parse(") == 1
