"""Test that partition counts for grouping and sorting scale with table size without changing the results."""

import re
from pathlib import Path

import pytest

from foresail.plans import backtests, shared_models
from tests.comparison import assert_same_rows


@pytest.fixture
def spread_keys(spark, awkward_dir, monkeypatch):
    """Return a function that runs a query with a low bytesPerTask to simulate a large readings table.

    It checks the rows against a default run and returns the partition keys of the shuffles scaled to the input size.
    """
    conf_key = "spark.foresail.bytesPerTask"
    num_tasks = spark.sparkContext.defaultParallelism + 3
    input_bytes = sum(
        file.stat().st_size
        for file in Path(awkward_dir, "turbine_readings.parquet").iterdir()
    )
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def capture_and_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    def run(query):
        expected = query(spark, awkward_dir).toArrow()
        monkeypatch.setattr(dataframe_cls, "checkpoint", capture_and_checkpoint)
        spark.conf.set(conf_key, -(-input_bytes // num_tasks))
        captured_dfs.append(query(spark, awkward_dir))
        assert_same_rows(captured_dfs[-1].toArrow(), expected)
        executed_plans = (
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )
        final_plans = "".join(
            plan.split("== Initial Plan ==")[0] for plan in executed_plans
        )
        shuffle_keys = re.findall(
            rf"- Exchange hashpartitioning\(([^()]*), {num_tasks}\), REPARTITION_BY_NUM",
            final_plans,
        )
        return sorted(re.sub(r"#\w+", "", keys) for keys in shuffle_keys)

    yield run
    spark.conf.unset(conf_key)


def test_dated_training_scales_partitions_across_checkpoints(spread_keys):
    assert spread_keys(shared_models.dated_fleet_forecast) == ["item_id, block"] * 3 + [
        "item_id, slot"
    ]


def test_backtest_holdout_selection_repartitions_by_item_and_block(spread_keys):
    assert spread_keys(backtests.backtest_rmse) == ["item_id, block"]
