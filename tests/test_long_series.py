"""Tests that splitting series into blocks and chunks preserves results. Tiny chunks exercise many boundaries."""

import json

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F
from foresail.operators import evaluation, gaps, grid, steps
from foresail.operators.blocks import BlockedWindow, add_row_number
from foresail.operators.history import recent_history, to_history
from foresail.operators.requests import build_request_bodies
from tests.builders import (
    make_history,
    make_series,
    make_mean_reverting_series,
    rmse,
    to_pandas,
)
from tests.comparison import assert_same_rows

ITEMS = {
    "long": make_mean_reverting_series(203, seed=1),
    "two chunks exactly": make_mean_reverting_series(16, seed=2),
    "one chunk exactly": make_mean_reverting_series(8, seed=3),
    "one more": make_mean_reverting_series(9, seed=4),
    "ties": np.array([0.0, 0.0, 1.0] * 20),
    "constant": np.full(30, 1e9 + 0.1),
    "single": np.array([4.0]),
}
CHUNK_SIZE = 8


@pytest.fixture(scope="module")
def history(spark):
    return make_history(spark, ITEMS)


def group_by_item(df, sort_col):
    return dict(iter(to_pandas(df).sort_values(sort_col).groupby("item_id")))


@pytest.mark.parametrize("per_second", [1, 10**3, -(10**6), 10**9])
def test_epoch_timestamps_are_grouped_into_large_blocks(spark, per_second):
    series = spark.range(100_000).selectExpr(
        "'a' AS item_id", f"(1700000000 + id * 60) * {per_second} AS ts", "id"
    )
    scanned = BlockedWindow.of_series(series).scan()
    assert 15 < scanned.select("block").distinct().count() < 30
    assert scanned.where(
        F.col("id") != F.col("position" if per_second > 0 else "age")
    ).isEmpty()


def test_request_bodies_contain_full_series_in_order(history):
    for row in build_request_bodies(history, 5, CHUNK_SIZE).collect():
        assert json.loads(row.body) == {
            "series": ITEMS[row.item_id].tolist(),
            "prediction_length": 5,
        }


def test_fills_gaps_across_all_null_blocks(spark):
    values = [None, 1, None, None, None, None, None, 7, None]
    series = make_series(spark, {"a": values, "b": [None, None]}, spacing=10_000)
    assert_array_equal(
        group_by_item(gaps.fill_forward(series), "ts")["a"]["filled"],
        [np.nan, 1, 1, 1, 1, 1, 1, 7, 7],
    )
    assert_allclose(
        group_by_item(gaps.fill_linear(series), "ts")["a"]["filled"],
        [np.nan, 1, 2, 3, 4, 5, 6, 7, np.nan],
    )
    assert_array_equal(
        group_by_item(gaps.fill_zero(series), "ts")["b"]["filled"], [0, 0]
    )


def test_tail_selects_last_rows_across_blocks(spark):
    tails = group_by_item(
        steps.tail(make_series(spark, {"a": range(9), "b": [5]}, spacing=10_000), 4),
        "pos",
    )
    assert tails["a"][["pos", "target"]].values.tolist() == [
        [0, 5],
        [1, 6],
        [2, 7],
        [3, 8],
    ]
    assert tails["b"]["pos"].tolist() == [0]


@pytest.mark.parametrize("limit_before_shuffle", ["1000", "-1"])
def test_recent_history_matches_tail_of_full_history(
    spark, settings, limit_before_shuffle
):
    settings("spark.sql.optimizer.windowGroupLimitThreshold", limit_before_shuffle)
    all_gap_patterns = {
        f"{n:08b}": [t if n >> t & 1 else None for t in range(8)] for n in range(256)
    }
    series = make_series(spark, all_gap_patterns, spacing=10_000)
    assert_same_rows(
        recent_history(series, 3).toArrow(),
        to_history(series).where("age < 3").toArrow(),
    )


def test_rolling_origin_scores_accumulate_across_blocks(spark):
    values = np.random.default_rng(6).normal(0, 1, 40_001).cumsum()
    scores = to_pandas(
        evaluation.rolling_origin_scores(
            to_history(make_series(spark, {"a": values})), 2
        )
    )
    n = np.arange(1, len(values), 2)[:, None]
    h = np.array([1, 2])
    forecasts = {
        "naive": values[n - 1],
        "mean": values.cumsum()[n - 1] / n,
        "drift": values[n - 1] + h * (values[n - 1] - values[0]) / np.maximum(n - 1, 1),
    }
    assert scores[["n_origins", "n_scored"]].values.tolist() == [[20_000, 40_000]] * 3
    assert_allclose(
        scores["rmse"],
        [rmse(values[n - 1 + h], forecasts[model]) for model in scores["model"]],
    )


def test_complete_grid_fills_every_slot_in_year_long_gap(spark):
    slots = spark.sql(
        "SELECT 'a' AS item_id, explode(array('2024-01-01', '2025-01-01')) AS ts, 1.0D AS target"
    )
    full_grid = grid.complete_grid(
        slots.withColumn("ts", F.col("ts").cast("timestamp_ntz")), 600
    )
    counts = full_grid.agg(
        F.count("*"), F.count_distinct("ts"), F.count("target")
    ).first()
    assert tuple(counts) == (366 * 144 + 1, 366 * 144 + 1, 2)


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).select(
        (F.col("id") % 10 == 0).alias("rare"), F.col("id").cast("string").alias("key")
    )
    for _, group in (
        to_pandas(add_row_number(df, "rare", "key", "n"))
        .sort_values("key")
        .groupby("rare")
    ):
        assert group["n"].tolist() == list(range(1, len(group) + 1))
