"""Builders for small test series, and brute-force reference implementations of the operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import run_sql


def make_history(
    spark: SparkSession, values_by_item: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build a history DataFrame from each item's non-null values, with rows in random order."""
    rows = [
        {
            "item_id": item_id,
            "ts": t,
            "target": float(y),
            "y": float(y),
            "age": len(values) - 1 - t,
        }
        for item_id, values in values_by_item.items()
        for t, y in enumerate(values)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows).take(np.random.default_rng(0).permutation(len(rows)))
    )


def make_series(
    spark: SparkSession,
    values_by_item: Mapping[str, Sequence[float | None]],
    spacing: int = 1,
) -> DataFrame:
    """Build a series DataFrame from each item's values, with ``ts`` increasing in steps of ``spacing``."""
    rows = [
        {
            "item_id": item_id,
            "ts": t * spacing,
            "target": None if y is None else float(y),
        }
        for item_id, values in values_by_item.items()
        for t, y in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1]))


def make_mean_reverting_series(
    length: int, seed: int, persistence: float = 0.7
) -> np.ndarray:
    """Generate an AR(1) series with mean 100 and autoregressive coefficient ``persistence``."""
    values = np.random.default_rng(seed).normal(0, 5, length)
    for t in range(1, length):
        values[t] += persistence * values[t - 1]
    return 100 + values


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def filled_values(history_sql: str, data_dir: str) -> dict[object, np.ndarray]:
    """Return each item's gap-filled values in time order, computed by DuckDB."""
    table = run_sql(
        f"WITH {history_sql} SELECT item_id, list(y ORDER BY t) AS y FROM history GROUP BY 1",
        data_dir,
    )
    return {row["item_id"]: np.array(row["y"], float) for row in table.to_pylist()}


def smooth(values: Sequence[float], alpha: float) -> tuple[np.ndarray, float]:
    """Run simple exponential smoothing in a loop and return the level at each step and the one-step-ahead RMSE."""
    levels = [values[0]]
    for value in values[1:]:
        levels.append(alpha * value + (1 - alpha) * levels[-1])
    return np.array(levels), (
        rmse(np.array(values[1:]), np.array(levels[:-1])) if len(values) > 1 else np.nan
    )


def rmse(actual, forecast) -> float:
    return float(np.sqrt(np.nanmean((actual - forecast) ** 2)))


def assert_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float, relative_error: float = 0.001
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1
