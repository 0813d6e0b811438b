"""Preparation of series for model training, and train/holdout splits.

A *history* is a series without gaps. ``y`` is the forward-filled target, rows before the first non-null value
are dropped, and ``age`` counts back from the latest row, which has age 0. The original ``target`` is retained
so that imputed values are never scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresail.functions.arrays import collect_ordered_list
from foresail.operators.gaps import with_known_neighbours

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def to_history(series: DataFrame) -> DataFrame:
    """Return the history (``item_id``, ``ts``, ``age``, ``y``, ``target``) of each series that has a non-null value."""
    return history_in_blocks(series).drop("block")


def history_in_blocks(series: DataFrame, last: int | None = None) -> DataFrame:
    """Return the history, or its ``last`` rows, with a ``block`` column. Grouping by item and block needs no shuffle."""
    filled = with_known_neighbours(
        series.select("item_id", "ts", "target"), "before", last=last
    )
    return filled.withColumnRenamed("before", "y").dropna(subset="y")


def recent_history(series: DataFrame, length: int) -> DataFrame:
    """Return each item's last ``length`` rows of ``to_history`` without shuffling older rows.

    The latest ``length`` non-null rows and ``length`` null rows cover the result and any value needed to forward-fill it.
    Spark applies this window group limit in each task before the shuffle, but only up to a configured threshold.
    """
    if length > int(series.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return history_in_blocks(series, length).drop("block")
    rank_window = Window.partitionBy("item_id", F.isnull("target")).orderBy(
        F.desc("ts")
    )
    candidates = series.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= length
    )
    item_window = Window.partitionBy("item_id").orderBy("ts")
    n_rows = F.count("*").over(
        item_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    filled = candidates.select(
        "item_id",
        "ts",
        "target",
        F.last("target", ignorenulls=True).over(item_window).alias("y"),
        (n_rows - F.row_number().over(item_window)).alias("age"),
    )
    return filled.filter(F.col("age") < length).dropna(subset="y")


def exclude_holdout(history: DataFrame, holdout: int) -> DataFrame:
    """Return the history as of ``holdout`` steps ago. Series with at most ``holdout`` rows are dropped."""
    return history.filter(F.col("age") >= holdout).withColumn(
        "age", F.col("age") - holdout
    )


def collect_holdout_steps(holdout: int) -> Column:
    """Build an aggregate that collects a history's last ``holdout`` rows as (``h``, ``ts``, ``actual``) structs."""
    step = f"struct(int({holdout} - age) AS h, ts, target AS actual)"
    return F.expr(
        f"sort_array(collect_list(if(age < {holdout}, {step}, NULL))) AS held_out"
    )


def split_holdout(series: DataFrame, holdout: int) -> DataFrame:
    """Label each history row as ``train`` or as ``holdout`` step ``h``. At least one row is left for training."""
    age = F.col("age")
    columns = ("item_id", "ts", "target")
    # The window covers only the latest holdout + 1 rows, and is full if and only if the series is long enough.
    is_long_enough = F.max(age).over(Window.partitionBy("item_id")) == holdout
    h = F.when((age < holdout) & is_long_enough, (holdout - age).cast("int"))
    latest_rows = history_in_blocks(series, holdout + 1).select(*columns, h.alias("h"))
    all_rows = (
        to_history(series)
        .filter(age > holdout)
        .select(*columns)
        .unionByName(latest_rows, allowMissingColumns=True)
    )
    return all_rows.select(
        *columns, F.when(F.isnull("h"), "train").otherwise("holdout").alias("kind"), "h"
    )


def to_contexts(history: DataFrame, length: int, holdout: int = 0) -> DataFrame:
    """Return each item's ``context`` (up to ``length`` values before the holdout) and its ``held_out`` steps."""
    age = F.col("age")
    return (
        history.filter(age < holdout + length)
        .groupBy("item_id")
        .agg(
            collect_ordered_list(F.col("y"), -age, where=age >= holdout).alias(
                "context"
            ),
            collect_holdout_steps(holdout),
        )
        .filter(F.size("context") > 0)
    )
