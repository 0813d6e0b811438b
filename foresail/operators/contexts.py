"""Operations on contexts (model input arrays): float32 casting, padding, scaling and baseline forecasting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.functions.arrays import array_mean, evaluate_once, explode_quantiles
from foresail.functions.numbers import MIN_SPREAD, denoise, finite_or_null, is_finite
from foresail.operators.quantiles import context_change_quantiles
from foresail.operators.scoring import Scorer, score_contexts
from foresail.operators.skew import with_group_maximum


def cast_to_float32(contexts: DataFrame, column: str) -> DataFrame:
    """Add a float32 copy of the array and count the finite values that change or overflow in the cast."""
    finite_values = F.filter(column, is_finite)
    n_changed = F.array_size(
        F.filter(
            finite_values, lambda value: value.cast("float").cast("double") != value
        )
    )
    n_overflow = F.array_size(
        F.filter(finite_values, lambda value: ~is_finite(value.cast("float")))
    )
    return contexts.select(
        "*",
        F.col(column).cast("array<float>").alias("narrowed"),
        F.zeroifnull(n_changed).alias("n_changed"),
        F.zeroifnull(n_overflow).alias("n_overflow"),
    )


def pad_left(
    contexts: DataFrame, column: str, batch_col: str, row_id_col: str
) -> DataFrame:
    """Add ``padded``: the array left-padded with ``n_pad`` NaNs to the maximum length in its batch (``width``)."""
    nan = F.lit(float("nan"))
    values = F.coalesce(
        F.transform(column, lambda value: F.coalesce(value, nan)), F.array()
    )
    with_length = contexts.withColumn("length", F.zeroifnull(F.array_size(column)))
    return (
        with_group_maximum(with_length, batch_col, "length", "width", row_id_col)
        .withColumn("n_pad", F.col("width") - F.col("length"))
        .withColumn("padded", F.concat(F.array_repeat(nan, F.col("n_pad")), values))
    )


def standardise(contexts: DataFrame, column: str) -> DataFrame:
    """Return one row per ``pos`` with its z-score (``scaled``), using the ``loc`` and ``spread`` of the array's finite values."""
    finite_values, loc = F.col("known"), F.col("loc")
    # The mean of identical values can have floating-point rounding error, which a tiny spread would amplify.
    mean = F.when(
        F.array_min(finite_values) == F.array_max(finite_values),
        F.get(finite_values, 0),
    ).otherwise(array_mean(finite_values))
    stddev = F.sqrt(array_mean(finite_values, lambda value: (value - loc) ** 2))
    passthrough_cols = [name for name in contexts.columns if name != column]
    return (
        contexts.select("*", evaluate_once(known=F.filter(column, is_finite)))
        .select("*", evaluate_once(loc=mean))
        .select(
            "*",
            evaluate_once(
                spread=F.when(loc.isNotNull(), F.greatest(stddev, F.lit(MIN_SPREAD)))
            ),
        )
        .select(
            *passthrough_cols,
            "loc",
            "spread",
            F.posexplode(column).alias("pos", "value"),
        )
        .withColumn(
            "scaled", denoise((finite_or_null(F.col("value")) - loc) / F.col("spread"))
        )
        .select(*passthrough_cols, "pos", denoise(loc).alias("loc"), "spread", "scaled")
    )


def last_value_quantiles(
    contexts: DataFrame, values: Column, horizon: int, levels: Sequence[float]
) -> DataFrame:
    """Forecast each context, step ``h`` and level as the last finite value plus that quantile of the h-step changes.

    Missing values are forward-filled. Contexts with no finite values are dropped.
    """
    last_value = F.try_element_at(F.filter(values, is_finite), F.lit(-1))
    changes = context_change_quantiles(values, range(1, horizon + 1), levels)
    return (
        contexts.select("*", evaluate_once(point_forecast=last_value, changes=changes))
        .dropna(subset="point_forecast")
        .select("*", F.posexplode("changes").alias("step", "by_level"))
        .select("*", explode_quantiles(levels, F.col("by_level"), "change"))
        .select(
            *contexts.columns,
            (F.col("step") + 1).alias("h"),
            "level_pct",
            denoise(F.col("point_forecast")).alias("point_forecast"),
            denoise(F.col("point_forecast") + F.col("change")).alias("forecast"),
        )
    )


def scorer_quantiles(
    contexts: DataFrame,
    column: str,
    load_scorer: Callable[[], Scorer],
    horizon: int,
    levels: Sequence[float],
) -> DataFrame:
    """Run a scorer on the contexts as float32 arrays and return one row per context, step ``h`` and quantile level.

    Contexts with no finite values after the cast are dropped.
    """
    passthrough_cols = [name for name in contexts.columns if name != column]
    float32_contexts = contexts.select(
        *passthrough_cols, F.col(column).cast("array<float>").alias("context")
    )
    scored = score_contexts(
        float32_contexts.filter(F.exists("context", is_finite)),
        load_scorer,
        horizon,
        levels,
    )
    return (
        scored.withColumnRenamed("forecast", "point_forecast")
        .select("*", explode_quantiles(levels, F.col("quantiles"), "forecast"))
        .select(*passthrough_cols, "h", "level_pct", "point_forecast", "forecast")
    )
