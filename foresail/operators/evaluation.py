"""Backtesting and model selection for the baseline forecasters. Imputed values are never scored."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.defaults import READINGS_PER_DAY, SMOOTHING_WEIGHT
from foresail.functions.arrays import array_mean, explode_horizon
from foresail.functions.numbers import denoise, integer_divide, rmse
from foresail.operators import baselines
from foresail.operators.blocks import BlockedWindow
from foresail.operators.history import collect_holdout_steps
from foresail.session import checkpoint

# Scores are compared at this many decimal places. Ties are broken alphabetically by model name.
_TIE_DECIMALS = 6
# Model used for a series with no scored values.
_FALLBACK_MODEL = "naive"
# Models whose parameters are running aggregates, so they can be fitted at every origin in a single pass.
_ROLLING_MODELS = ("naive", "mean", "drift")


def model_error(model: str) -> Column:
    """Return the model's forecast error for a row with its parameters, a step ``h`` and the ``actual`` value."""
    return F.expr(f"actual - {baselines.forecast_sql(model)}")


def score(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_scored`` and ``rmse`` from ``actual`` and ``forecast``, overall or per group."""
    error = F.col("actual") - F.col("forecast")
    return forecasts.groupBy(*group_cols).agg(
        F.count(error).alias("n_scored"), rmse(error).alias("rmse")
    )


def scores_by_step(fitted: DataFrame, holdout: int) -> DataFrame:
    """Return each model's pooled score at each holdout step, including steps with no scored values."""
    all_steps = fitted.sparkSession.range(1, numPartitions=1).select(
        explode_horizon(holdout)
    )
    steps = fitted.select("*", F.inline("held_out")).unionByName(
        all_steps, allowMissingColumns=True
    )
    scores = steps.groupBy("h").agg(_model_scores(baselines.MODELS).alias("scores"))
    return scores.select("h", F.inline("scores")).select(
        "model", "h", "n_scored", "rmse"
    )


def rank_models(fitted: DataFrame) -> DataFrame:
    """Rank the models by their score over all holdout values; ``place`` is the 1-based rank."""
    scores = fitted.select("*", F.inline("held_out")).agg(
        _model_scores(baselines.MODELS).alias("scores")
    )
    ranked = scores.select(
        F.posexplode(_sort_scores(F.col("scores"))).alias("index", "score")
    )
    return ranked.select("score.*", (F.col("index") + 1).alias("place"))


def select_best_models(
    history: DataFrame,
    holdout: int,
    season_length: int = READINGS_PER_DAY,
    alpha: float = SMOOTHING_WEIGHT,
) -> DataFrame:
    """Return each item's best ``model``, its holdout ``rmse`` and the parameters refitted on the full history."""
    fitted = history.groupBy("item_id").agg(
        *baselines.parameter_aggregates(holdout, season_length, alpha),
        collect_holdout_steps(holdout),
        F.struct(*baselines.parameter_aggregates(0, season_length, alpha)).alias(
            "refitted"
        ),
    )
    scored_steps_sql = "filter(held_out, step -> step.actual IS NOT NULL AND n > 0)"

    def score_model(model: str) -> Column:
        squared_errors = F.expr(
            f"transform({scored_steps_sql}, step -> pow(step.actual - {baselines.forecast_sql(model, 'step.h')}, 2))"
        )
        return F.struct(
            F.lit(model).alias("model"),
            F.sqrt(array_mean(squared_errors)).alias("rmse"),
        )

    best = _sort_scores(F.array(*map(score_model, baselines.MODELS)))[0]
    return fitted.withColumn("best", best).select(
        "item_id",
        F.when(F.col("best.rmse").isNull(), _FALLBACK_MODEL)
        .otherwise(F.col("best.model"))
        .alias("model"),
        denoise(F.col("best.rmse")).alias("rmse"),
        "refitted.*",
    )


def forecast_selected_models(selected_models: DataFrame, horizon: int) -> DataFrame:
    """Forecast each item with the model selected by ``select_best_models``."""
    forecast = denoise(baselines.forecast_by_model_name("model"))
    steps = selected_models.select("*", explode_horizon(horizon))
    return steps.select("item_id", "h", "model", "rmse", forecast.alias("forecast"))


def rolling_origin_scores(history: DataFrame, horizon: int) -> DataFrame:
    """Score each item and model over rolling origins spaced ``horizon`` steps apart, back to the start of the series."""
    origins = _fit_at_every_origin(history, horizon)
    scores = (
        origins.select("*", F.inline("steps"))
        .groupBy("item_id")
        .agg(
            F.count_if(F.col("h") == 1).alias("n_origins"),
            _model_scores(_ROLLING_MODELS).alias("scores"),
        )
    )
    return scores.select("*", F.inline("scores")).select(
        "item_id",
        "model",
        "n_origins",
        "n_scored",
        denoise(F.col("rmse")).alias("rmse"),
    )


def _fit_at_every_origin(history: DataFrame, horizon: int) -> DataFrame:
    """Return one row per fold of ``horizon`` steps, with parameters fitted on all preceding values."""
    age = F.col("age")
    step = F.struct(
        (horizon - age % horizon).alias("h"), F.col("target").alias("actual")
    )
    folds = history.groupBy("item_id", (-integer_divide(age, horizon)).alias("ts")).agg(
        F.count("*").alias("count"),
        F.sum("y").alias("total"),
        F.max_by("y", age).alias("opening"),
        F.min_by("y", age).alias("closing"),
        F.collect_list(step).alias("steps"),
    )

    blocks = BlockedWindow.of_series(checkpoint(folds))
    scanned = blocks.scan(
        within=[
            f"sum(count) OVER {blocks.rows_before} AS near_count",
            f"sum(total) OVER {blocks.rows_before} AS near_total",
            f"last(closing) OVER {blocks.rows_before} AS near_closing",
        ],
        summary=[
            "sum(count) AS count",
            "sum(total) AS total",
            "min_by(opening, ts) AS opening",
            "max_by(closing, ts) AS closing",
        ],
        across=[
            f"sum(count) OVER {blocks.earlier} AS far_count",
            f"sum(total) OVER {blocks.earlier} AS far_total",
            f"last(closing) OVER {blocks.earlier} AS far_closing",
            f"first(opening) OVER {blocks.all} AS first",
        ],
    )
    n = F.zeroifnull("near_count") + F.zeroifnull("far_count")
    total = F.zeroifnull("near_total") + F.zeroifnull("far_total")
    return scanned.filter(F.col("position") > 0).select(
        "item_id",
        "steps",
        "first",
        n.alias("n"),
        (total / n).alias("mean"),
        F.coalesce("near_closing", "far_closing").alias("last"),
    )


def _model_scores(models: Iterable[str]) -> Column:
    """Build an aggregate expression for an array with one (``model``, ``n_scored``, ``rmse``) struct per model."""
    n_scored = F.count("actual").alias("n_scored")
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("model"),
                n_scored,
                rmse(model_error(name)).alias("rmse"),
            )
            for name in models
        ]
    )


def _sort_scores(scores: Column) -> Column:
    """Sort an array of scores by rounded RMSE, then by model name, which must be the first struct field."""
    keyed = F.transform(
        scores,
        lambda entry: F.struct(
            F.round(entry["rmse"], _TIE_DECIMALS), entry.alias("entry")
        ),
    )
    return F.sort_array(keyed)["entry"]
