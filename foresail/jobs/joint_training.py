"""Job that trains a multivariate forecaster and evaluates it on each item's latest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.defaults import TRAINING_HORIZON
from foresail.functions.numbers import finite_or_null
from foresail.jobs.settings import require_settings, validate_paths
from foresail.models.joint import JointForecaster, to_joint_history
from foresail.models.store import load_joint_forecaster, save_forecaster
from foresail.operators.history import exclude_holdout
from foresail.operators.series import (
    SERIES_KEY,
    SeriesColumns,
    get_latest_records,
    to_points,
)
from foresail.session import checkpoint


def train_joint_forecaster(
    raw_df: DataFrame,
    columns: SeriesColumns,
    measures: Sequence[str],
    output_path: str | None,
    horizon: int = TRAINING_HORIZON,
) -> DataFrame:
    """Hold out each item's last ``horizon`` rows, train and save a model, then reload it to forecast the holdout.

    Rows are deduplicated by item and time, keeping the entire row with the highest version. Returns ``item_id``,
    ``measure``, ``h``, ``ts``, ``actual`` and ``forecast`` for each measure that has a value before the holdout.
    """
    require_settings(measures=measures)
    validate_paths(raw_df.sparkSession, output_path=output_path)
    value_cols = [f"value_{i}" for i in range(len(measures))]
    typed_df = raw_df.withColumns(
        {
            name: finite_or_null(F.col(measure).try_cast("double"))
            for name, measure in zip(value_cols, measures)
        }
    )
    version_cols = [columns.version] if columns.version else []
    series_df = get_latest_records(
        to_points(typed_df, columns, keep=[*version_cols, *value_cols]).drop("target"),
        SERIES_KEY,
        version_cols,
    )
    history_df = checkpoint(to_joint_history(series_df, value_cols))

    train_df = exclude_holdout(history_df, horizon)
    model = JointForecaster.fit(train_df, len(measures), horizon)
    save_forecaster(raw_df.sparkSession, model, output_path, measures=list(measures))
    forecasts_df = load_joint_forecaster(raw_df.sparkSession, output_path).forecast(
        train_df
    )

    holdout_df = history_df.filter(F.col("age") < horizon).withColumn(
        "h", (horizon - F.col("age")).cast("int")
    )
    measure, actual = (
        values[F.col("measure_no")]
        for values in (F.lit(list(measures)), F.col("targets"))
    )
    evaluation_df = forecasts_df.join(holdout_df, ["item_id", "h"])
    return evaluation_df.select(
        "item_id",
        measure.alias("measure"),
        "h",
        "ts",
        actual.alias("actual"),
        "forecast",
    )
