"""Shared query inputs: time series read from the raw tables, and the initial model."""

from pyspark.sql import DataFrame, SparkSession

from foresail.defaults import TRAINING_HORIZON
from foresail.models.linear import LinearForecaster
from foresail.models.store import save_forecaster
from foresail.operators.history import to_history
from foresail.operators.series import SeriesColumns, to_series
from foresail.session import run_folder, use_all_cores
from foresail.sources.measurements import extract_lines_from_contents
from foresail.sources.tables import read_table

TURBINE_COLUMNS = SeriesColumns(
    item="item_id", time="time_text", target="active_power", version="reading_id"
)
ROUTE_COLUMNS = SeriesColumns(item="route_id", time="row_no", target="passengers")
EVENT_COLUMNS = SeriesColumns(item="event_type", time="ts", target="value")
ORDER_COLUMNS = SeriesColumns(
    item="o_orderpriority", time="o_orderdate", target="o_totalprice"
)

# Sampling interval of the turbine loggers, in seconds.
READING_STEP_S = 600


def turbine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's power by wall-clock time, keeping the latest version of each reading."""
    return to_series(read_table(spark, data_dir, "turbine_readings"), TURBINE_COLUMNS)


def turbine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbine series with missing values forward-filled."""
    return to_history(turbine_series(spark, data_dir))


def route_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's monthly passenger counts, indexed by row number in the source file."""
    return to_series(read_table(spark, data_dir, "monthly_counts"), ROUTE_COLUMNS)


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route series with missing values forward-filled."""
    return to_history(route_series(spark, data_dir))


def measurement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of all measurement exports."""
    return extract_lines_from_contents(read_table(spark, data_dir, "measurement_files"))


def read_context_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``points`` of each context window to forecast."""
    return use_all_cores(
        read_table(spark, data_dir, "series_contexts").select("context_id", "points")
    )


def save_initial_model(spark: SparkSession) -> str:
    """Save the initial random-walk forecaster for a new installation and return its path."""
    path = run_folder(spark, "starter-model")
    save_forecaster(spark, LinearForecaster.untrained(TRAINING_HORIZON), path)
    return path
