"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foresail.defaults import (
    INTERVAL_QUANTILE_LEVELS,
    DECILES,
    MONTHLY_HORIZON,
    TARGET_COLUMN,
    TIME_LIMIT_S,
    TRAINING_HORIZON,
)
from foresail.jobs import classification, ingest, serving, training, transfer
from foresail.jobs.dated_training import train_dated_forecaster
from foresail.jobs.joint_training import train_joint_forecaster
from foresail.jobs.outlook import forecast_with_history
from foresail.jobs.settings import SettingsError, require_settings
from foresail.models.classifier import BOOSTING_ROUNDS
from foresail.models.exported import ExportedForecaster
from foresail.models.store import (
    FORECASTERS,
    IncompleteModelError,
    load_forecaster,
    save_forecaster,
)
from foresail.models.transformer import TransformerForecaster
from foresail.operators.catalog import list_archives
from foresail.operators.history import recent_history, to_history
from foresail.operators.series import SeriesColumns, to_series
from foresail.session import build_session
from foresail.sources.files import read_bytes, spark_path
from foresail.sources.measurements import read_column_series, read_measurement_lines
from foresail.sources.objects import read_objects
from foresail.sources.outputs import read_output, write_table
from foresail.sources.request_files import read_request_files, read_request_lines
from foresail.sources.tables import SCHEMAS, stream_parquet
from foresail.streaming import requests as request_streams
from foresail.streaming import series as series_streams

Command = Callable[[SparkSession, Namespace], None]


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text!r} is not a whole number above 0")
    return int(text)


_REQUEST_SCHEMA = SCHEMAS["forecast_requests"]
_PATHS = {
    "data": "the input: a local path, or s3://bucket/key",
    "output": "where the result is stored",
    "model": "a saved model: a folder or, for a forecaster, also a .tar.gz archive",
    "base_model": "the saved forecaster that training continues from",
    "store": "the root of the model store",
}
_OPTIONS = {
    "item": {
        "default": "item_id",
        "help": "the column that names the series; '' if there is only one",
    },
    "time": {
        "default": "ts",
        "help": "the column with the time, a time text or a position",
    },
    "target": {"default": "target", "help": "the column to forecast"},
    "version": {
        "help": "the column whose highest value wins among rows of one item and time"
    },
    "schema": {
        "default": SCHEMAS["turbine_readings"],
        "help": "the columns of the streamed Parquet files",
    },
    "column": {"default": TARGET_COLUMN, "help": "the CSV column to forecast"},
    "horizon": {
        "type": _positive,
        "default": TRAINING_HORIZON,
        "help": "steps to forecast",
    },
    "levels": {
        "type": float,
        "nargs": "+",
        "default": DECILES,
        "help": "quantile levels",
    },
    "kind": {
        "choices": list(FORECASTERS),
        "default": "linear",
        "help": "the kind of forecaster",
    },
    "kinds": {
        "choices": list(FORECASTERS),
        "nargs": "+",
        "default": ["linear"],
        "help": "forecasters to try",
    },
    "time_limit": {
        "type": int,
        "default": TIME_LIMIT_S,
        "help": "seconds after which no further work starts",
    },
    "refit": {
        "action": "store_true",
        "help": "train the best model again on all values",
    },
    "using": {
        "metavar": "MODEL",
        "help": "a saved forecaster; without one, a model is learnt from the data",
    },
    "format": {
        "choices": ["table", "files", "lines"],
        "default": "files",
        "help": "how the requests are kept",
    },
    "partition_hours": {
        "type": _positive,
        "default": ingest.PARTITION_HOURS,
        "help": "hours per partition",
    },
    "interval": {
        "help": "keep running with a batch this often, such as '1 minute'; else stop when caught up"
    },
    "buckets": {
        "type": _positive,
        "default": series_streams.ITEM_BUCKETS,
        "help": "partitions to spread items over",
    },
    "fits": {
        "type": _positive,
        "default": 1,
        "help": "how often to fit, each time continuing from the last",
    },
    "measures": {
        "nargs": "+",
        "required": True,
        "help": "the columns to forecast together",
    },
    "features": {
        "nargs": "+",
        "required": True,
        "help": "the names of the features, in the order of a CSV's fields",
    },
    "trees": {
        "type": _positive,
        "default": BOOSTING_ROUNDS,
        "help": "the number of boosted trees",
    },
    "rows": {"type": int, "default": 20, "help": "the number of rows to print"},
    "choice": {"required": True, "help": "numbers from the listing, such as '2, 5'"},
}
_SERIES_OPTIONS = ("item", "time", "target", "version")
_COMMANDS: list[tuple[Command, Sequence[str], dict]] = []


def _register_command(
    *arg_names: str, **defaults: object
) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given paths and options."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, arg_names, defaults))
        return handler

    return register


def _get_series_columns(args: Namespace) -> SeriesColumns:
    return SeriesColumns(args.item, args.time, args.target, args.version)


def _read_input_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_output(spark, args.data)


def _read_input_series(spark: SparkSession, args: Namespace) -> DataFrame:
    return to_series(_read_input_table(spark, args), _get_series_columns(args))


def _read_input_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return stream_parquet(spark, args.data, schema)


def _print_training_summary(result: training.TrainingResult, args: Namespace) -> None:
    print(
        json.dumps(
            {"model": args.output, "best": result.best, "holdout_rmse": result.scores}
        )
    )


def _print_transfer_summary(manifest_df: DataFrame) -> None:
    n_failed = manifest_df.dropna(subset="error").count()
    print(json.dumps({"stored": manifest_df.count() - n_failed, "failed": n_failed}))
    if n_failed:
        raise SystemExit(1)


@_register_command("data", "output")
def upload(spark: SparkSession, args: Namespace) -> None:
    """Upload measurement files to a store's data directory."""
    _print_transfer_summary(transfer.upload_folder(spark, args.data, args.output))


@_register_command("data", "output", "column")
def parse(spark: SparkSession, args: Namespace) -> None:
    """Parse measurement CSV files into typed rows and quarantine invalid lines."""
    ingest.ingest_lines(
        read_measurement_lines(spark, args.data, args.column), args.output
    )


@_register_command("data", "output", *_SERIES_OPTIONS)
def shape(spark: SparkSession, args: Namespace) -> None:
    """Convert a Parquet table of readings into a series table, deduplicated by item and time."""
    ingest.ingest_series(
        _read_input_table(spark, args), _get_series_columns(args), args.output
    )


@_register_command("data", "output", *_SERIES_OPTIONS, "partition_hours")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet batch of new, late and corrected readings into a series table."""
    ingest.upsert_readings(
        _read_input_table(spark, args),
        _get_series_columns(args),
        args.output,
        args.partition_hours,
    )


@_register_command("output", "kind", "horizon")
def new_model(spark: SparkSession, args: Namespace) -> None:
    """Save an untrained forecaster that can be served immediately or used as a base model."""
    save_forecaster(spark, FORECASTERS[args.kind].untrained(args.horizon), args.output)


@_register_command("data", "output")
def import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a pretrained forecaster from a .onnx file or a Parquet table of transformer weights."""
    if args.data.endswith(".onnx"):
        model = ExportedForecaster.from_graph(read_bytes(spark, args.data))
    else:
        model = TransformerForecaster.from_table(_read_input_table(spark, args))
    save_forecaster(spark, model, args.output)


@_register_command(
    "base_model", "data", "output", "column", "horizon", "time_limit", "refit"
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Continue training a base model on measurement CSV files and publish the best model by holdout RMSE."""
    options = training.TrainingOptions(
        args.column, args.horizon, args.time_limit, args.refit
    )
    _print_training_summary(
        training.train_from_csv(
            spark, args.base_model, args.data, args.output, options
        ),
        args,
    )


@_register_command(
    "data", "output", *_SERIES_OPTIONS, "kinds", "horizon", "time_limit", "refit"
)
def train_fleet(spark: SparkSession, args: Namespace) -> None:
    """Train new forecasters on a Parquet table of readings and publish the best by holdout RMSE."""
    options = training.TrainingOptions(
        args.target, args.horizon, args.time_limit, args.refit
    )
    initial_models = {
        kind: FORECASTERS[kind].untrained(args.horizon) for kind in args.kinds
    }
    _print_training_summary(
        training.train_forecaster(
            _read_input_series(spark, args), args.output, options, initial_models
        ),
        args,
    )


@_register_command(
    "data", "output", *_SERIES_OPTIONS, "horizon", "levels", "time_limit", "refit"
)
def train_dated(spark: SparkSession, args: Namespace) -> None:
    """Resample each series to its own regular time grid, train a model and write timestamped forecasts."""
    options = training.TrainingOptions(
        args.target, args.horizon, args.time_limit, args.refit, args.levels
    )
    forecasts_df = train_dated_forecaster(
        _read_input_series(spark, args), args.output, options
    )
    write_table(forecasts_df, spark_path(args.output, "forecasts"))


@_register_command("data", "output", "item", "time", "version", "measures", "horizon")
def train_joint(spark: SparkSession, args: Namespace) -> None:
    """Train a multivariate forecaster and write its forecasts for each item's latest rows."""
    columns = SeriesColumns(args.item, args.time, args.measures[0], args.version)
    model_path = spark_path(args.output, "model")
    forecasts_df = train_joint_forecaster(
        _read_input_table(spark, args), columns, args.measures, model_path, args.horizon
    )
    write_table(forecasts_df, spark_path(args.output, "forecasts"))


@_register_command(
    "base_model", "data", "output", *_SERIES_OPTIONS, "time_limit", "fits"
)
def fine_tune(spark: SparkSession, args: Namespace) -> None:
    """Fine-tune a base model on all values in a Parquet table and save the result as a separate model."""
    training.fine_tune(
        to_history(_read_input_series(spark, args)),
        args.base_model,
        args.output,
        args.time_limit,
        args.fits,
    )


@_register_command("model", "data", "output", *_SERIES_OPTIONS, "horizon", "levels")
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast every series in a Parquet table with a saved model."""
    model = load_forecaster(spark, args.model)
    context_df = recent_history(_read_input_series(spark, args), model.context_length)
    write_table(model.forecast(context_df, args.horizon, args.levels), args.output)


@_register_command(
    "data",
    "output",
    "column",
    "horizon",
    "levels",
    "using",
    horizon=MONTHLY_HORIZON,
    levels=INTERVAL_QUANTILE_LEVELS,
)
def outlook(spark: SparkSession, args: Namespace) -> None:
    """Write a CSV column's history, forecast and prediction interval to one table for plotting."""
    model = load_forecaster(spark, args.using) if args.using else None
    series_df = read_column_series(spark, args.data, args.column)
    write_table(
        forecast_with_history(series_df, args.horizon, args.levels, model), args.output
    )


@_register_command("data", "output", *_SERIES_OPTIONS, "horizon")
def write_requests(spark: SparkSession, args: Namespace) -> None:
    """Export each series in a Parquet table as a JSON request."""
    serving.export_requests(
        to_history(_read_input_series(spark, args)), args.horizon, args.output
    )


@_register_command("model", "data", "output", "format")
def serve(spark: SparkSession, args: Namespace) -> None:
    """Serve JSON requests from a Parquet table, individual files or JSON Lines files."""
    readers = {"files": read_request_files, "lines": read_request_lines}
    requests_df = (
        _read_input_table(spark, args)
        if args.format == "table"
        else readers[args.format](spark, args.data)
    )
    serving.serve(requests_df, args.model, args.output)


@_register_command("data", "output", "features", "trees")
def classify(spark: SparkSession, args: Namespace) -> None:
    """Train the boosted classifier on a labelled Parquet table and score all rows."""
    _, model_path = classification.train_classifier(
        _read_input_table(spark, args), args.features, args.output, args.trees
    )
    print(json.dumps({"model": model_path}))


@_register_command("data", "output", "features", "trees")
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train the boosted classifier on existing headerless CSV files with the label in the first column."""
    result = classification.train_on_matrix(
        spark, args.data, args.features, args.output, args.trees
    )
    print(json.dumps(result._asdict()))


@_register_command("model", "data", "output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of new rows with a saved classifier."""
    classification.score_samples(
        _read_input_table(spark, args), args.model, args.output
    )


@_register_command("store")
def list_models(spark: SparkSession, args: Namespace) -> None:
    """Print a numbered list of the model archives in a store."""
    for archive in (
        list_archives(read_objects(spark, args.store))
        .orderBy("list_no")
        .toLocalIterator()
    ):
        print(archive.list_no, archive.object_key, sep="\t")


@_register_command("store", "output", "choice")
def fetch_models(spark: SparkSession, args: Namespace) -> None:
    """Download model archives from a store by list number."""
    _print_transfer_summary(
        transfer.fetch_models(spark, args.store, args.choice, args.output)
    )


@_register_command("model", "store")
def publish_model(spark: SparkSession, args: Namespace) -> None:
    """Archive a saved forecaster's directory and publish it to a store as a base model."""
    print(
        json.dumps(
            {"model": transfer.publish_base_model(spark, args.model, args.store)}
        )
    )


@_register_command("data", "output", "interval", "partition_hours")
def stream_files(spark: SparkSession, args: Namespace) -> None:
    """Stream new and re-exported measurement CSV files from a directory into a series table."""
    series_streams.ingest_folder(
        spark, args.data, args.output, args.interval, args.partition_hours
    ).wait()


@_register_command(
    "data", "output", "schema", *_SERIES_OPTIONS, "interval", "partition_hours"
)
def stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Update hourly series from a Parquet stream of readings."""
    readings_df = _read_input_stream(spark, args, args.schema)
    series_streams.hourly_series(
        readings_df,
        _get_series_columns(args),
        args.output,
        args.interval,
        args.partition_hours,
    ).wait()


@_register_command("data", "output", "schema", *_SERIES_OPTIONS, "interval", "buckets")
def stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Update each item's short-term forecast from a Parquet stream of readings."""
    readings_df = _read_input_stream(spark, args, args.schema)
    series_streams.latest_forecasts(
        readings_df, _get_series_columns(args), args.output, args.interval, args.buckets
    ).wait()


@_register_command("model", "data", "output", "interval")
def stream_serve(spark: SparkSession, args: Namespace) -> None:
    """Serve forecast requests from a Parquet stream."""
    requests_df = _read_input_stream(spark, args, _REQUEST_SCHEMA)
    request_streams.serve_stream(
        requests_df, args.model, args.output, args.interval
    ).wait()


@_register_command("data", "output", "interval")
def stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Update hourly load metrics per endpoint from a Parquet stream of requests."""
    requests_df = _read_input_stream(spark, args, _REQUEST_SCHEMA)
    request_streams.request_metrics(requests_df, args.output, args.interval).wait()


@_register_command("data", "rows")
def show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a job's output as JSON lines."""
    for row in (
        _read_input_table(spark, args)
        .limit(args.rows)
        .selectExpr("to_json(struct(*))")
        .collect()
    ):
        print(row[0])


def build_parser() -> ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = ArgumentParser(
        prog="foresail", description="Time-series forecasting jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler, arg_names, defaults in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for name in arg_names:
            arg_spec = (
                {"required": True, "help": _PATHS[name]}
                if name in _PATHS
                else _OPTIONS[name]
            )
            subparser.add_argument(f"--{name.replace('_', '-')}", **arg_spec)
        subparser.set_defaults(run=handler, **defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a message and a non-zero status on invalid settings or an unusable model."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foresail").setLevel(logging.INFO)
    try:
        require_settings(
            **{name: value for name, value in vars(args).items() if name in _PATHS}
        )
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"foresail {args.run.__name__}"),
            args,
        )
    except (SettingsError, IncompleteModelError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
