"""End-to-end tests that run the jobs through the CLI on local files."""

import json
import os
from datetime import timedelta

import numpy as np
import pytest

from foresail.cli import main
from foresail.sources.outputs import read_output
from tests.awkward_tables import START
from tests.builders import make_mean_reverting_series

READING_COLUMN_ARGS = "--time time_text --target active_power --version reading_id"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, replacing ``@`` with ``tmp_path``, and returns its stdout."""

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: read_output(spark, str(tmp_path / name))


@pytest.fixture
def export(tmp_path):
    values = make_mean_reverting_series(400, seed=0)
    lines = [
        f"{START + timedelta(minutes=10 * t)}+00:00,{value},3.0"
        for t, value in enumerate(values)
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "power 1.csv").write_text(
        "\n".join([",ActivePower,WindSpeed", *lines, "cut off"])
    )


def test_end_to_end_from_csv_export_to_served_forecast(run, tmp_path, export, tiny_dir):
    assert json.loads(run("upload --data @/exports --output @/store")) == {
        "stored": 1,
        "failed": 0,
    }
    run(f"import-model --data {tiny_dir}/network_weights.parquet --output @/tiny[1]")
    run("publish-model --model @/tiny[1] --store @/store")
    paths = "--base-model @/store/models/base/tiny[1].tar.gz --data @/store/data --output @/store/models/tuned.tar.gz"
    report = json.loads(run(f"train {paths} --refit"))
    assert list(report["holdout_rmse"]) == [
        "tuned_base",
        "linear",
        "base",
        "last_value",
    ]

    assert (
        run("list-models --store @/store")
        == "1\tmodels/base/tiny[1].tar.gz\n2\tmodels/tuned.tar.gz\n"
    )
    assert (
        json.loads(
            run("fetch-models --store @/store --choice 2,x,9,1,2 --output @/local")
        )["stored"]
        == 2
    )

    (tmp_path / "request.json").write_text(
        json.dumps({"series": [10, 20, 30, 40, 50]}, indent=2)
    )
    run(
        "serve --model @/local/models/tuned.tar.gz --data @/request.json --output @/served"
    )
    quantiles, mean = json.loads(
        json.loads(run("show --data @/served/responses"))["response"]
    )["forecast"]
    assert (np.shape(quantiles), np.shape(mean)) == ((1, 3, 9), (1, 3))


def test_parsed_rows_support_training_forecasting_and_serving(run, read, export):
    run("parse --data @/exports --output @/parsed")
    assert sorted(
        map(tuple, read("parsed").groupBy("status", "text").count().collect())
    ) == [
        ("bad_time", "cut off", 1),
        ("ok", None, 400),
    ]
    run("train-fleet --data @/parsed --horizon 6 --output @/model")
    run(
        "fine-tune --base-model @/model --data @/parsed --time-limit 0 --output @/tuned"
    )
    run(
        "forecast --model @/tuned --data @/parsed --horizon 8 --levels 0.05 0.95 --output @/forecasts"
    )
    assert [len(row.quantiles) for row in read("forecasts").collect()] == [2] * 8
    run("write-requests --data @/parsed --horizon 2 --output @/requests")
    run(
        "serve --model @/tuned --data @/requests/lines --format lines --output @/served"
    )
    assert [
        (row.ok, row.series_length, row.horizon)
        for row in read("served/responses").collect()
    ] == [(True, 400, 2)]


def test_outlook_extrapolates_seasonality_of_csv_column(run, read, tmp_path):
    months = np.arange(150)
    passengers = np.rint((100 + 2 * months) * (1 + 0.2 * np.sin(months * np.pi / 6)))
    lines = [
        f"month {month},{count:.0f}" for month, count in zip(months[:144], passengers)
    ]
    (tmp_path / "passengers.csv").write_text("\n".join(["Month,#Passengers", *lines]))
    run(
        "outlook --data @/passengers.csv --column #Passengers --horizon 6 --levels 0.05 0.5 0.95 --output @/outlook"
    )
    rows = read("outlook").orderBy("step").collect()
    assert [row.step for row in rows] == months.tolist()
    assert [row.actual for row in rows[:144]] == passengers[:144].tolist()
    np.testing.assert_allclose(
        [row.median for row in rows[144:]], passengers[144:], rtol=0.03
    )


def test_stream_files_resumes_and_upserts_corrections(run, read, tmp_path, export):
    run("stream-files --data @/exports --output @/live")
    (tmp_path / "exports" / "correction.csv").write_text(
        f"time,ActivePower\n{START},-1\n"
    )
    run("stream-files --data @/exports --output @/live")
    assert (
        read("live/series").count(),
        read("live/series").orderBy("ts").first().target,
    ) == (400, -1)

    run("stream-files --data @/exports --output @/live")
    (tmp_path / "exports" / "correction.csv").write_text(
        f"time,ActivePower\n{START},-2\n2030-01-01 00:00:00,5\n"
    )
    (tmp_path / "exports" / "_old.csv").write_text(
        "time,ActivePower\n2031-01-01 00:00:00,6\n"
    )
    os.utime(tmp_path / "exports" / "_old.csv", (10**9, 10**9))
    run("stream-files --data @/exports --output @/live")
    assert (
        read("live/series").count(),
        read("live/series").orderBy("ts").first().target,
    ) == (402, -2)
    assert (read("live/files").count(), read("live/quarantine").count()) == (4, 1)


def test_classifier_trains_on_csv_and_scores_new_rows(spark, run, read, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [f"{int(n % 10 > 4)},{n % 10},{n}" for n in range(200)] + [
        '"1",,NaN',
        "0,x",
        "2,1,1",
        ",,",
        "label,a,b",
    ]
    (tmp_path / "train.csv").write_text("\r\n".join(lines))
    report = json.loads(
        run(
            "train-classifier --data @/train.csv --features a b --trees 3 --output @/classifier"
        )
    )
    assert (report["n_trained"], report["n_rejected"]) == (202, 3) and read(
        "classifier/quarantine"
    ).count() == 3

    spark.range(10).selectExpr(
        "id AS a", "double('inf') AS b", "'x' AS features"
    ).write.parquet(str(tmp_path / "new"))
    run("score --model @/classifier/model --data @/new --output @/scores")
    assert dict(read("scores").select("a", "predicted").collect()) == {
        n: int(n > 4) for n in range(10)
    }


@pytest.mark.parametrize(
    ("command", "table", "result"),
    [
        (f"shape {READING_COLUMN_ARGS}", "turbine_readings", "series"),
        (f"merge {READING_COLUMN_ARGS}", "turbine_readings", ""),
        (f"stream-hourly {READING_COLUMN_ARGS}", "turbine_readings", "hourly"),
        (f"stream-forecasts {READING_COLUMN_ARGS}", "turbine_readings", "forecasts"),
        (
            "train-joint --time time_text --measures active_power reading_id",
            "turbine_readings",
            "forecasts",
        ),
        ("stream-metrics", "forecast_requests", "metrics"),
        ("stream-serve --model @/model", "forecast_requests", "responses"),
        ("serve --model @/model --format table", "forecast_requests", "responses"),
        (
            "classify --features feature1 feature2 --trees 1",
            "labelled_samples",
            "scores",
        ),
    ],
)
def test_table_commands_write_output(run, read, awkward_dir, command, table, result):
    run("new-model --output @/model")
    run(f"{command} --data {awkward_dir}/{table}.parquet --output @/out")
    assert not read(f"out/{result}").isEmpty()


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("train --data @", "--base-model, --output"),
        ("new-model --output @/model --horizon 0", "not a whole number above 0"),
        ("upload --data @ --output=", "not set: output"),
        ("train --base-model @/none --data @ --output @/model", "No model at"),
        ("train --base-model @ --data @ --output s3://bucket", "must have the form"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code != 0 and message in capsys.readouterr().err
