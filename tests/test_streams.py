"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from foresail.jobs.serving import serve
from foresail.models.linear import LinearForecaster
from foresail.models.store import save_forecaster
from foresail.plans import streams_sql
from foresail.plans.inputs import TURBINE_COLUMNS
from foresail.sources.outputs import read_output
from foresail.sources.tables import read_table, stream_table
from foresail.streaming import requests, runner, series
from tests import awkward_tables
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch, settings):
    """Return a function that runs a streaming job through an injected failure and a restart.

    The job reads two files and fails after writing the second micro-batch but before Spark commits it.
    On restart, it also picks up the remaining rows from a file whose modification time is backdated by 30 days.
    """
    settings("spark.sql.shuffle.partitions", "2")
    data_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")

    def start_failing_stream(stream_df, handle_batch, *args, **kwargs):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        return runner.start_stream(stream_df, handle_batch_then_fail, *args, **kwargs)

    def run(table_name, start_job):
        rows = awkward_tables.TABLES[table_name]()
        awkward_tables.add_file(data_dir, table_name, rows[1::2] + rows[-3:])
        awkward_tables.add_file(data_dir, table_name, rows[::4])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            for module in (series, requests):
                patch.setattr(module, "start_stream", start_failing_stream)
            start_job(
                stream_table(spark, str(data_dir), table_name, files_per_batch=1),
                output_dir,
            ).wait()
        existing_files = set(data_dir.rglob("*"))
        awkward_tables.add_file(data_dir, table_name, rows[2::4] + rows[-3:])
        for file in set(data_dir.rglob("*")) - existing_files:
            os.utime(file, (time.time() - 30 * 86_400,) * 2)
        return (
            start_job(
                stream_table(spark, str(data_dir), table_name), output_dir
            ).wait(),
            str(data_dir),
            output_dir,
        )

    return run


def test_ingest_merges_files_and_quarantines_malformed_lines_once(
    spark, run_with_a_stop
):
    result_df, data_dir, output_dir = run_with_a_stop(
        "measurement_files", series.ingest_files
    )
    assert_matches_sql(
        result_df.drop("file_path", "line_no"), streams_sql.STREAM_CSV_INGEST, data_dir
    )
    quarantine_df = read_output(spark, f"{output_dir}/quarantine")
    assert quarantine_df.filter("text = 'junk,,M 1,4'").count() == 1


def test_hourly_aggregates_reflect_corrections(run_with_a_stop):
    result_df, data_dir, _ = run_with_a_stop(
        "turbine_readings",
        lambda df, output_dir: series.hourly_series(df, TURBINE_COLUMNS, output_dir),
    )
    hourly_df = result_df.drop("total").withColumnsRenamed(
        {"ts": "hour_ts", "target": "mean_target"}
    )
    assert_matches_sql(hourly_df, streams_sql.STREAM_HOURLY_SERIES, data_dir)


def test_latest_forecasts_reflect_late_arriving_readings(run_with_a_stop):
    result_df, data_dir, _ = run_with_a_stop(
        "turbine_readings",
        lambda df, output_dir: series.latest_forecasts(df, TURBINE_COLUMNS, output_dir),
    )
    assert_matches_sql(result_df, streams_sql.STREAM_LATEST_FORECAST, data_dir)


@pytest.mark.parametrize(
    ("start_job", "rows_written"),
    [
        (series.hourly_series, {"series": 1, "hourly": 1}),
        (series.latest_forecasts, {"contexts": 1, "forecasts": 3}),
    ],
)
def test_single_reading_batch_writes_only_changed_rows(
    spark, tmp_path, start_job, rows_written
):
    correction = (
        10**9,
        awkward_tables.START,
        "turbine 7",
        str(awkward_tables.START),
        5.0,
    )
    readings = [
        (n, awkward_tables.START, f"turbine {n}", str(awkward_tables.START), 1.0)
        for n in range(500)
    ]
    for rows in (readings, [correction]):
        data_dir = awkward_tables.add_file(
            tmp_path / "tables", "turbine_readings", rows
        )
        start_job(
            stream_table(spark, data_dir, "turbine_readings"),
            TURBINE_COLUMNS,
            str(tmp_path),
        ).wait()
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}/v000000002").count()
        for name in rows_written
    } == rows_written


def test_metrics_count_each_request_exactly_once(run_with_a_stop):
    result_df, data_dir, _ = run_with_a_stop(
        "forecast_requests", requests.request_metrics
    )
    assert_matches_sql(result_df, streams_sql.STREAM_REQUEST_METRICS, data_dir)


def test_stream_serves_each_request_exactly_once_and_matches_batch_job(
    spark, tmp_path, run_with_a_stop
):
    model_path = str(tmp_path / "model")
    save_forecaster(spark, LinearForecaster.untrained(4), model_path)
    result_df, data_dir, output_dir = run_with_a_stop(
        "forecast_requests",
        lambda df, output_dir: requests.serve_stream(df, model_path, output_dir),
    )
    expected_df = serve(
        read_table(spark, data_dir, "forecast_requests"),
        model_path,
        str(tmp_path / "batch"),
    )
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())
    assert (
        read_output(spark, f"{output_dir}/quarantine").count()
        == expected_df.filter("NOT ok").count()
    )
    assert (
        sum(
            row.n_requests
            for row in spark.read.json(f"{output_dir}/reports/*").collect()
        )
        == expected_df.count()
    )


def test_hot_key_requests_are_deduplicated_before_shuffle(spark, tmp_path, settings):
    settings("spark.sql.shuffle.partitions", "2")
    hot_row, *other_rows = {
        row[0]: row for row in awkward_tables.forecast_requests()[:20]
    }.values()
    data_dir = awkward_tables.add_file(
        tmp_path / "tables", "forecast_requests", [hot_row] * 30_000 + other_rows
    )
    save_forecaster(spark, LinearForecaster.untrained(4), str(tmp_path / "model"))
    requests_df = stream_table(spark, data_dir, "forecast_requests")
    job = requests.serve_stream(
        requests_df, str(tmp_path / "model"), str(tmp_path / "output")
    )
    assert job.wait().count() == 1 + len(other_rows)
    assert (
        job.query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 30
    )


def test_running_stream_ingests_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path, settings
):
    settings("spark.sql.shuffle.partitions", "2")
    rows = awkward_tables.forecast_requests()
    data_dir = awkward_tables.add_file(
        tmp_path / "tables", "forecast_requests", rows[:50]
    )
    requests_df = stream_table(spark, data_dir, "forecast_requests")
    job = requests.request_metrics(
        requests_df, str(tmp_path / "output"), interval="1 second"
    )
    try:
        job.query.processAllAvailable()
        awkward_tables.add_file(tmp_path / "tables", "forecast_requests", rows[50:])
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_matches_sql(job.read(), streams_sql.STREAM_REQUEST_METRICS, data_dir)
    assert all(
        "rocksdbSstFileSize" in state.customMetrics
        for state in job.query.recentProgress[0].stateOperators
    )
