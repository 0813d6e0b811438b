"""Tests for the batch jobs: outputs, input validation and idempotency."""

import gzip
import hashlib
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from foresail.jobs import ingest, serving, transfer
from foresail.models.linear import LinearForecaster
from foresail.models.store import save_forecaster
from foresail.plans import ingestion_sql
from foresail.plans.inputs import TURBINE_COLUMNS
from foresail.session import CHECKPOINT_SETTING, run_folder, get_shared_dir
from foresail.sources.files import spark_path
from foresail.sources.measurements import (
    extract_lines_from_contents,
    parse_lines,
    read_column_series,
    read_measurement_lines,
)
from foresail.sources.merged_table import MergedTable
from foresail.sources.outputs import read_output, write_table
from foresail.sources.tables import read_table
from tests import awkward_tables
from tests.comparison import assert_matches_sql, assert_same_rows


def test_upload_preserves_bytes_reports_failures_and_is_idempotent(spark, tmp_path):
    # Synthetic contents and deliberately invalid file names.
    text = "\ufeffa,ø\r\n"
    rows = [(1, "x/a b.csv.gz", "old"), (2, "y/a b.csv.gz", text), (3, "empty", "")]
    rows += [(4, "x/..", "?"), (5, "n" * 300, "?")]
    files = spark.createDataFrame(awkward_tables.to_arrow("measurement_files", rows))
    store_dir = tmp_path / "my store"
    for _ in range(2):
        manifest = {
            row.file_id: row
            for row in transfer.upload_files(files, str(store_dir)).collect()
        }
        assert {
            path.name: path.read_bytes() for path in (store_dir / "data").iterdir()
        } == {
            "a b.csv.gz": text.encode(),
            "empty": b"",
        }
        assert (manifest[2].n_uploads, manifest[2].sha256) == (
            2,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        assert {file_id for file_id, row in manifest.items() if row.error} == {4, 5}


def test_fetch_models_returns_empty_for_out_of_range_selection(spark, tmp_path):
    save_forecaster(
        spark,
        LinearForecaster.untrained(4),
        str(tmp_path / "my store" / "models" / "a b.tar.gz"),
    )
    store_dir = str(tmp_path / "my store")
    local_dir = str(tmp_path / "local")
    assert transfer.fetch_models(spark, store_dir, "0, 2", local_dir).isEmpty()
    assert (
        transfer.fetch_models(spark, store_dir, "01", local_dir).first().object_key
        == "models/a b.tar.gz"
    )


def test_missing_csv_column_raises(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("Month,Count\n2025-01,3\n")
    with pytest.raises(Exception, match="No column Passengers"):
        read_column_series(spark, str(tmp_path), "Passengers").collect()


def test_ingests_hidden_files_but_skips_marker_files(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c c.csv", "_old/d.csv", "x/y/_e.csv.gz"]
    for name in [*names, "_SUCCESS", "x/.gone.csv.crc", "_temporary/0/_f.csv"]:
        content = f"time,ActivePower\n2025-01-01 00:00:00,{len(name)}\n".encode()
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    assert transfer.upload_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "store")
    ).count() == len(names)
    assert (tmp_path / "store/data/_b.csv").read_bytes() == (
        tmp_path / "in/_b.csv"
    ).read_bytes()
    for path, expected in (
        ("in", names),
        ("store/data", names),
        ("in/_b.csv", ["_b.csv"]),
    ):
        rows = parse_lines(
            read_measurement_lines(spark, str(tmp_path / path))
        ).collect()
        assert sorted((row.target, row.line_no) for row in rows) == sorted(
            (len(name), 2) for name in expected
        )


def test_reads_exports_from_hadoop_only_file_system(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(",ActivePower\n2025-01-01 00:00:00+02:00,1.5\n")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./data", tmp_path.as_uri()
    )
    rows = parse_lines(read_measurement_lines(spark, "viewfs://exports/data")).collect()
    assert [(str(row.ts), row.target) for row in rows] == [("2025-01-01 00:00:00", 1.5)]


def test_files_split_across_partitions_parse_like_unsplit_files(
    spark, awkward_dir, tmp_path, settings
):
    for file_id, _, content in awkward_tables.measurement_files():
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    expected = parse_lines(
        extract_lines_from_contents(read_table(spark, awkward_dir, "measurement_files"))
    ).toArrow()
    settings("spark.sql.files.maxPartitionBytes", "64")
    parsed = parse_lines(read_measurement_lines(spark, str(tmp_path)))
    actual = parsed.withColumn(
        "file_id", F.regexp_extract("file_path", r"(\d+)\.csv", 1).cast("long")
    )
    assert_same_rows(
        actual.drop("file_path").toArrow(), expected.drop_columns("file_path")
    )


def test_reingestion_overwrites_output_and_keeps_unrelated_files(
    spark, awkward_dir, tmp_path
):
    lines = extract_lines_from_contents(
        read_table(spark, awkward_dir, "measurement_files")
    )
    (tmp_path / "notes.txt").write_text("not written by the job")
    for _ in range(2):
        ingest.ingest_lines(lines, str(tmp_path))
    output = read_output(spark, str(tmp_path))
    assert output.count() == lines.count() and (tmp_path / "notes.txt").exists()
    assert (
        dict(output.select("text", "status").collect()).items()
        >= {"junk,,M 1,4": "bad_time", None: "ok"}.items()
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped by the test')) AS id"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write_table(failing_df, str(tmp_path))
    assert read_output(spark, str(tmp_path)).count() == 3
    write_table(spark.range(5), str(tmp_path))
    assert read_output(spark, str(tmp_path)).count() == 5


def test_ingest_series_quarantines_rows_with_invalid_keys(spark, awkward_dir, tmp_path):
    readings = read_table(spark, awkward_dir, "turbine_readings")
    _, quarantine = ingest.ingest_series(readings, TURBINE_COLUMNS, str(tmp_path))
    assert {(row.item_id, row.reason) for row in quarantine.collect()} == {
        (None, "no_item"),
        ("no clock", "bad_time"),
    }


def test_upserts_are_order_independent_and_atomic(
    spark, awkward_dir, tmp_path, monkeypatch
):
    readings = read_table(spark, awkward_dir, "turbine_readings")
    path = str(tmp_path)
    first_batch, second_batch = (
        readings.filter(F.col("reading_id") % 2 == parity) for parity in (1, 0)
    )
    first_snapshot = (
        ingest.upsert_readings(first_batch, TURBINE_COLUMNS, path).read().toArrow()
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("foresail.sources.files.write_bytes", raise_interrupt)
        ingest.upsert_readings(second_batch, TURBINE_COLUMNS, path)
    assert_same_rows(read_output(spark, path).toArrow(), first_snapshot)

    for batch in (second_batch, first_batch):
        ingest.upsert_readings(batch, TURBINE_COLUMNS, path)
    assert_matches_sql(
        read_output(spark, path), ingestion_sql.SERIES_UPSERT, awkward_dir
    )


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    def upsert(*readings, partition_hours=168):
        rows = [
            (row_id, awkward_tables.START, item, "2025-06-01 00:00:00", power)
            for row_id, item, power in readings
        ]
        batch = spark.createDataFrame(awkward_tables.to_arrow("turbine_readings", rows))
        return ingest.upsert_readings(
            batch, TURBINE_COLUMNS, str(tmp_path), partition_hours
        ).read()

    before = upsert(*[(n, str(n), 1.0) for n in range(5_000)])
    after = upsert((6_000, "8", None), (1, "9", 9.0))
    assert (
        spark.read.parquet(*set(after.inputFiles()) - set(before.inputFiles())).count()
        == 2
    )
    assert after.count() == 5_000
    assert dict(
        after.filter("item_id IN ('8', '9')").select("reading_id", "target").collect()
    ) == {6_000: None, 9: 1.0}
    with pytest.raises(ValueError, match="partitioned by period_of_168h"):
        upsert(partition_hours=24)


def test_merge_compacts_small_layers_and_removes_only_its_own_versions(spark, tmp_path):
    def make_df(start, end, factor):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"xxhash64(id) % 999 * {factor} AS value"
        )

    def open_table():
        return MergedTable(
            spark,
            str(tmp_path),
            make_df(0, 1, 0).schema,
            "parity",
            F.col("id") % 2,
            ["id"],
        )

    base_files = open_table().merge(make_df(0, 20_000, 1)).rows.inputFiles()
    open_table().merge(make_df(0, 1, 7))
    table = open_table()
    for end in (9, 8, 7, 6, 5, 4, 3):
        table.merge(make_df(0, end, end))
    expected = make_df(0, 20_000, "if(id < 9, greatest(id + 1, 3), 1)")
    assert_same_rows(read_output(spark, str(tmp_path)).toArrow(), expected.toArrow())
    assert (
        set(base_files) < set(table.read().inputFiles())
        and len(table.read().inputFiles()) < 11
    )
    assert [(tmp_path / f"v{version:09}").exists() for version in (1, 2, 3)] == [
        True,
        True,
        False,
    ]


def test_serving_requires_model_and_writes_quarantine_and_report(
    spark, awkward_dir, tmp_path, network
):
    requests = read_table(spark, awkward_dir, "forecast_requests")
    model_path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        serving.serve(requests, model_path, str(tmp_path))
    save_forecaster(spark, network, model_path)
    responses = serving.serve(requests, model_path, str(tmp_path)).collect()
    rejected = read_output(spark, str(tmp_path / "quarantine")).collect()
    report = json.loads((tmp_path / "reports" / "report.json").read_text())
    assert {row.body: row.reason for row in rejected}[
        '{"Series": [1]}'
    ] == "missing_series"
    assert (report["n_requests"], report["n_refused"]) == (
        len(responses),
        len(rejected),
    )
    assert (
        report["response_bytes"]
        == sum(len(row.response) for row in responses if row.ok)
        and report["elapsed_s"] > 0
    )


def test_spark_path_rewrites_s3_scheme_to_s3a():
    assert spark_path("s3://bucket/models/", "a") == "s3a://bucket/models/a"
    assert spark_path("hdfs://host/s3://x") == "hdfs://host/s3://x"


def test_scratch_dir_uses_session_checkpoint_setting():
    def make_session(master, settings):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf=settings)

    assert run_folder(
        make_session("yarn", {CHECKPOINT_SETTING: "hdfs://host/a/"}), "x"
    ).startswith("hdfs://host/a/x-")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_session("yarn", {}))
