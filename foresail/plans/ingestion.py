"""Queries that run the ingestion jobs and return their stored output."""

from pyspark.sql import DataFrame, SparkSession

from foresail.jobs import ingest
from foresail.jobs.transfer import upload_files
from foresail.plans.inputs import TURBINE_COLUMNS, measurement_lines
from foresail.session import run_folder
from foresail.sources.tables import read_table

_BACKFILL_LOADS = 3


def upload_measurement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the latest export for each file name and list the stored objects with size and checksum.

    Both are null for failed uploads; the manifest stored alongside the data records the error.
    """
    manifest_df = upload_files(
        read_table(spark, data_dir, "measurement_files"), run_folder(spark, "upload")
    )
    return manifest_df.drop("error")


def ingest_measurement_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each data line of the measurement exports as a typed row with its validation ``status``."""
    ingested_df = ingest.ingest_lines(
        measurement_lines(spark, data_dir), run_folder(spark, "measurements")
    )
    return ingested_df.select("file_id", "line_no", "item_id", "ts", "target", "status")


def series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw turbine readings into a series table with one row per turbine and timestamp."""
    readings_df = read_table(spark, data_dir, "turbine_readings")
    series_df, _ = ingest.ingest_series(
        readings_df, TURBINE_COLUMNS, run_folder(spark, "series")
    )
    return series_df


def series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all readings in batches ordered by load time and return the resulting series table."""
    readings_df = read_table(spark, data_dir, "turbine_readings")
    return ingest.backfill(
        readings_df,
        TURBINE_COLUMNS,
        "loaded_at",
        run_folder(spark, "merged-series"),
        _BACKFILL_LOADS,
    )
