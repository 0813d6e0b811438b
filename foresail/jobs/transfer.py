"""File transfer jobs: upload measurement exports to the store, and publish and fetch model archives."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.defaults import ARCHIVE_SUFFIX, BASE_MODELS_PREFIX, DATA_PREFIX
from foresail.functions.paths import file_name
from foresail.jobs.settings import require_settings
from foresail.models.store import load_config, load_forecaster, save_forecaster
from foresail.operators.catalog import list_archives, resolve_selections
from foresail.operators.series import get_latest_records
from foresail.sources.files import spark_path
from foresail.sources.objects import read_objects, store_objects
from foresail.sources.outputs import write_table

logger = logging.getLogger(__name__)


def upload_files(files: DataFrame, destination: str | None) -> DataFrame:
    """Upload files (``file_id``, ``file_path``, ``content``) to the destination's data folder, keyed by file name.

    Files are deduplicated by name, keeping the highest ``file_id``. Returns the manifest, which is written alongside
    the data and has an ``error`` for each failed upload.
    """
    require_settings(destination=destination)
    name = file_name(F.col("file_path"))
    # Deduplicate on metadata only, so file contents are neither sorted nor held in an aggregate.
    latest_metadata = (
        files.filter(name != "")
        .groupBy(F.concat(F.lit(DATA_PREFIX), name).alias("object_key"))
        .agg(
            F.max(F.struct("file_id", "file_path")).alias("winner"),
            F.count("*").alias("n_uploads"),
        )
        .select("object_key", "winner.*", "n_uploads")
    )
    deduped = files.join(latest_metadata, ["file_id", "file_path"])
    return _upload_objects(
        deduped.select(
            "object_key", "file_id", "n_uploads", F.col("content").cast("binary")
        ),
        destination,
    )


def upload_folder(
    spark: SparkSession, source: str | None, destination: str | None
) -> DataFrame:
    """Run ``upload_files`` on a file or all files under a folder, keeping the most recently modified file per name."""
    require_settings(source=source, destination=destination)
    files = read_objects(spark, source).withColumnsRenamed(
        {"object_id": "file_id", "object_key": "file_path"}
    )
    return upload_files(files, destination)


def fetch_models(
    spark: SparkSession, store: str | None, choice: str | None, destination: str | None
) -> DataFrame:
    """Copy the archives selected by number in ``choice``, such as ``2, 5``, to the destination's models folder.

    If selected archives share a file name, the last one is kept. Returns the manifest.
    """
    require_settings(store=store, choice=choice, destination=destination)
    objects = read_objects(spark, store)
    selection = spark.createDataFrame(
        [(0, store, store, choice)],
        ["pick_id", "typed_bucket", "default_bucket", "choice"],
    )
    archives = get_latest_records(
        resolve_selections(selection, list_archives(objects)),
        ["local_path"],
        ["pick_no"],
    )
    # The collect is bounded by the user's selection. Reading by path keeps Spark from opening unselected archives.
    keys = [row.object_key for row in archives.select("object_key").collect()]
    contents = read_objects(spark, store, keys).select("object_key", "content")
    copies = contents.join(archives, "object_key").select(
        F.col("local_path").alias("object_key"), "list_no", "content"
    )
    return _upload_objects(copies, destination)


def publish_base_model(
    spark: SparkSession, model_path: str | None, store: str | None
) -> str:
    """Archive a saved forecaster in the store as a base model named after its folder, and return the archive path."""
    require_settings(model_path=model_path, store=store)
    name = posixpath.basename(model_path.rstrip("/")).removesuffix(ARCHIVE_SUFFIX)
    archive_path = spark_path(store, f"{BASE_MODELS_PREFIX}{name}{ARCHIVE_SUFFIX}")
    save_forecaster(
        spark,
        load_forecaster(spark, model_path),
        archive_path,
        **load_config(spark, model_path),
    )
    return archive_path


def _upload_objects(objects: DataFrame, destination: str) -> DataFrame:
    manifest_path = spark_path(destination, "manifest")
    manifest = write_table(store_objects(objects, destination), manifest_path)
    if not manifest.dropna(subset="error").isEmpty():
        logger.warning(
            "Some files could not be stored; the table %s names them", manifest_path
        )
    return manifest
