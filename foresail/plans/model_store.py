"""Queries over the model store inventory and training run settings."""

from pyspark.sql import DataFrame, SparkSession

from foresail.operators import catalog
from foresail.sources.tables import read_table


def list_model_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current model archives in each bucket, numbered as displayed to users."""
    return catalog.list_archives(read_table(spark, data_dir, "store_objects"))


def fetch_picked_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user-selected listing number to the object to download and its local path."""
    return catalog.resolve_selections(
        read_table(spark, data_dir, "model_picks"), list_model_archives(spark, data_dir)
    )


def base_model_upload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unpacked model directory with its size and destination archive key."""
    return catalog.plan_base_uploads(read_table(spark, data_dir, "store_objects"))


def complete_model_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directories in each archive that contain a model config, weights or both."""
    return catalog.find_model_folders(read_table(spark, data_dir, "archive_members"))


def uri_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each training run's three paths as local or remote and parse them into components."""
    return catalog.parse_paths(read_table(spark, data_dir, "training_runs"))


def check_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the settings that each training run needs to start."""
    return catalog.check_settings(read_table(spark, data_dir, "training_runs"))


def resolve_base_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's base model directory, or the reason it cannot be resolved."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("training_runs", "store_objects", "archive_members")
    )
    return catalog.find_base_models(*tables)
