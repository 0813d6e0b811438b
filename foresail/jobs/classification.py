"""Jobs that train the boosted classifier on label-first CSV files and score rows with the saved model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.jobs.settings import require_settings, validate_paths
from foresail.models.classifier import (
    BOOSTING_ROUNDS,
    classify,
    clean_samples,
    fit_classifier,
)
from foresail.session import checkpoint
from foresail.sources.files import exists, spark_path
from foresail.sources.matrix import read_matrix, write_matrix
from foresail.sources.outputs import write_table
from foresail.sources.versions import new_version, resolve_data_path

logger = logging.getLogger(__name__)


class TrainedClassifier(NamedTuple):
    """Path of a saved classifier, with its training and rejected row counts."""

    model_path: str
    n_trained: int
    n_rejected: int


def export_matrix(
    samples_df: DataFrame, feature_cols: Sequence[str], output_path: str | None
) -> DataFrame:
    """Write the samples labelled 0 or 1 as a label-first CSV matrix, then read it back and return it."""
    require_settings(output_path=output_path)
    write_matrix(clean_samples(samples_df, feature_cols), feature_cols, output_path)
    return read_matrix(samples_df.sparkSession, feature_cols, output_path).drop(
        "rejected_line"
    )


def train_on_matrix(
    spark: SparkSession,
    matrix_path: str | None,
    feature_cols: Sequence[str],
    output_path: str | None,
    rounds: int = BOOSTING_ROUNDS,
) -> TrainedClassifier:
    """Train on a label-first CSV file or directory with the given feature columns. The files are parsed only once.

    Saves the classifier to ``model`` and writes the raw text of lines not labelled 0 or 1 to ``quarantine``.
    """
    validate_paths(spark, matrix_path=matrix_path, output_path=output_path)
    matrix_df = checkpoint(read_matrix(spark, feature_cols, matrix_path))
    write_table(
        matrix_df.select(F.col("rejected_line").alias("text")).dropna(),
        spark_path(output_path, "quarantine"),
    )
    with new_version(spark, spark_path(output_path, "model")) as model_path:
        fit_classifier(matrix_df, feature_cols, rounds).save(model_path)
    result = TrainedClassifier(
        model_path, *matrix_df.agg(F.count("label"), F.count("rejected_line")).first()
    )
    logger.info("Saved %s", result)
    return result


def score_samples(
    samples_df: DataFrame, model_path: str | None, output_path: str | None
) -> DataFrame:
    """Write and return the rows with ``probability`` and ``predicted`` from a saved classifier. Labels are optional."""
    require_settings(model_path=model_path, output_path=output_path)
    model_dir = resolve_data_path(samples_df.sparkSession, model_path)
    if not exists(samples_df.sparkSession, spark_path(model_dir, "stages")):
        raise FileNotFoundError(f"No classifier at {model_path}")
    return write_table(classify(PipelineModel.load(model_dir), samples_df), output_path)


def train_classifier(
    samples_df: DataFrame,
    feature_cols: Sequence[str],
    output_path: str | None,
    rounds: int = BOOSTING_ROUNDS,
) -> tuple[DataFrame, str]:
    """Export labelled rows to ``matrix``, train on it and write all ``scores``. Return the scores and model path."""
    validate_paths(samples_df.sparkSession, output_path=output_path)
    cleaned_df = clean_samples(samples_df, feature_cols)
    matrix_path = spark_path(output_path, "matrix")
    write_matrix(cleaned_df, feature_cols, matrix_path)
    model_path = train_on_matrix(
        samples_df.sparkSession, matrix_path, feature_cols, output_path, rounds
    ).model_path
    return (
        score_samples(cleaned_df, model_path, spark_path(output_path, "scores")),
        model_path,
    )
