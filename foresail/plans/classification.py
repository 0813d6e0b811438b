"""Queries that train and evaluate the boosted classifier."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.jobs.classification import export_matrix, train_classifier
from foresail.models import classifier
from foresail.session import run_folder
from foresail.sources.tables import read_table

_FEATURES = ("feature1", "feature2")
# Labelled samples whose ID is divisible by this value form the test set; the rest form the training set.
_TEST_EVERY = 5


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_samples")


def _split_and_fit(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PipelineModel]:
    """Return all labelled samples with their split in ``kind``, and a classifier fitted on the ``train`` split."""
    split = F.when(F.col("sample_id") % _TEST_EVERY == 0, "test").otherwise("train")
    labelled_df = classifier.clean_samples(
        _read_samples(spark, data_dir), _FEATURES
    ).dropna(subset="label")
    labelled_df = labelled_df.withColumn("kind", split)
    return labelled_df, classifier.fit_classifier(
        labelled_df.filter(F.col("kind") == "train"), _FEATURES
    )


def label_first_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the labelled samples through a headerless, label-first CSV matrix."""
    return export_matrix(
        _read_samples(spark, data_dir), _FEATURES, run_folder(spark, "matrix")
    )


def train_binary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier training job and return each sample's probability of label 1 from the saved model."""
    predictions_df, _ = train_classifier(
        _read_samples(spark, data_dir), _FEATURES, run_folder(spark, "classifier")
    )
    return predictions_df.drop(*_FEATURES)


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test log loss per boosting round, to show whether more trees would help."""
    labelled_df, model = _split_and_fit(spark, data_dir)
    return classifier.compute_losses_by_round(
        model, labelled_df, "kind", baseline_group="train"
    )


def classifier_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled sample's predicted probability and the ROC AUC of its split."""
    labelled_df, model = _split_and_fit(spark, data_dir)
    auc_df = classifier.area_under_roc(
        classifier.score_cells(model, labelled_df, "kind"), "kind"
    )
    # There are only two splits, so the broadcast side has at most two rows.
    predictions_df = classifier.classify(model, labelled_df).join(
        F.broadcast(auc_df), "kind"
    )
    return predictions_df.select("sample_id", "kind", "label", "probability", "auc")
