"""Test the boosted classifier against brute-force metrics computed from its predicted probabilities."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foresail.jobs.classification import export_matrix, score_samples, train_classifier
from foresail.models.classifier import (
    area_under_roc,
    classify,
    clean_samples,
    fit_classifier,
)
from foresail.plans import classification
from foresail.sources.tables import read_table
from foresail.sources.versions import current_version
from tests.builders import to_pandas
from tests.comparison import run_sql

FEATURES = ["feature1", "feature2"]


def pairwise_auc(rows):
    positives, negatives = (
        rows.loc[rows["label"] == label, "probability"].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def log_loss(labels, probability):
    return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()


@pytest.fixture(scope="module")
def holdout_scores(spark, small_dir):
    return dict(
        iter(
            to_pandas(
                classification.classifier_holdout_scores(spark, small_dir)
            ).groupby("kind")
        )
    )


def test_auc_is_exact_and_high_on_holdout(holdout_scores):
    assert (holdout_scores["test"]["sample_id"] % 5 == 0).all()
    for rows in holdout_scores.values():
        assert rows["auc"].to_numpy() == pytest.approx(pairwise_auc(rows))
        assert pairwise_auc(rows) > 0.82


def test_holdout_labels_do_not_leak_into_probabilities(
    spark, small_dir, holdout_scores, tmp_path
):
    flipped_sql = "SELECT * REPLACE (if(sample_id % 5 = 0, 1 - label, label) AS label) FROM labelled_samples ORDER BY 3"
    pq.write_table(
        run_sql(flipped_sql, small_dir), tmp_path / "labelled_samples.parquet"
    )
    rerun = to_pandas(
        classification.classifier_holdout_scores(spark, str(tmp_path))
    ).set_index("sample_id")
    for rows in holdout_scores.values():
        np.testing.assert_allclose(
            rerun.loc[rows["sample_id"], "probability"], rows["probability"], rtol=1e-12
        )


def test_log_loss_decreases_from_base_rate_to_final_model(
    spark, small_dir, holdout_scores
):
    losses = to_pandas(
        classification.boosting_round_losses(spark, small_dir)
    ).sort_values("round_no")
    for split, rows in holdout_scores.items():
        loss_curve = losses[losses["kind"] == split]
        initial_loss, *_, final_loss = loss_curve["log_loss"]
        assert loss_curve["round_no"].tolist() == list(range(11)) and set(
            loss_curve["n_rows"]
        ) == {len(rows)}
        assert initial_loss == pytest.approx(
            log_loss(rows["label"], holdout_scores["train"]["label"].mean())
        )
        assert (
            final_loss == pytest.approx(log_loss(rows["label"], rows["probability"]))
            and final_loss < initial_loss
        )
    assert losses.query("kind == 'train'")["log_loss"].is_monotonic_decreasing


@pytest.mark.parametrize("shift", [1_000, 1_000_000])
def test_auc_is_stable_under_constant_feature_offset(
    spark, small_dir, holdout_scores, shift
):
    samples = clean_samples(read_table(spark, small_dir, "labelled_samples"), FEATURES)
    shifted = samples.withColumns({name: F.col(name) + shift for name in FEATURES})
    scored = classify(
        fit_classifier(shifted.where("sample_id % 5 != 0"), FEATURES),
        shifted.where("sample_id % 5 = 0"),
    )
    assert pairwise_auc(to_pandas(scored)) == pytest.approx(
        pairwise_auc(holdout_scores["test"]), abs=0.01
    )


def test_scoring_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No classifier"):
        score_samples(spark.range(1), str(tmp_path), str(tmp_path / "scores"))


def test_training_job_scores_every_sample(spark, tiny_dir):
    scored = to_pandas(classification.train_binary_classifier(spark, tiny_dir))
    assert (
        scored["sample_id"].nunique()
        == len(scored)
        == read_table(spark, tiny_dir, "labelled_samples").count()
    )
    assert pairwise_auc(scored) > 0.82


def test_scores_rows_with_invalid_labels_and_missing_features(
    spark, awkward_dir, tmp_path
):
    samples = read_table(spark, awkward_dir, "labelled_samples")
    result, model_path = train_classifier(samples, FEATURES, str(tmp_path), rounds=2)
    scored = to_pandas(result)
    assert model_path == current_version(spark, str(tmp_path / "model"))
    assert len(scored) == samples.count() and scored["label"].isna().sum() == 3
    assert (
        scored["probability"].between(0, 1).all()
        and (scored["predicted"] == (scored["probability"] > 0.5)).all()
    )
    assert (scored.groupby(FEATURES, dropna=False)["probability"].nunique() == 1).all()


def test_export_matrix_writes_label_first_without_header_and_overwrites(
    spark, tmp_path
):
    samples = spark.sql(
        "VALUES (7, 0.5D, double('nan'), 1), (8, 0.1D, 0.2D, 2) AS t(id, feature1, feature2, label)"
    )
    for _ in range(2):
        assert export_matrix(samples, FEATURES, str(tmp_path)).count() == 1
    part_files = Path(current_version(spark, str(tmp_path))).glob("*.csv")
    assert "".join(part_file.read_text() for part_file in part_files) == "1,0.5,\n"


def test_auc_is_null_for_single_class_group(spark):
    scored = spark.sql(
        "VALUES ('a', 1, 0.2D), ('b', 0, 0.5D), ('b', 1, 0.5D) AS t(g, label, probability)"
    )
    scored = scored.withColumn("weight", F.lit(2))
    assert dict(area_under_roc(scored, "g").collect()) == {"a": None, "b": 0.5}


def test_training_without_labels_warns_and_predicts_equal_probabilities(spark, caplog):
    samples = spark.sql("SELECT int(NULL) AS label, 1.0D AS feature1, 1.0D AS feature2")
    assert (
        classify(fit_classifier(samples, FEATURES, rounds=2), samples)
        .first()
        .probability
        == 0.5
    )
    assert "No sample has the label" in caplog.text
