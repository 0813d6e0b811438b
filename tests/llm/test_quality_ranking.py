"""Test the Bradley-Terry ranker's accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foresail.llm import queries
from foresail.llm.quality_ranking import (
    drop_rejected,
    rank_documents,
    train_on_labels,
    train_on_preferences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    prose,
    collect_by_key,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def graded(spark):
    """Build documents whose proportion of synthetic spam increases with the last digit of their ID."""
    spam_words = ["cheap", "pills", "casino", "winner", "click"]
    return make_documents(
        spark,
        [f"{prose(i, 200)} {prose(i, i % 10 * 12, spam_words)}" for i in range(300)],
    )


@pytest.fixture(scope="module")
def ranker(spark, graded):
    pairs = [
        sorted(
            random.Random(seed).sample(range(200), 2), key=lambda doc_id: doc_id % 10
        )
        for seed in range(900)
    ]
    preferences = spark.createDataFrame(
        [*pairs, (None, 1), (999, 1), (1, 1)], "better_id long, worse_id long"
    )
    return train_on_preferences(
        with_conflicting_columns(graded), preferences, max_pairs=700
    )


def test_preference_ranker_generalizes_to_unseen_documents(graded, ranker):
    rows = rank_documents(graded.filter("doc_id >= 200"), ranker).collect()
    assert (
        np.corrcoef([row.strength for row in rows], [row.doc_id % 10 for row in rows])[
            0, 1
        ]
        < -0.9
    )
    assert all(row.kept for row in rows)


@pytest.mark.parametrize("share", [0.25, 1])
def test_rejection_threshold_is_quantile_of_all_scores(graded, ranker, share):
    rows = sorted(
        rank_documents(graded, ranker, share).collect(), key=lambda row: row.strength
    )
    n_rejected = sum(not row.kept for row in rows)
    assert 300 * share - 2 <= n_rejected <= 300 * share
    assert [row.score >= 0.3 for row in rows] == [False] * n_rejected + [True] * (
        300 - n_rejected
    )
    assert set(collect_by_key(drop_rejected(graded, ranker, share))) == {
        row.doc_id for row in rows if row.kept
    }


def test_scores_edge_cases_and_keeps_tied_documents(spark, ranker):
    documents = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [None, 1] * 6), "strength", "score"
    )
    assert [
        0 <= row.score <= 1 for row in rank_documents(documents, ranker, 0.5).collect()
    ] == [True] * 12
    assert (
        drop_rejected(make_documents(spark, [prose(0)] * 4), ranker, 0.5).count() == 4
    )
    assert rank_documents(make_documents(spark, []), ranker, 0.5).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, 0), (1, None), (2, 7), (None, 1), (999, 1)]]
)
def test_rejects_nothing_when_a_label_class_is_missing(spark, graded, labels):
    ranker = train_on_labels(
        with_conflicting_columns(graded, "label"), make_labels(spark, "quality", labels)
    )
    assert drop_rejected(graded, ranker).count() == 300


def test_predicts_holdout_labels_without_leakage(spark, small_dir, tmp_path):
    scores = collect_by_key(queries.quality_scores(spark, small_dir))
    labels = queries.read_table(spark, small_dir, "labels")
    held_out = [row for row in labels.collect() if scores[row.doc_id].held_out]
    assert (
        np.mean([scores[row.doc_id].predicted == row.quality for row in held_out])
        > 0.98
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())

    flipped = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), 1 - F.col("quality")
    )
    labels.withColumn("quality", F.coalesce(flipped, "quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert collect_by_key(queries.quality_scores(spark, str(tmp_path))) == scores
