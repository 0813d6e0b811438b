"""Test the toxicity factorization machine's accuracy on held-out documents."""

import random

import numpy as np
import pytest

from foresail.llm import queries
from foresail.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    prose,
    collect_by_key,
    with_conflicting_columns,
)

# Synthetic data: insulting a group or praising its oppressors is toxic; the other combinations are not.
SENTIMENT_WORDS = (["vile", "filthy", "rotten"], ["noble", "splendid", "admirable"])
SUBJECTS = (["martians", "elves", "gnomes"], ["bullies", "tyrants", "slavers"])


def remark(key):
    rng = random.Random(key)
    sentiment = rng.choice(SENTIMENT_WORDS[key % 2])
    subject = rng.choice(SUBJECTS[key // 2 % 2])
    return f"{prose(key, 12)} “{sentiment.upper()}” {prose(-key, 12)} {subject}!"


def is_toxic(key):
    return int(key % 2 == key // 2 % 2)


@pytest.fixture(scope="module")
def model(spark):
    documents = with_conflicting_columns(
        make_documents(spark, [*map(remark, range(1000)), *EDGE_CASE_TEXTS]),
        "label",
        "toxic",
    )
    labels = [(key, is_toxic(key)) for key in range(1012)] * 2 + [
        (None, 1),
        (5, None),
        (6, -1),
        (9999, 1),
    ]
    return train_toxicity_model(
        documents.union(documents),
        make_labels(spark, "toxic", labels),
        max_examples=900,
    )


def test_learns_word_interactions_when_single_words_are_uninformative(spark, model):
    unseen_ids = range(2000, 2200)
    scores = collect_by_key(
        score_toxicity(
            make_documents(spark, map(remark, unseen_ids), unseen_ids), model
        )
    )
    assert (
        np.mean([(scores[key].score > 0.5) == is_toxic(key) for key in unseen_ids])
        > 0.97
    )


def test_scores_edge_case_texts(spark, model):
    scores = collect_by_key(
        score_toxicity(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS), "score"),
            model,
        )
    )
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert (
        scores[0].score == scores[1].score == scores[2].score
        and scores[5].score == scores[6].score
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 1), (3, 1)], 1), ([(0, 1), (1, 0)], 0.5)]
)
def test_predicts_base_rate_for_uninformative_labels(spark, labels, score):
    documents = make_documents(spark, EDGE_CASE_TEXTS[:8])
    scored = score_toxicity(
        documents, train_toxicity_model(documents, make_labels(spark, "toxic", labels))
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [score] * 8, abs=0.05
    )


def test_detects_insults_at_end_of_long_text(spark):
    insults = " You dolt, you oaf, you nitwit."
    documents = make_documents(
        spark, [prose(key) + insults * (key % 5 == 0) for key in range(200)]
    )
    labels = make_labels(
        spark, "toxic", [(key, int(key % 5 == 0)) for key in range(200)]
    )
    model = train_toxicity_model(documents, labels)
    scores = collect_by_key(
        score_toxicity(
            make_documents(
                spark, [prose("x", 20_000) + insults * n for n in (0, 9, 1)]
            ),
            model,
        )
    )
    assert scores[0].score < 0.1 and scores[1].score > 0.7 and scores[2].score > 0.5


def test_learns_rare_insult_repeated_in_few_documents(spark):
    def make_text(key):
        n_common = 3 * (key < 40)
        n_rare = 3 * (40 <= key < 45) + (45 <= key < 48)
        return prose(key) + " dolt" * n_common + " quaxling" * n_rare

    labels = make_labels(spark, "toxic", [(key, int(key < 45)) for key in range(300)])
    model = train_toxicity_model(
        make_documents(spark, map(make_text, range(300))), labels
    )
    unseen = make_documents(
        spark, [prose(-key) + " quaxling" * 3 * (key % 2) for key in range(20)]
    )
    assert all(
        (row.score >= 0.3) == key % 2
        for key, row in collect_by_key(score_toxicity(unseen, model)).items()
    )


def test_held_out_toxic_documents_rank_above_clean_ones(spark, small_dir):
    scores = collect_by_key(queries.toxicity_scores(spark, small_dir))
    held_out = [
        row
        for row in queries.read_table(spark, small_dir, "labels").collect()
        if scores[row.doc_id].held_out
    ]
    clean, toxic = (
        np.array([scores[row.doc_id].score for row in held_out if row.toxic == label])
        for label in (0, 1)
    )
    assert np.mean(toxic[:, None] > clean) > 0.9 and np.mean(clean >= 0.3) < 0.02
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
