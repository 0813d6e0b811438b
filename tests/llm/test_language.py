"""Tests for language identification accuracy on held-out text."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from foresail.llm import queries
from foresail.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents,
    prose,
    collect_by_key,
    with_conflicting_columns,
)

# Two of these synthetic languages have identical letter frequencies, so only the byte sequence distinguishes them.
LANGUAGES = {
    "plain": WORDS,
    "mirror": [word[::-1] for word in WORDS],
    "greek": [
        word.translate({code: code + 848 for code in range(97, 123)}) for word in WORDS
    ],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (prose(seed, words=words), lang)
        for lang, words in LANGUAGES.items()
        for seed in range(20)
    ]
    texts, labels = zip(*rows, (None, "plain"), ("123", "digits"), (prose(0), None))
    return make_documents(spark, texts, lang=labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        with_conflicting_columns(labelled, "window", "n_windows"),
        max_windows=300,
        steps=150,
    )


def test_predicts_language_of_held_out_documents(spark, small_dir):
    predictions = collect_by_key(queries.document_languages(spark, small_dir))
    ground_truth = collect_by_key(queries.read_table(spark, small_dir, "documents"))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in ground_truth
    }
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[doc_id].lang
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [
        prose("start", 300, LANGUAGES["plain"]) + " " + prose("rest", 900, words)
        for words in LANGUAGES.values()
    ]
    predictions = collect_by_key(
        identify_languages(make_documents(spark, texts), model)
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(3)] == list(LANGUAGES)
    assert predictions[0].score > 0.95 > predictions[1].score > 0.6


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    predictions = collect_by_key(
        identify_languages(
            with_conflicting_columns(
                make_documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
            ),
            model,
        )
    )
    assert model.languages == ("greek", "mirror", "plain")
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id].lang_pred in LANGUAGES
                and 1 / 3 <= predictions[doc_id].score <= 1
            )
        else:
            assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
                "und",
                0,
            )


def test_model_is_independent_of_ids_and_partitioning(labelled, model):
    retrained = train_language_model(
        labelled.repartition(5).withColumn("doc_id", F.lit(None)),
        max_windows=300,
        steps=150,
    )
    np.testing.assert_array_equal(retrained.filters, model.filters)
    assert (
        np.count_nonzero(model.filters, axis=0).tolist()
        == [16] * 16 + [24] * 16 + [40] * 16
    )


def test_handles_empty_input_and_rejects_too_many_languages(spark, labelled, model):
    empty_df = make_documents(spark, [], lang=[])
    assert identify_languages(empty_df, model).count() == 0
    assert (
        identify_languages(labelled, train_language_model(empty_df))
        .select("lang_pred")
        .distinct()
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="more than 2 values"):
        train_language_model(labelled, max_languages=2)
