"""Test quality rule counts against a Python reference, and the likelihood ratio against the labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from foresail.llm import queries
from foresail.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    apply_rules,
    fit_log_ratios,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    collect_by_key,
    with_conflicting_columns,
)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return (*counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    fragments = [
        "a",
        "b",
        "é",
        "12345678",
        "123456789",
        "\x00",
        "|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        " ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(random.Random(seed).choices(fragments, k=seed)) for seed in range(500)
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts), "label", "n_words", "kept"
    )
    log_ratios = fit_log_ratios(
        documents, documents.filter("doc_id > 99").union(documents), max_trusted=50
    )
    verdicts = collect_by_key(
        apply_rules(documents, log_ratios).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
        )
    )
    assert [tuple(verdicts[doc_id])[1:-1] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in verdicts.values())


def test_log_ratio_matches_smoothed_multinomial_mean_per_ngram(spark):
    texts = [prose(seed, 30) for seed in range(6)] + ["BUY now!! " * 9]
    ngrams = [
        [*tokens, *zip(tokens, tokens[1:])]
        for tokens in (re.findall(r"\w+|[^\w\s]+", text) for text in texts)
    ]
    raw = Counter(sum(ngrams, []))
    trusted = Counter(sum(ngrams[:3], []))
    scale = trusted.total() / raw.total()
    expected = [
        np.mean(
            [np.log((trusted[ngram] + 5) / (scale * raw[ngram] + 5)) for ngram in doc]
        )
        for doc in ngrams
    ]

    documents = make_documents(spark, texts)
    log_ratios = fit_log_ratios(documents, documents.filter("doc_id < 3"), bits=22)
    ratios = [
        row.log_ratio
        for row in apply_rules(documents, log_ratios).orderBy("doc_id").collect()
    ]
    assert ratios == pytest.approx(expected, abs=1e-6)
    verdicts = (
        apply_rules(documents, log_ratios, QualityRules(0, 100, ratios[4]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [ratio >= ratios[4] for ratio in ratios]


def test_only_count_rules_apply_without_trusted_documents(spark):
    documents = make_documents(spark, [prose(0), None], [None, None])
    empty_df = make_documents(spark, [])
    assert sorted(
        row.kept
        for row in apply_rules(documents, fit_log_ratios(documents, empty_df)).collect()
    ) == [0, 1]
    assert apply_rules(empty_df, fit_log_ratios(empty_df, documents)).collect() == []


def test_rejects_low_quality_and_keeps_high_quality_documents(spark, small_dir):
    verdicts = collect_by_key(queries.quality_rule_verdicts(spark, small_dir))
    for doc_id, document in collect_by_key(
        queries.read_table(spark, small_dir, "documents")
    ).items():
        assert tuple(verdicts[doc_id])[1:7] == plain_counts(document.text)
    labelled = [
        (row.quality, verdicts[row.doc_id])
        for row in queries.read_table(spark, small_dir, "labels").collect()
    ]
    assert {
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    } == {(0, False), (1, True)}
