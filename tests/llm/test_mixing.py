"""Tests for corpus mixing: target allocation, sampling rates and copy counts."""

from collections import Counter

import numpy as np
import pytest

from foresail.llm import mixing, queries
from tests.builders import to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

CELL_WORDS = np.array([[900, 100, 5], [50, 400, 0], [10, 20, 300]])


@pytest.fixture(scope="module")
def cells(spark):
    rows = [
        (0, source, lang, int(size))
        for (source, lang), size in np.ndenumerate(CELL_WORDS)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, source int, lang int, size long"
    ).coalesce(2)


def compute_sampling_rates(cells, source_targets, lang_targets, max_rate):
    targets = {
        "source": dict(enumerate(source_targets)),
        "lang": dict(enumerate(lang_targets)),
    }
    return np.reshape(
        [
            row.rate
            for row in sorted(
                mixing.fit_sampling_rates(cells, targets, max_rate).collect()
            )
        ],
        (3, 3),
    )


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 0, None: 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.allocate_capped_targets(sizes, weights, 100) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
        None: 0,
    }


def test_rates_for_two_marginals_match_iterative_proportional_fitting(cells):
    source_targets = np.array([500, 700, 600])
    lang_targets = np.array([600, 650, 550])
    fitted = CELL_WORDS.astype(float)
    for _ in range(2000):
        fitted *= (source_targets / fitted.sum(axis=1))[:, None]
        fitted *= lang_targets / fitted.sum(axis=0)
    np.testing.assert_allclose(
        compute_sampling_rates(cells, source_targets, lang_targets, 50) * CELL_WORDS,
        fitted,
        rtol=1e-6,
    )


def test_meets_targets_when_some_rates_are_capped(cells):
    rates = compute_sampling_rates(cells, [500, 700, 600], [600, 650, 550], 2)
    sampled_sizes = rates * CELL_WORDS
    assert rates.max() == 2
    assert [*sampled_sizes.sum(axis=1), *sampled_sizes.sum(axis=0)] == pytest.approx(
        [500, 700, 600, 600, 650, 550]
    )


@pytest.mark.parametrize("targets", [{0: 9000}, {7: 1}, {0: -1}])
def test_rejects_infeasible_targets(cells, targets):
    with pytest.raises(ValueError, match="argets"):
        mixing.fit_sampling_rates(cells, {"source": targets})


def test_large_source_is_rounded_in_blocks_without_bias(spark):
    sized_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "int(id % 3 = 0) AS source"
    )
    sized_df = sized_df.selectExpr("*", "if(source = 1, 1000, doc_id % 50) AS size")
    targets = {"source": {0: 1_400_000, 1: 2_000_500}}
    result_pdf = (
        to_pandas(mixing.assign_copies(sized_df, targets))
        .set_index("doc_id")
        .sort_index()
    )
    assert (abs(result_pdf["copies"] - result_pdf["rate"]) < 1).all()
    sampled_sizes = (
        (result_pdf["copies"] * result_pdf["size"]).groupby(result_pdf["source"]).sum()
    )
    assert sampled_sizes.to_dict() == pytest.approx(targets["source"], rel=0.004)
    assert (
        result_pdf.query("source == 0")
        .groupby("size")["copies"]
        .mean()
        .between(1.36, 1.5)
        .all()
    )
    assert (
        to_pandas(mixing.assign_copies(sized_df.repartition(7), targets))
        .set_index("doc_id")
        .sort_index()
        .equals(result_pdf)
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1m"])
def test_rows_with_skewed_ids_are_rounded_in_bounded_blocks(
    spark, monkeypatch, settings, broadcast_bytes
):
    original_round_block = mixing._round_block

    def round_block_with_size_check(block):
        assert len(block) < 5_000
        return original_round_block(block)

    monkeypatch.setattr(mixing, "_round_block", round_block_with_size_check)
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    columns = (
        "nullif(id % 2, 0) AS doc_id",
        "0 AS source",
        "10L AS size",
        "map('note', if(id % 2 = 0, id, 0)) AS key",
    )
    sized_df = with_conflicting_columns(
        spark.range(40_000).selectExpr(*columns), "copy_no", "first"
    )
    result_pdf = to_pandas(
        mixing.assign_copies(sized_df, {"source": {0: 500_000}}).select(
            "doc_id", "copies"
        )
    )
    assert len(result_pdf) == 40_000 and result_pdf["copies"].sum() == pytest.approx(
        50_000, abs=10
    )
    assert (
        result_pdf.groupby("doc_id", dropna=False)["copies"]
        .mean()
        .between(1.22, 1.28)
        .all()
    )


def test_edge_case_rows_are_dropped_or_replicated_unchanged(spark):
    sources = [None] * len(EDGE_CASE_TEXTS) + ["off", "free", "free"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, None, None]
    documents_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, prose(0), "a", "a"], ids, source=sources
    )
    documents_df = with_conflicting_columns(
        documents_df, "size", "rate", "copies", "document", "draw"
    )
    sizes = mixing.sum_sizes_by(mixing.add_word_counts(documents_df), "source")
    assert list(sizes) == ["free", "off", None]
    assert sizes[None] == sum(
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    )
    rows = documents_df.collect()
    mixed_df = mixing.mix_corpus(
        documents_df, {"source": {None: 3 * sizes[None], "off": 0}}
    )
    assert Counter(mixed_df.collect()) == Counter(rows[:-3] * 3 + rows[-2:])
    assert (
        mixing.mix_corpus(documents_df.where("doc_id < 0"), {"source": {}}).collect()
        == []
    )


def test_each_source_meets_target_within_tolerance(spark, small_dir):
    result_pdf = to_pandas(queries.source_mix(spark, small_dir))
    sources_pdf = result_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    weights = np.resize([5, 2, 1], len(sources_pdf))
    limits = 3 * sources_pdf["size"]
    capped = np.zeros(len(sources_pdf), bool)
    for _ in sources_pdf.index:
        remaining_budget = result_pdf["size"].sum() - limits[capped].sum()
        expected = np.where(
            capped, limits, remaining_budget * weights / weights[~capped].sum()
        )
        capped |= expected > limits
    assert (
        result_pdf["doc_id"].nunique()
        == len(result_pdf)
        == queries.read_table(spark, small_dir, "documents").count()
    )
    assert (
        sources_pdf["size"].equals(sources_pdf["source_size"])
        and (result_pdf["taken"] <= 3 * result_pdf["size"]).all()
    )
    np.testing.assert_allclose(sources_pdf["target"], expected)
    np.testing.assert_allclose(sources_pdf["taken"], expected, rtol=0.02)
