"""Test that each corpus pipeline stage processes the full output of the previous stage."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from foresail.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    with_conflicting_columns,
)


@pytest.fixture
def run_stages(spark, monkeypatch):
    """Provide a function that runs the pipeline and returns each stage's input rows, then the final output."""

    def run(data_dir):
        stage_inputs = []

        def capture_input(stage):
            return lambda spark, docs, path: stage_inputs.append(
                docs.collect()
            ) or stage(spark, docs, path)

        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        chunks = corpus_pipeline.run(spark, data_dir).collect()
        return *stage_inputs, chunks

    return run


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path, run_stages):
    edge_cases = make_documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(-11, 0)] * 2)
    documents = queries.read_table(spark, small_dir, "documents").unionByName(
        edge_cases, allowMissingColumns=True
    )
    with_conflicting_columns(documents, "size", "label", "secrets").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (tmp_path / "labels.parquet").symlink_to(f"{small_dir}/labels.parquet")
    raw, filtered, deduped, redacted, mixed, chunks = run_stages(str(tmp_path))

    quality = dict(
        queries.read_table(spark, small_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert set(filtered) < set(raw)
    assert {row.doc_id for row in filtered} & set(quality) == {
        doc_id for doc_id, label in quality.items() if label
    }

    texts = [row.text for row in deduped if row.doc_id is not None]
    assert set(deduped) < set(filtered) and len(set(texts)) == len(texts) > 0.9 * len(
        {row.text for row in filtered}
    )

    original_texts = {row.doc_id: row.text for row in deduped}
    assert Counter(row.doc_id for row in redacted) == Counter(
        row.doc_id for row in deduped
    )
    for row in filter(lambda row: row.text, redacted):
        assert row.text == re.sub(
            "[0-9a-f]{24,}|AKIA[A-Z0-9]{16,}", "[SECRET]", original_texts[row.doc_id]
        )
        assert row.n_chars == len(row.text)
    assert any("[SECRET]" in (row.text or "") for row in redacted)

    def count_words(rows, source):
        return sum(len(row.text.split()) for row in rows if row.source == source)

    assert set(mixed) < set(redacted) and count_words(mixed, "src0") / count_words(
        mixed, "src1"
    ) == pytest.approx(2.5, rel=0.02)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path, run_stages):
    make_documents(spark, [], source=[]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_labels(spark, "quality", []).write.parquet(str(tmp_path / "labels.parquet"))
    assert run_stages(str(tmp_path)) == ([],) * 6
