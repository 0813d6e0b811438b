"""Predefined queries that take ``(spark, data_dir)`` and run each corpus operator over a full table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding, label). Rows flagged ``held_out`` are excluded from training, so they measure classifier accuracy.
"""

from __future__ import annotations

import os
from collections.abc import Hashable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.llm import mixing, quality_ranking
from foresail.llm.chat_layouts import normalize_conversations
from foresail.llm.chat_template import format_turns, audit_formatted_turns
from foresail.llm.embedding_dedup import find_near_duplicate_vectors
from foresail.llm.language import identify_languages, train_language_model
from foresail.llm.packing import pack_documents
from foresail.llm.quality_rules import COUNT_COLUMNS, apply_rules, fit_log_ratios
from foresail.llm.simhash import find_near_duplicate_groups
from foresail.llm.tokens import Encoder
from foresail.llm.toxicity import score_toxicity, train_toxicity_model
from foresail.session import checkpoint, use_all_cores
from foresail.sources.files import spark_path

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Missing a toxic document costs more than dropping a clean one, so the threshold is below 0.5.
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(spark_path(data_dir, f"{name}.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on 75% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(_select_texts(documents), model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format and audit conversations from rows of ``conv_id``, ``part`` and a JSON ``record`` in any supported layout."""
    return audit_formatted_turns(format_turns(normalize_conversations(records)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        _select_texts(read_table(spark, data_dir, "documents")), load_default_encoder()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, log ratio against the documents labelled as good, and ``kept`` flag."""
    documents = read_table(spark, data_dir, "documents")
    log_ratios = fit_log_ratios(
        _select_texts(documents),
        read_table(spark, data_dir, "labels").filter("quality = 1"),
    )
    return apply_rules(_select_texts(documents), log_ratios).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _select_texts(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with its source's size and target."""
    doc_sizes = checkpoint(
        mixing.add_word_counts(read_table(spark, data_dir, "documents")).select(
            "doc_id", "source", "size"
        )
    )
    source_sizes = mixing.sum_sizes_by(doc_sizes, "source")
    targets = compute_source_targets(source_sizes)
    rows = [(source, size, targets[source]) for source, size in source_sizes.items()]
    sources = F.broadcast(
        spark.createDataFrame(rows, "name string, source_size bigint, target double")
    )
    mixed = mixing.assign_copies(doc_sizes, {"source": targets}).join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(_select_texts(documents), model).select(
        "doc_id", held_out, "score", predicted
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and whether it passes, training on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    ranked = quality_ranking.rank_documents(
        _select_texts(documents), train_quality_ranker(spark, data_dir)
    )
    predicted = (
        (F.col("score") >= quality_ranking.PASS_THRESHOLD)
        .cast("int")
        .alias("predicted")
    )
    return ranked.select("doc_id", _in_fold(0, of=5), "score", predicted, "strength")


def train_quality_ranker(spark: SparkSession, data_dir: str) -> quality_ranking.Ranker:
    """Train the ranker used by ``quality_scores``, excluding the held-out labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_ranking.train_on_labels(documents, labels.filter(~_in_fold(0, of=5)))


def compute_source_targets(sizes: dict[Hashable, int]) -> dict[Hashable, float]:
    """Allocate the total corpus word count across sources according to ``SOURCE_WEIGHTS``."""
    return mixing.allocate_capped_targets(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), total=sum(sizes.values())
    )


def load_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the subword tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder.from_file(
        os.path.join(directory, TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return use_all_cores(documents.select("doc_id", "text"))


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
