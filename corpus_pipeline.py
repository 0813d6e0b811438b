"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
preserve the input columns. Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.llm import mixing, queries, secret_scan
from foresail.llm.packing import pack_documents, to_sequences
from foresail.llm.quality_ranking import drop_rejected
from foresail.llm.simhash import drop_near_duplicates
from foresail.session import build_session, run_folder, use_all_cores
from foresail.sources.files import remove_own_folder, spark_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranker trained on the ``documents`` and ``labels`` tables."""
    return drop_rejected(
        use_all_cores(docs), queries.train_quality_ranker(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if the column exists."""
    log_ratios = secret_scan.train_log_ratios(secret_scan.labelled_samples(docs))
    redacted_df = secret_scan.redact_secrets(use_all_cores(docs), log_ratios)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights. Copies keep their ``doc_id``."""
    source_sizes = mixing.sum_sizes_by(mixing.add_word_counts(docs), "source")
    return mixing.mix_corpus(
        docs, {"source": queries.compute_source_targets(source_sizes)}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences and return their chunks with token IDs and a checksum."""
    return pack_documents(
        use_all_cores(docs), queries.load_default_encoder()
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is checkpointed as Parquet in a new directory under ``spark.checkpoint.dir``, so losing an
    executor only recomputes its partitions of one stage. Each checkpoint is deleted once the next is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        stage_dir = run_folder(spark, name)
        result_df.write.parquet(stage_dir)
        if previous_dir:
            remove_own_folder(spark, previous_dir)
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    to_sequences(run(build_session("corpus-pipeline"), args.tables)).write.parquet(
        spark_path(args.output)
    )


if __name__ == "__main__":
    main()
