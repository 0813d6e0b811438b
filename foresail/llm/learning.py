"""Bounded sampling of labelled documents, and an Adam optimiser for training small models on the samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.llm.tables import uniform
from foresail.llm.text import map_text_batches


def sample_labels(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` rows with ``doc_id``, ``label`` (0 or 1) and ``weight``.

    Each class gets half of the rows, plus any the other class leaves unused. ``weight`` is the number of labelled
    documents a row represents. Other label values, null ids and ids with no matching document are ignored. If an id
    has several labels, the highest is used. Sampling is deterministic by id.
    """
    valid_df = labels.select(
        "doc_id", F.col(label_column).try_cast("double").alias("label")
    ).filter(F.col("label").isin(0, 1))
    deduped_df = valid_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    deduped_df = deduped_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    class_counts = dict(deduped_df.groupBy("label").count().collect())
    quotas = [
        max(max_rows / 2, max_rows - class_counts.get(1 - value, 0)) for value in (0, 1)
    ]
    weights = [
        max(1.0, class_counts.get(value, 0) / quota)
        for value, quota in enumerate(quotas)
    ]
    weighted_df = deduped_df.withColumn("weight", F.lit(weights)[F.col("label")])
    priority = uniform("doc_id") * F.col("weight")
    return weighted_df.filter(priority < 1).orderBy(priority, "doc_id").limit(max_rows)


def join_texts(sample_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample with unique ids. If documents share an id, the minimum text is used."""
    matched_df = documents.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    return matched_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text"))


def collect_features(
    sample_df: DataFrame, featurise: Callable[[list[bytes]], np.ndarray]
) -> tuple[np.ndarray, pa.Table]:
    """Collect a bounded sample's feature matrix and other columns, ordered by id. Texts stay on the executors."""

    def serialize_features(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in featurise(texts).astype(np.float16)], pa.binary()
        )

    table = sample_df.withColumn(
        "text", map_text_batches(serialize_features, "text", "binary")
    ).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    features = np.empty((len(order), featurise([b""]).shape[1]), np.float32)
    for row_index, row in zip(np.argsort(order), table["text"]):
        features[row_index] = np.frombuffer(row.as_py(), np.float16)
    return features, table.drop_columns("text").take(order)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly from ``rate`` to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, compute_gradients()
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
