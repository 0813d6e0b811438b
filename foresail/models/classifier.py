"""A binary classifier using gradient-boosted trees with logistic loss.

Trees split only on binned feature values, so rows are first aggregated into cells, one per label and combination
of bins. Spark ML trains on the cells, weighted by row count. This is equivalent to training on the original rows,
but scans them only a few times in total instead of once per level of every tree. Missing values have their own bin.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresail.functions.numbers import finite_or_null
from foresail.session import checkpoint

logger = logging.getLogger(__name__)

BOOSTING_ROUNDS = 10
_BINS = 64
# The initial histogram has this many ranges per power of two. A range with over a quarter of a bin's target row
# count is split into equal-width subranges and recounted, until it is small enough or holds one distinct value.
_RANGES_PER_OCTAVE = 256
_PARTS_PER_CUT = 4096


def clean_samples(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace non-finite feature values and labels other than 0 or 1 with null."""
    label = F.when(F.col("label").isin(0, 1), F.col("label"))
    return samples.withColumns(
        {"label": label} | {name: finite_or_null(F.col(name)) for name in features}
    )


def fit_classifier(
    samples: DataFrame,
    features: Sequence[str],
    rounds: int = BOOSTING_ROUNDS,
    max_depth: int = 3,
) -> PipelineModel:
    """Fit a bucketizer, vector assembler and GBT pipeline to the cleaned samples that have a label."""
    labelled_df = samples.dropna(subset="label")
    bin_cols = [f"{name}_bin" for name in features]
    bucketizer = Bucketizer(
        splitsArray=_compute_bin_edges(labelled_df, features),
        inputCols=list(features),
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=bin_cols, outputCol="features")
    cells = _count_cells(labelled_df, bucketizer, assembler)
    if cells.isEmpty():
        logger.warning(
            "No sample has the label 0 or 1, so the classifier will give even odds"
        )
        fallback_df = samples.sparkSession.range(2, numPartitions=1).toDF("label")
        cells = assembler.transform(
            fallback_df.withColumns(
                {name: F.lit(1.0) for name in (*bin_cols, "weight")}
            )
        )
    gbt = GBTClassifier(
        lossType="logistic",
        weightCol="weight",
        maxIter=rounds,
        maxDepth=max_depth,
        maxBins=_BINS + 2,
        stepSize=0.5,
        minWeightFractionPerNode=0.005,
        seed=0,
    )
    return PipelineModel([bucketizer, assembler, gbt.fit(cells)])


def classify(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 and the most likely label, ``predicted``, to each sample."""
    bucketizer = model.stages[0]
    probability = vector_to_array("probability")[1]
    nested_df = samples.drop("probability", "predicted").select(
        F.struct("*").alias("sample"), *bucketizer.getInputCols()
    )
    return model.transform(_fill_missing_with_nan(nested_df, bucketizer)).select(
        "sample.*",
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("predicted"),
    )


def score_cells(model: PipelineModel, samples: DataFrame, group: str) -> DataFrame:
    """Return the ``probability`` and labelled sample count (``weight``) per group, label and combination of bins."""
    bucketizer, assembler, gbt_model = model.stages
    cells = gbt_model.transform(_count_cells(samples, bucketizer, assembler, group))
    return cells.select(
        group, "label", "weight", vector_to_array("probability")[1].alias("probability")
    )


def compute_losses_by_round(
    model: PipelineModel, samples: DataFrame, group: str, baseline_group: str
) -> DataFrame:
    """Compute the log loss per group of labelled samples after each boosting round. Intended for a few groups only.

    Round 0, before the first tree, predicts the positive rate of ``baseline_group`` for every row.
    """
    bucketizer, assembler, gbt_model = model.stages
    cells = _count_cells(samples, bucketizer, assembler, group)
    stats_df = cells.groupBy(group).agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label")) / F.sum("weight")
    )
    group_stats = {
        name: (n_rows, positive_rate)
        for name, n_rows, positive_rate in stats_df.collect()
    }
    base_rate = group_stats[baseline_group][1] if baseline_group in group_stats else 0.5
    rows = []
    for name, (n_rows, positive_rate) in group_stats.items():
        # Spark reports the deviance, which is twice the log loss.
        round_losses = [
            deviance / 2
            for deviance in gbt_model.evaluateEachIteration(
                cells.filter(F.col(group) == name)
            )
        ]
        losses = [_cross_entropy(positive_rate, base_rate), *round_losses]
        rows += [
            {"round_no": n, group: name, "n_rows": n_rows, "log_loss": loss}
            for n, loss in enumerate(losses)
        ]
    schema = pa.schema(
        {
            "round_no": pa.int32(),
            group: pa.string(),
            "n_rows": pa.int64(),
            "log_loss": pa.float64(),
        }
    )
    return samples.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def area_under_roc(scored_df: DataFrame, group: str) -> DataFrame:
    """Compute the exact ``auc`` per group, counting ties as half; null if either class is missing.

    Weights are summed per probability first, so the window size is bounded by the model's number of cells.
    """
    positives = F.col("ones")
    negatives = F.col("zeros")
    cumulative_window = (
        Window.partitionBy(group)
        .orderBy("probability")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    label = F.col("label")
    weight = F.col("weight").cast("double")
    return (
        scored_df.groupBy(group, "probability")
        .agg(
            F.sum(label * weight).alias("ones"),
            F.sum((1 - label) * weight).alias("zeros"),
        )
        .withColumn(
            "wins",
            positives * (F.sum(negatives).over(cumulative_window) - negatives / 2),
        )
        .groupBy(group)
        .agg(
            F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            )
        )
    )


def _compute_bin_edges(
    samples: DataFrame, features: Sequence[str]
) -> list[list[float]]:
    """Compute roughly equal-frequency bin edges at any location and scale. Exact counts make them deterministic."""
    value, low, high, n = map(F.col, ("value", "low", "high", "n"))
    values = samples.select(
        F.posexplode(F.array(*features).cast("array<double>")).alias("feature", "value")
    ).dropna()
    feature_window = Window.partitionBy("feature")
    preceding_window = feature_window.orderBy("low").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def count_ranges(df: DataFrame, *keys: Column) -> DataFrame:
        aggregations = (
            F.min(value).alias("start"),
            F.max(value).alias("end"),
            F.count("*").alias("size"),
        )
        counts_df = df.groupBy("feature", *keys).agg(*aggregations)
        return counts_df.selectExpr(
            "feature", "start AS low", "end AS high", "size AS n"
        )

    ranges = count_ranges(
        values, F.signum(value), F.floor(F.log2(F.abs(value)) * _RANGES_PER_OCTAVE)
    )
    while True:
        needs_split = (low < high) & (4 * _BINS * n > F.sum(n).over(feature_window))
        bin_index = F.floor(
            _BINS * F.sum(n).over(preceding_window) / F.sum(n).over(feature_window)
        )
        ranges = checkpoint(
            ranges.withColumns({"is_heavy": needs_split, "bin": bin_index})
        )
        if ranges.filter("is_heavy").isEmpty():
            break
        # Safe to broadcast: each feature has at most 4 * _BINS ranges that need splitting.
        matched_df = values.join(
            F.broadcast(ranges.filter("is_heavy")), "feature"
        ).filter(value.between(low, high))
        subranges = count_ranges(
            matched_df, low, F.floor((value - low) / (high - low) * _PARTS_PER_CUT)
        )
        ranges = (
            ranges.filter("NOT is_heavy").select(subranges.columns).union(subranges)
        )

    edges = (
        ranges.filter("bin > 0")
        .groupBy("feature", "bin")
        .agg(F.min(low).alias("edge"))
        .collect()
    )
    return [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *(row.edge for row in edges if row.feature == feature_index),
            }
        )
        for feature_index in range(len(features))
    ]


def _count_cells(
    samples: DataFrame, bucketizer: Bucketizer, assembler: VectorAssembler, *keys: str
) -> DataFrame:
    """Group samples by ``keys``, label and combination of bins, with the row count as ``weight``."""
    # Replace the bucketizer's metadata so that the trees treat bins as ordinal rather than categorical.
    bin_cols = [
        F.col(name).alias(name, metadata={"ordered": True})
        for name in bucketizer.getOutputCols()
    ]
    binned_df = bucketizer.transform(
        _fill_missing_with_nan(samples, bucketizer)
    ).select(*keys, "label", *bin_cols)
    return assembler.transform(
        checkpoint(
            binned_df.groupBy(*binned_df.columns).agg(F.count("*").alias("weight"))
        )
    )


def _fill_missing_with_nan(samples: DataFrame, bucketizer: Bucketizer) -> DataFrame:
    input_cols = bucketizer.getInputCols()
    return samples.withColumns(
        {
            name: F.coalesce(finite_or_null(F.col(name)), F.lit(math.nan))
            for name in input_cols
        }
    )


def _cross_entropy(positive_rate: float, predicted: float) -> float:
    """Return the log loss of the constant probability ``predicted`` on rows with the given ``positive_rate``."""
    terms = ((positive_rate, predicted), (1 - positive_rate, 1 - predicted))
    return sum(
        weight * (-math.log(prob) if prob else math.inf)
        for weight, prob in terms
        if weight
    )
