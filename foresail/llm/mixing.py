"""Resample a corpus to target word counts by entropy balancing.

Among all samplings that meet the targets, entropy balancing picks the one with the lowest per-word relative entropy
(KL divergence) from the original corpus. A document's *sampling rate*, its expected number of copies, is then the
exponential of a sum of Lagrange multipliers, one for each target it counts towards. The multipliers minimise a convex
dual objective, whose gradient and Hessian Spark aggregates at each Newton step. Targets may be set on several columns
at once, such as source and language. Finally, the rates are rounded to integer copy counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Hashable, Mapping
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresail.llm.tables import (
    broadcast_if_small,
    salt_hot_key_duplicates,
    scratch_tables,
    uniform,
)
from foresail.llm.text import WORD_PATTERN
from foresail.session import checkpoint

# Maps column name -> column value (which may be None) -> target word count in the mixed corpus.
Targets = Mapping[str, Mapping[Hashable, float]]

MAX_RATE = 3
MAX_TARGETS = 100_000

_BLOCK_ROWS = 4_096
_BLOCK_WORDS = 250_000
# A multiplier whose exponential underflows to exactly zero.
_DISABLED_MULTIPLIER = -1_000.0


def add_word_counts(documents: DataFrame) -> DataFrame:
    """Add or replace ``size``, the number of words in ``text``; 0 for null."""
    return documents.withColumn(
        "size", F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("bigint")
    )


def sum_sizes_by(df: DataFrame, column: str) -> dict[Hashable, int]:
    """Sum ``size`` by ``column``, sorted by key with None last. Raise if there are over ``MAX_TARGETS`` keys."""
    totals = (
        df.groupBy(column)
        .agg(F.zeroifnull(F.sum("size")))
        .limit(MAX_TARGETS + 1)
        .collect()
    )
    if len(totals) > MAX_TARGETS:
        raise ValueError(
            f"The column {column} has more than {MAX_TARGETS} values; mix by a coarser one"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def allocate_capped_targets(
    sizes: Mapping[Hashable, int],
    weights: Mapping[Hashable, float],
    total: float,
    max_rate: int = MAX_RATE,
) -> dict[Hashable, float]:
    """Allocate ``total`` by weight, capping each target at ``max_rate`` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_keys = [key for key in sizes if weights.get(key, 0) > 0]
    remaining_weight = math.fsum(weights[key] for key in weighted_keys)
    for key in sorted(weighted_keys, key=lambda key: sizes[key] / weights[key]):
        share = weights[key] / max(remaining_weight, weights[key])
        targets[key] = float(min(total * share, max_rate * sizes[key]))
        total = total - targets[key]
        remaining_weight = remaining_weight - weights[key]
    return targets


def assign_copies(
    df: DataFrame, targets: Targets, max_rate: int = MAX_RATE
) -> DataFrame:
    """Add ``rate`` and ``copies`` (the rate rounded up or down) to rows with ``doc_id``, ``size`` and target columns.

    Rates are rounded in bounded-size blocks of documents with the same rate. Each block deviates from its word budget
    by less than its smallest document that is not rounded up. Rounding depends only on the rows, so it is reproducible.
    A null size counts as 0, null is a valid target key, and values without a target are unconstrained. Duplicate rows
    each count, and hot ids are salted across blocks. Existing columns with the output names are overwritten.
    """
    input_df = df.drop("rate", "copies")
    nested_df = input_df.select(
        F.struct("*").alias("row"),
        _cell_key(targets),
        "doc_id",
        F.zeroifnull("size").alias("size"),
    )
    rates_df = fit_sampling_rates(nested_df.select("cell.*", "size"), targets, max_rate)
    row_content = F.when(F.col("copy_no").isNotNull(), F.col("row").cast("string"))
    nested_df = salt_hot_key_duplicates(nested_df, "doc_id").withColumn(
        "draw", uniform("doc_id", "size", row_content, "copy_no")
    )
    n_bytes = (
        rates_df.agg(F.sum(F.octet_length(F.col("cell").cast("string")) + 64)).first()[
            0
        ]
        or 0
    )
    n_blocks = F.ceil(
        F.greatest(F.col("n_rows") / _BLOCK_ROWS, F.col("n_words") / _BLOCK_WORDS)
    )
    block = F.xxhash64(F.to_json("cell"), F.pmod(F.xxhash64("draw"), n_blocks)).alias(
        "block"
    )
    joined_df = nested_df.join(broadcast_if_small(rates_df, n_bytes), "cell").select(
        "row", "size", "draw", "rate", block
    )
    rounded_df = joined_df.groupBy("block").applyInArrow(
        _round_block, StructType([*joined_df.schema]).add("copies", "long")
    )
    return rounded_df.select("row.*", "rate", "copies")


def mix_corpus(
    documents: DataFrame, targets: Targets, max_rate: int = MAX_RATE
) -> DataFrame:
    """Return the resampled corpus, with each row repeated unchanged according to ``assign_copies``."""
    nested_df = add_word_counts(
        documents.select(F.struct("*").alias("document"), "doc_id", "text", *targets)
    ).drop("text")
    copies = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return (
        assign_copies(nested_df, targets, max_rate)
        .select("document", F.explode(copies))
        .select("document.*")
    )


def fit_sampling_rates(
    df: DataFrame,
    targets: Targets,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-9,
    max_steps: int = 100,
) -> DataFrame:
    """Return ``cell``, ``n_rows``, ``n_words`` and ``rate`` for each combination of values in the target columns.

    All documents in a cell share a rate, so the solver iterates over cells and scans the corpus only once. Raises
    ``ValueError`` if the targets are infeasible with rates up to ``max_rate``.
    """
    target_words = np.array(
        [
            target
            for column_targets in targets.values()
            for target in column_targets.values()
        ],
        float,
    )
    if len(target_words) > MAX_TARGETS * len(targets) or not (target_words >= 0).all():
        raise ValueError(
            f"Targets must not be negative, and a column may have {MAX_TARGETS} at most"
        )

    with scratch_tables(df.sparkSession, "mixing") as materialize:
        cells_df = materialize(_build_indexed_cells(df, targets))
        multipliers = best_multipliers = np.where(
            target_words > 0, 0.0, _DISABLED_MULTIPLIER
        )
        best_objective, step = math.inf, np.zeros(len(target_words))
        for _ in range(max_steps):
            potential, expected_words, hessian = _compute_dual_terms(
                cells_df, multipliers, max_rate
            )
            if (
                np.abs(expected_words - target_words) <= tolerance * target_words
            ).all():
                rate = F.least(F.exp(_sum_multipliers(multipliers)), F.lit(max_rate))
                return checkpoint(
                    cells_df.select("cell", "n_rows", "n_words", rate.alias("rate"))
                )
            if (
                target_words[expected_words == 0] > 0
            ).any() or potential - target_words @ multipliers < -(
                max_rate**2
            ) * target_words.sum():
                break
            if (
                potential - target_words @ multipliers
                <= best_objective + tolerance * target_words.sum()
            ):
                best_multipliers, best_objective = (
                    multipliers,
                    potential - target_words @ multipliers,
                )
                step = _solve_conjugate_gradient(
                    *hessian, target_words - expected_words
                )
                step /= max(1, -step.min() / 0.9999)
            else:
                step /= 2
            # Stepping in exp(multiplier) space matches Newton's step near the optimum and overshoots less far from it.
            multipliers = best_multipliers + np.log1p(step)
    raise ValueError(f"No rates up to {max_rate} meet these targets")


def _cell_key(targets: Targets) -> Column:
    return F.struct(*targets).alias("cell")


def _build_indexed_cells(df: DataFrame, targets: Targets) -> DataFrame:
    """Aggregate rows by cell and add ``constraints``, the indices of the targets each cell counts towards."""
    aggregates = F.count("*").alias("n_rows"), F.zeroifnull(F.sum("size")).alias(
        "n_words"
    )
    cells_df = df.groupBy(_cell_key(targets)).agg(*aggregates)
    cells_df = cells_df.withColumn("constraints", F.array().cast("array<int>"))
    offset = 0
    for column, column_targets in targets.items():
        schema = (
            StructType()
            .add("number", "integer")
            .add("value", df.schema[column].dataType)
        )
        lookup_df = df.sparkSession.createDataFrame(
            list(enumerate(column_targets, offset)), schema
        )
        cells_df = cells_df.join(
            F.broadcast(lookup_df),
            F.col("cell")[column].eqNullSafe(F.col("value")),
            "left",
        )
        cells_df = cells_df.withColumn(
            "constraints",
            F.array_compact(F.array_append("constraints", F.col("number"))),
        )
        cells_df = cells_df.drop("number", "value")
        offset = offset + len(column_targets)
    return cells_df


def _sum_multipliers(multipliers: np.ndarray) -> Column:
    values = F.from_json(F.lit(json.dumps(multipliers.tolist())), "array<double>")
    return F.aggregate(
        "constraints", F.lit(0.0), lambda total, index: total + values[index]
    )


def _compute_dual_terms(
    cells_df: DataFrame, multipliers: np.ndarray, max_rate: float
) -> tuple[float, np.ndarray, tuple]:
    """Return the corpus term of the dual objective, the expected words per target, and the Hessian in COO format.

    Above ``max_rate`` the exponential is extended linearly. A small curvature is kept there so that a capped cell can
    move back below the cap.
    """
    excess = F.greatest(F.col("tilt") - math.log(max_rate), F.lit(0.0))
    cell_words = F.col("n_words") * F.least(F.exp("tilt"), F.lit(max_rate))
    entries_df = cells_df.withColumn("tilt", _sum_multipliers(multipliers))
    entries_df = entries_df.withColumn("row", F.explode("constraints")).withColumn(
        "column", F.explode("constraints")
    )
    sums_df = entries_df.groupBy("row", "column").agg(
        F.sum(cell_words * (1 + excess) / F.size("constraints") ** 2).alias(
            "potential"
        ),
        F.sum(cell_words).alias("words"),
        F.sum(cell_words * F.when(excess > 0, 1e-3).otherwise(1.0)).alias("curvature"),
    )
    table = sums_df.toArrow().sort_by([("row", "ascending"), ("column", "ascending")])
    rows, columns, potential, expected_words, curvature = (
        values.to_numpy() for values in table.columns
    )
    return (
        potential.sum(),
        np.bincount(rows, expected_words * (rows == columns), len(multipliers)),
        (rows, columns, curvature),
    )


def _solve_conjugate_gradient(
    rows: np.ndarray, columns: np.ndarray, entries: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a sparse Hessian system by Jacobi-preconditioned CG. A small ridge term handles redundant targets."""
    diagonal = np.bincount(rows, entries * (rows == columns), len(rhs))
    scale = np.where(diagonal > 0, diagonal, 1) ** -0.5
    entries = entries * scale[rows] * scale[columns]
    residual = rhs * scale
    solution = np.zeros(len(residual))
    direction = residual
    tolerance = 1e-20 * (residual @ residual)
    for _ in range(2 * len(residual)):
        if (residual_norm_sq := residual @ residual) <= tolerance:
            break
        hessian_product = (
            np.bincount(rows, entries * direction[columns], len(residual))
            + 1e-10 * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution * scale


def _round_block(block: pa.Table) -> pa.Table:
    """Add ``copies`` by greedily rounding up, in ``draw`` order, the documents that fit the block's word budget.

    Skipping a long document can leave a large gap, so a second pass puts the smallest skipped document first and the
    closer fit is kept. The smallest document still skipped is rounded up with the probability that makes the expected
    word count match the budget exactly.
    """
    sizes, draws, rates = (block[name].to_numpy() for name in ("size", "draw", "rate"))
    copies, fractions = np.divmod(rates.round(12), 1)

    def fill_budget(order: list[int]) -> tuple[float, list[int]]:
        budget, skipped = math.fsum(fractions * sizes), []
        for row, size in zip(order, sizes[order].tolist()):
            if size <= budget:
                budget -= size
            else:
                skipped.append(row)
        return budget, sorted(skipped, key=sizes.__getitem__)

    order = np.lexsort((sizes, draws)).tolist()
    budget, skipped = fill_budget(order)
    budget, skipped = min(
        (budget, skipped),
        fill_budget(list(dict.fromkeys(skipped[:1] + order))),
        key=itemgetter(0),
    )
    is_rounded_up = (sizes > 0) | (draws < fractions)
    is_rounded_up[skipped] = False
    for row in skipped[:1]:
        is_rounded_up[row] = draws[row] * 2**20 % 1 < budget / sizes[row]
    return block.append_column(
        "copies", pa.array((copies + is_rounded_up).astype(np.int64))
    )
