"""Read and write training matrices as headerless, label-first CSV, the format that boosting services expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.functions.arrays import evaluate_once
from foresail.functions.numbers import finite_or_null
from foresail.sources.text_files import scan_text
from foresail.sources.versions import new_version, resolve_data_path

# Characters trimmed from numeric fields: quotes, spaces, tabs, carriage returns and byte-order marks.
_TRIM_CHARS = '" \t\r\ufeff'


def write_matrix(samples: DataFrame, features: Sequence[str], path: str) -> None:
    """Write the labelled rows as a new version of the matrix. Null features are written as empty fields."""
    with new_version(samples.sparkSession, path) as version_path:
        samples.dropna(subset="label").select("label", *features).write.csv(
            version_path
        )


def read_matrix(spark: SparkSession, features: Sequence[str], path: str) -> DataFrame:
    """Parse ``label`` and the named features as doubles from each non-blank line of a file or folder.

    Missing, non-numeric and non-finite features become null. A line whose label is not 0 or 1 gets a null label, and
    its raw text is kept in ``rejected_line``.
    """
    lines = scan_text(spark, resolve_data_path(spark, path)).filter(
        F.col("text").rlike(r"\S")
    )
    split_df = lines.select("text", evaluate_once(fields=F.split("text", ",")))
    fields = (
        F.btrim(F.get("fields", index), F.lit(_TRIM_CHARS))
        for index in range(1 + len(features))
    )
    parsed_df = split_df.select(
        "text",
        evaluate_once(numbers=F.array(*(field.try_cast("double") for field in fields))),
    )
    label, *values = (
        finite_or_null(F.col("numbers")[index]) for index in range(1 + len(features))
    )
    return parsed_df.select(
        F.when(label.isin(0, 1), label).alias("label"),
        *(value.alias(name) for name, value in zip(features, values)),
        F.when(label.isin(0, 1), None).otherwise(F.col("text")).alias("rejected_line"),
    )
