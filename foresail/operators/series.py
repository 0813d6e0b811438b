"""Convert raw readings into deduplicated time series.

A *series* is a DataFrame of ``item_id``, ``ts`` and ``target`` with at most one row per item and timestamp. ``ts``
is a wall-clock timestamp or an integer index, and a null ``target`` is a missing value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from foresail.defaults import DEFAULT_ITEM
from foresail.functions.arrays import evaluate_once
from foresail.functions.clock import wall_clock
from foresail.functions.numbers import finite_or_null
from foresail.operators.blocks import series_block
from foresail.session import is_large, spread_if_large

SERIES_KEY = ("item_id", "ts")


@dataclass(frozen=True)
class SeriesColumns:
    """Mapping from a raw table's columns to the series schema.

    Without ``item``, the table is a single series. Rows with the same item and timestamp are deduplicated by
    keeping the highest ``version``; without ``version``, they are assumed to be exact duplicates.
    Targets are cast to doubles, or to 64-bit integers if ``whole_numbers`` is set.
    """

    item: str | None
    time: str
    target: str
    version: str | None = None
    whole_numbers: bool = False


def to_points(
    raw_df: DataFrame, columns: SeriesColumns, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast rows with an item and a valid timestamp to the series schema plus ``keep``, without deduplicating."""
    typed_df = raw_df.select(evaluate_once(**_series_parts(raw_df, columns)), *keep)
    return typed_df.filter(F.col("item_id").isNotNull() & F.col("ts").isNotNull())


def to_series(raw_df: DataFrame, columns: SeriesColumns) -> DataFrame:
    """Convert a raw table to a deduplicated series. Large tables are repartitioned by item and time block."""
    version_cols = [] if columns.version is None else [columns.version]
    points_df = to_points(raw_df, columns, keep=version_cols).withColumnsRenamed(
        dict.fromkeys(version_cols, "version")
    )
    keys = list(SERIES_KEY)
    if is_large(points_df):
        points_df = spread_if_large(
            points_df.withColumn("block", series_block(points_df)), "item_id", "block"
        )
        keys.append("block")
    deduplicated_df = (
        get_latest_records(points_df, keys, ["version"])
        if version_cols
        else points_df.groupBy(keys).agg(F.max("target").alias("target"))
    )
    return deduplicated_df.select(*SERIES_KEY, "target")


def rejected_rows(raw_df: DataFrame, columns: SeriesColumns) -> DataFrame:
    """Return the raw rows that ``to_series`` rejects, with a ``reason`` of ``bad_time`` or ``no_item``."""
    series_exprs = _series_parts(raw_df, columns)
    reason = F.when(series_exprs["ts"].isNull(), "bad_time").when(
        series_exprs["item_id"].isNull(), "no_item"
    )
    return raw_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, even if some of its values are null."""
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    if len(version_cols) == 1:
        # Separate columns allow hash aggregation; a struct forces sort-based aggregation.
        latest_df = df.groupBy(*keys).agg(
            *[
                F.max_by(name, version_cols[0]).alias(name)
                for name in (*version_cols, *value_cols)
            ]
        )
    else:
        latest_df = (
            df.groupBy(*keys)
            .agg(F.max(F.struct(*version_cols, *value_cols)).alias("row"))
            .select(*keys, "row.*")
        )
    return latest_df.select(*df.columns)


def audit_keys(raw_df: DataFrame, columns: SeriesColumns) -> DataFrame:
    """Count duplicates, invalid timestamps and conflicting values per item. The version identifies a reading."""
    # Readings with invalid timestamps are only counted, so they need not be colocated by item.
    keys = [*SERIES_KEY, "untimed_reading"]
    readings_df = (
        raw_df.select(
            evaluate_once(**_series_parts(raw_df, columns)),
            F.col(columns.version).alias("reading"),
        )
        .withColumn("untimed_reading", F.when(F.isnull("ts"), F.col("reading")))
        .transform(spread_if_large, *keys)
        .groupBy(*keys, "target", "reading")
        .agg(F.count("*").alias("n_rows"))
    )
    is_partially_null = F.count("target").between(1, F.count("*") - 1)
    key_stats_df = readings_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_readings"),
        ((F.min("target") != F.max("target")) | is_partially_null).alias("conflict"),
    )
    has_valid_ts = F.col("ts").isNotNull()
    return (
        key_stats_df.groupBy("item_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") - F.col("n_readings")).alias("n_repeats"),
            F.sum(F.when(has_valid_ts, 0).otherwise(F.col("n_readings"))).alias(
                "n_bad_times"
            ),
            F.count_if(has_valid_ts).alias("n_times"),
            F.count_if(has_valid_ts & (F.col("n_readings") > 1)).alias(
                "n_repeated_times"
            ),
            F.count_if(has_valid_ts & F.col("conflict")).alias("n_conflicts"),
        )
        .withColumn(
            "clean",
            F.col("item_id").isNotNull() & (F.col("n_rows") == F.col("n_times")),
        )
    )


def profile_series(series_df: DataFrame) -> DataFrame:
    """Compute the row count, null count, time range and summary statistics of each series."""
    return series_df.groupBy("item_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("target").isNull()).alias("n_missing"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("target").alias("min_target"),
        F.max("target").alias("max_target"),
        F.avg("target").alias("mean_target"),
        F.stddev_samp("target").alias("sd_target"),
    )


def _series_parts(raw_df: DataFrame, columns: SeriesColumns) -> dict[str, Column]:
    ts = F.col(columns.time)
    time_type = raw_df.schema[columns.time].dataType
    if isinstance(time_type, StringType):
        ts = wall_clock(ts)
    elif not isinstance(time_type, IntegralType):
        ts = ts.cast("timestamp_ntz")
    target = F.col(columns.target)
    return {
        "item_id": F.col(columns.item) if columns.item else F.lit(DEFAULT_ITEM),
        "ts": ts,
        "target": (
            target.try_cast("long")
            if columns.whole_numbers
            else finite_or_null(target.try_cast("double"))
        ),
    }
