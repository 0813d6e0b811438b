"""Time index operations for series: positions, gaps, frequency inference and future timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.functions.arrays import explode_horizon
from foresail.functions.clock import add_seconds
from foresail.operators.blocks import BlockedWindow


def number_steps(series_df: DataFrame) -> DataFrame:
    """Add ``step``, the 0-based position in the series, and ``gap_s``, the seconds since the previous row."""
    window = BlockedWindow.of_series(series_df)
    scanned_df = window.scan(
        within=[f"lag(ts) OVER {window.in_order} AS previous_in_block"],
        summary=["max(ts) AS block_end"],
        across=[f"max(block_end) OVER {window.earlier} AS previous_end"],
    )
    gap = F.col("ts") - F.coalesce("previous_in_block", "previous_end")
    return scanned_df.select(
        *series_df.columns,
        F.col("position").alias("step"),
        gap.cast("long").alias("gap_s"),
    )


def with_age(series_df: DataFrame) -> DataFrame:
    """Add ``age``, the number of later rows in the series (0 for the latest row)."""
    return BlockedWindow.of_series(series_df).scan().select(*series_df.columns, "age")


def tail(series_df: DataFrame, length: int) -> DataFrame:
    """Return the last ``length`` rows of each series, with a 0-based ``pos`` counted from the oldest."""
    pos = F.least(F.col("position"), length - 1 - F.col("age"))
    recent_df = BlockedWindow.of_series(series_df).scan(last=length)
    return recent_df.select("item_id", pos.cast("int").alias("pos"), "ts", "target")


def infer_step(series_df: DataFrame) -> DataFrame:
    """Return each item's most common gap ``step_s`` (the smallest on ties), regularity statistics and ``last_ts``."""
    gap_counts_df = (
        number_steps(series_df.select("item_id", "ts"))
        .groupBy("item_id", "gap_s")
        .agg(F.count("gap_s").alias("n"), F.max("ts").alias("last_ts"))
    )
    return gap_counts_df.groupBy("item_id").agg(
        F.min_by("gap_s", F.struct(-F.col("n"), "gap_s")).alias("step_s"),
        F.sum("n").alias("n_gaps"),
        F.max("n").alias("n_at_step"),
        (F.sum("n") == F.max("n")).alias("regular"),
        F.max("last_ts").alias("last_ts"),
    )


def future_steps(series_df: DataFrame, horizon: int) -> DataFrame:
    """Generate positions and timestamps for the next ``horizon`` steps.

    Timestamps are null for a single-row series because its frequency cannot be inferred.
    """
    h = F.col("h")
    return (
        infer_step(series_df)
        .select("*", explode_horizon(horizon))
        .select(
            "item_id",
            "h",
            (F.col("n_gaps") + h).alias("step"),
            add_seconds(F.col("last_ts"), F.col("step_s") * h).alias("ts"),
        )
    )
