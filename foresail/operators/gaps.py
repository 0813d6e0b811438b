"""Gap detection and imputation of missing values from the nearest non-null neighbours, at any distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.operators.blocks import BlockedWindow


def with_known_neighbours(
    series: DataFrame, *neighbour_cols: str, last: int | None = None
) -> DataFrame:
    """Add the requested non-null neighbour columns. See ``BlockedWindow.scan`` for ``age``, blocks and ``last``.

    ``before`` and ``before_ts`` are the nearest non-null value and its timestamp at or before a row; ``after`` and
    ``after_ts`` are those at or after it. Lookups use the row's own block, then the nearest block with a value.
    """
    blocks = BlockedWindow.of_series(series)
    observed_ts = "if(target IS NULL, NULL, ts)"
    within, summary, across = [], [], []
    for name in neighbour_cols:
        source_expr = observed_ts if name.endswith("_ts") else "target"
        if name.startswith("before"):
            row_window = blocks.rows_so_far
            block_window = blocks.earlier
            boundary_agg = "max_by"
        else:
            row_window = blocks.rows_from_here
            block_window = blocks.later
            boundary_agg = "min_by"
        within.append(
            f"last({source_expr}) IGNORE NULLS OVER {row_window} AS near_{name}"
        )
        summary.append(f"{boundary_agg}({source_expr}, {observed_ts}) AS edge_{name}")
        across.append(
            f"last(edge_{name}) IGNORE NULLS OVER {block_window} AS far_{name}"
        )
    neighbour_exprs = [
        f"coalesce(near_{name}, far_{name}) AS {name}" for name in neighbour_cols
    ]
    return blocks.scan(within, summary, across, last).selectExpr(
        *series.columns, *neighbour_exprs, "age", "block"
    )


def fill_forward(series: DataFrame) -> DataFrame:
    """Add the forward-filled target as ``filled`` and its source timestamp as ``source_ts``. Leading nulls stay null."""
    return with_known_neighbours(series, "before", "before_ts").select(
        *series.columns,
        F.col("before").alias("filled"),
        F.col("before_ts").alias("source_ts"),
    )


def fill_linear(series: DataFrame) -> DataFrame:
    """Add ``filled``, linearly interpolating interior gaps by time between their non-null neighbours."""
    fraction = F.try_divide(
        _time_since_previous_known("ts"), _time_since_previous_known("after_ts")
    )
    interpolated = F.col("before") + (F.col("after") - F.col("before")) * fraction
    neighbours = with_known_neighbours(
        series, "before", "before_ts", "after", "after_ts"
    )
    return neighbours.select(
        *series.columns, F.coalesce("target", interpolated).alias("filled")
    )


def fill_zero(series: DataFrame) -> DataFrame:
    """Add ``filled``, replacing missing values with 0. Suitable for counts and sales."""
    return series.withColumn("filled", F.coalesce("target", F.lit(0.0)))


def find_gap_runs(series: DataFrame) -> DataFrame:
    """Return one row per run of consecutive nulls, grouping rows by the timestamp of the previous non-null value."""
    runs = (
        with_known_neighbours(series, "before_ts")
        .filter(F.col("target").isNull())
        .groupBy("item_id", "before_ts")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_rows"),
            (F.min("age") == 0).alias("at_end"),
        )
    )
    at_start = F.col("before_ts").isNull()
    at_end = F.col("at_end")
    kind = (
        F.when(at_start & at_end, "all")
        .when(at_start, "leading")
        .when(at_end, "trailing")
        .otherwise("inner")
    )
    return runs.select("item_id", "first_ts", "last_ts", "n_rows", kind.alias("kind"))


def _time_since_previous_known(ts_col: str) -> Column:
    return (F.col(ts_col) - F.col("before_ts")).cast("decimal(26,6)").cast("double")
