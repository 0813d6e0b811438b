"""Ordered window operations that scale to arbitrarily large groups.

A window over a whole series processes that series in a single task. This module instead splits each group into
consecutive *blocks* of bounded size and runs windows within them. Each block is also aggregated to one summary row.
A window over the summaries computes the state carried over from other blocks, which is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foresail.functions.clock import period_index
from foresail.session import checkpoint, spread_if_large

# A series with one point per second has 604,800 points in a week, and the calendar has about as many weeks
# up to the year 9999, so both the block size and the number of blocks per series are bounded.
BLOCK_DAYS = 7
# Integers share a block if they differ only in their low 14 bits or have the same leading 13 bits. Row numbers thus
# form blocks of 16,384, and epoch timestamps form blocks of about three days, whether in seconds or nanoseconds.
_MIN_BLOCK_BITS = 14
_LEADING_BITS = 13

_MAX_HASH = 2**31 - 1


def series_block(series: DataFrame) -> Column:
    """Return the block ID for each row's ``ts``, which is either a timestamp or an integer position."""
    if not isinstance(series.schema["ts"].dataType, IntegralType):
        return period_index(F.col("ts"), BLOCK_DAYS)
    bits = f"greatest(length(bin(if(ts < 0, ~ts, ts))) - {_LEADING_BITS}, {_MIN_BLOCK_BITS})"
    return F.expr(f"ts & shiftleft(-1L, {bits})")


class BlockedWindow:
    """Windows over rows grouped by ``group_col``, sorted by ``order_col`` and split by a non-decreasing ``block`` ID.

    ``in_order``, ``rows_before``, ``rows_so_far`` and ``rows_from_here`` are SQL window specs over one block's rows.
    ``earlier``, ``later`` and ``all`` are SQL window specs over a group's block summaries.
    """

    def __init__(self, rows: DataFrame, group_col: str, order_col: str, block: Column):
        self._keys = [group_col, "block"]
        # Non-null join keys prevent Catalyst from adding a null filter to only one side of the join.
        keyed = rows.filter(F.col(group_col).isNotNull()).withColumn(
            "block", F.coalesce(block, F.lit(0))
        )
        # Spark collapses consecutive repartitions and runs only the last.
        self._rows = spread_if_large(keyed.repartition(*self._keys), *self._keys)

        # Frames that end at the current row take linear time; those that start there take quadratic time.
        # Forward-looking frames are therefore written as backward-looking frames in descending order.
        within = f"PARTITION BY {group_col}, block ORDER BY {order_col}"
        across = f"PARTITION BY {group_col} ORDER BY block"
        self.in_order = f"({within})"
        self.rows_before = (
            f"({within} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        self.rows_so_far = f"({within} ROWS UNBOUNDED PRECEDING)"
        self.rows_from_here = f"({within} DESC ROWS UNBOUNDED PRECEDING)"
        self.earlier = f"({across} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        self.later = f"({across} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        self.all = (
            f"({across} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        )

    @classmethod
    def of_series(cls, series: DataFrame) -> BlockedWindow:
        """Create a blocked window over a keyed series whose ``ts`` is either a timestamp or an integer position."""
        return cls(series, "item_id", "ts", series_block(series))

    def aggregate(self, *columns: Column) -> DataFrame:
        """Aggregate to one row per group and ``block`` without an extra shuffle."""
        return self._rows.groupBy(*self._keys).agg(*columns)

    def scan(
        self,
        within: Sequence[str] = (),
        summary: Sequence[str | Column] = (),
        across: Sequence[str] = (),
        last: int | None = None,
    ) -> DataFrame:
        """Add the given columns, plus ``position`` and ``age``: the number of preceding and following rows in the group.

        Three arguments take aliased SQL expressions: ``within`` for windows over a block's rows, ``summary`` for
        per-block aggregates, and ``across`` for windows over those aggregates. If ``last`` is set, only that many rows
        at the end of each group are returned, and older blocks are pruned before sorting.

        The result stays partitioned by group and ``block``.
        """
        # The predicate is always true but references every column, which prevents Catalyst from pruning columns on the
        # summary side of the join. Both sides then reuse the same shuffle, and the input is computed once.
        size_expr = f"count_if(hash(*) <= {_MAX_HASH}) AS block_size"
        summaries = self.aggregate(
            *[
                F.expr(expr) if isinstance(expr, str) else expr
                for expr in (size_expr, *summary)
            ]
        )
        block_state = summaries.selectExpr(
            *self._keys,
            f"coalesce(sum(block_size) OVER {self.earlier}, 0) AS rows_earlier",
            f"sum(block_size) OVER {self.all} AS group_size",
            "block_size",
            *across,
        )
        # The rows are already partitioned by the join keys, so either join shuffles only the summaries.
        window_exprs = "*", f"row_number() OVER {self.in_order} AS block_row", *within
        if last is None:
            rows = self._rows.selectExpr(*window_exprs).join(
                block_state.hint("merge"), self._keys
            )
        else:
            recent_blocks = block_state.filter(
                f"group_size - rows_earlier - block_size < {last}"
            ).hint("shuffle_hash")
            rows = self._rows.join(recent_blocks, self._keys).selectExpr(*window_exprs)
        position_exprs = (
            "rows_earlier + block_row - 1 AS position",
            "group_size - rows_earlier - block_row AS age",
        )
        rows = rows.selectExpr("*", *position_exprs).drop(
            "block_row", "block_size", "rows_earlier", "group_size"
        )
        return rows if last is None else rows.filter(F.col("age") < last)

    @classmethod
    def by_range(cls, rows: DataFrame, group_col: str, order_col: str) -> BlockedWindow:
        """Create blocks by range partitioning, for a sort key with no natural blocks, such as a string.

        Spark picks the ranges by sampling, so they are checkpointed to ensure that a retried task sees the same ones.
        """
        partitioned = checkpoint(
            rows.repartitionByRange(group_col, order_col).withColumn(
                "block", F.spark_partition_id()
            )
        )
        return cls(partitioned, group_col, order_col, F.col("block"))


def add_row_number(
    rows: DataFrame, group_col: str, order_col: str, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a sort key of any type."""
    return (
        BlockedWindow.by_range(rows, group_col, order_col)
        .scan()
        .select(*rows.columns, (F.col("position") + 1).alias(name))
    )
