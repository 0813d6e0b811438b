"""Array helpers: ordered collection, aggregation, and exploding forecast steps and quantiles into rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_ordered_list(
    value: Column, order_by: Column, where: Column | None = None
) -> Column:
    """Collect a group's values, including nulls, by ascending ``order_by``. The caller must bound the group size."""
    entry = F.struct(order_by.alias("position"), value.alias("value"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]


def array_sum(
    values: Column, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``transform`` to each element and sum the results in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + transform(x))


def array_mean(
    values: Column, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``transform`` to each element and return the mean, or null for an empty array."""
    return F.try_divide(array_sum(values, transform), F.array_size(values))


def explode_horizon(horizon: int) -> Column:
    """Generate one row per forecast step ``h`` from 1 to ``horizon``."""
    return F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1))).alias("h")


def explode_quantiles(
    levels: Sequence[float], quantiles: Column, output_col: str
) -> Column:
    """Generate one row per level, with ``level_pct`` and the matching element of ``quantiles`` as ``output_col``."""
    entries = [
        F.struct(
            F.lit(round(100 * level)).alias("level_pct"), quantiles[i].alias(output_col)
        )
        for i, level in enumerate(levels)
    ]
    return F.inline(F.array(*entries))


def evaluate_once(**columns: Column) -> Column:
    """Wrap the columns in a generator so they are evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected column's expression into every filter it pushes below
    the projection. It cannot push such a filter below a generator, so an expensive parser does not run twice.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )
