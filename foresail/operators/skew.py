"""Salted joins for skewed keys.

Adaptive query execution splits skewed partitions only when both join sides come directly from a shuffle. A side that
was just aggregated does not, so these joins *salt* the key to distribute a hot key's rows across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 1024


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], row_id_col: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, replicating its rows only for the salts each key has in ``df``."""
    salted_df = _with_salt(df, row_id_col)
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], "left").drop("salt")


def with_group_maximum(
    df: DataFrame, group_col: str, value_col: str, output_col: str, row_id_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` of each row's group as ``output_col``."""
    salted_df = _with_salt(df, row_id_col)
    max_df = salted_df.groupBy(group_col, "salt").agg(
        F.max(F.max(value_col)).over(Window.partitionBy(group_col)).alias(output_col)
    )
    return salted_df.join(max_df, [group_col, "salt"]).drop("salt")


def _with_salt(df: DataFrame, row_id_col: str) -> DataFrame:
    """Add a ``salt`` column hashed from the row ID, so it is deterministic across task retries."""
    return df.withColumn("salt", F.pmod(F.xxhash64(row_id_col), F.lit(_NUM_SALTS)))
