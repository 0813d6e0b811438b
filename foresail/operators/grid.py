"""Regular time grids: resampling points to fixed-length time slots and adding rows for empty slots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.functions.clock import floor_time, time_bucket_index, time_bucket_start
from foresail.session import core_count, spread_if_large

# Slot ranges are split into chunks of this size and repartitioned across the cluster before being exploded.
_SLOTS_PER_CHUNK = 1 << 14


def resample_to_slots(
    points: DataFrame, step_s: int, few_per_slot: bool = False
) -> DataFrame:
    """Aggregate points per item and non-empty slot into ``n_rows``, ``n_known``, ``total`` and the mean as ``target``.

    With ``few_per_slot``, map-side aggregation would save little, so large inputs are repartitioned first.
    """
    bucketed = points.select(
        "item_id", floor_time(F.col("ts"), step_s).alias("ts"), "target"
    )
    if few_per_slot:
        bucketed = spread_if_large(bucketed, "item_id", "ts")
    return bucketed.groupBy("item_id", "ts").agg(
        F.count("*").alias("n_rows"),
        F.count("target").alias("n_known"),
        F.sum("target").alias("total"),
        F.avg("target").alias("target"),
    )


def complete_grid(slots: DataFrame, step_s: int) -> DataFrame:
    """Add a row of nulls for every empty slot between the first and the last slot of each item."""
    slot_ranges = slots.groupBy("item_id").agg(
        time_bucket_index(F.min("ts"), step_s).alias("start"),
        time_bucket_index(F.max("ts"), step_s).alias("end"),
    )
    grid = explode_slot_ranges(slot_ranges).select(
        "item_id", time_bucket_start(F.col("slot"), step_s).alias("ts")
    )
    return grid.join(slots, ["item_id", "ts"], "left")


def explode_slot_ranges(slot_ranges: DataFrame) -> DataFrame:
    """Return one ``item_id`` and ``slot`` row per slot index from each item's ``start`` to ``end``, inclusive."""
    start, end = F.col("start"), F.col("end")
    chunks = slot_ranges.withColumn(
        "start", F.explode(F.sequence(start, end, F.lit(_SLOTS_PER_CHUNK)))
    )
    slot = F.explode(
        F.sequence(start, F.least(start + _SLOTS_PER_CHUNK - 1, end))
    ).alias("slot")
    return chunks.repartition(
        core_count(slot_ranges.sparkSession), "item_id", "start"
    ).select("item_id", slot)


def add_up(slots: DataFrame, item_id: str) -> DataFrame:
    """Sum all items' non-null values per slot into one series named ``item_id``, counting the contributing items."""
    totals = slots.groupBy("ts").agg(
        F.count("target").alias("n_items"), F.sum("target").alias("target")
    )
    return totals.filter(F.col("n_items") > 0).withColumn("item_id", F.lit(item_id))
