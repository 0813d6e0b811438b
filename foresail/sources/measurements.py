"""Read and parse CSV exports of measurements.

Spark's CSV reader assumes that all files share one header. Each export has its own, so the files are read as
text and column positions are resolved from each file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.defaults import DEFAULT_ITEM, ITEM_COLUMN, TARGET_COLUMN
from foresail.functions.arrays import evaluate_once
from foresail.functions.clock import wall_clock
from foresail.functions.numbers import finite_or_null
from foresail.functions.text import split_csv_line, parse_decimal, unquote
from foresail.operators.series import SERIES_KEY, get_latest_records
from foresail.session import use_all_cores
from foresail.sources.text_files import line_blocks, scan_text

# Deduplication precedence per item and timestamp: latest export, then last path, then last line.
LINE_ORDER = ("file_id", "file_path", "line_no")
POINT_SCHEMA = "item_id string, ts timestamp_ntz, target double, file_id bigint, file_path string, line_no bigint"

_BOM_OR_TRAILING_CR = r"\A\x{FEFF}|\r\z"
_POSITION_COLUMNS = ("item_place", "target_place")


def extract_lines_from_contents(
    files_df: DataFrame, target_column: str = TARGET_COLUMN
) -> DataFrame:
    """Extract data lines from a DataFrame with one row per file: ``file_id``, ``file_path`` and ``content``."""
    header = F.substring_index("content", "\n", 1)
    lines = (
        use_all_cores(files_df)
        .select("*", evaluate_once(**_field_positions(header, target_column)))
        .select(
            "file_id",
            "file_path",
            *_POSITION_COLUMNS,
            F.posexplode(F.split("content", "\n")).alias("index", "text"),
        )
        .withColumn("line_no", F.col("index").cast("long") + 1)
    )
    return _filter_data_lines(lines)


def extract_lines_from_scan(
    text_df: DataFrame, target_column: str = TARGET_COLUMN
) -> DataFrame:
    """Extract data lines from ``scan_text`` output, using each file's modification time as its ``file_id``."""
    blocks = line_blocks(text_df)
    positions = _field_positions(F.min_by("text", "scan_order"), target_column)
    lines = blocks.scan(
        summary=[position.alias(name) for name, position in positions.items()],
        across=[f"first({name}) OVER {blocks.all} AS {name}" for name in positions],
    )
    return _filter_data_lines(
        lines.withColumns(
            {"file_id": F.col("modified_ms"), "line_no": F.col("position") + 1}
        )
    )


def read_measurement_lines(
    spark: SparkSession, path: str, target_column: str = TARGET_COLUMN
) -> DataFrame:
    """Read the data lines of a CSV file, or of all files under a local or object store folder."""
    return extract_lines_from_scan(scan_text(spark, path), target_column)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``item_id``, ``ts`` and ``target``. ``status`` is ``ok`` or the first validation error."""
    key_columns = evaluate_once(
        item_id=F.when(F.col("item_place") == 0, DEFAULT_ITEM).otherwise(
            F.nullif("item_field", F.lit(""))
        ),
        ts=wall_clock(F.col("time_field")),
    )
    status = (
        F.when(F.col("target_place") == 0, "no_target_column")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("item_id").isNull(), "no_item")
        .otherwise("ok")
    )
    parsed_df = _with_fields(lines).select("*", key_columns)
    return parsed_df.select(
        *LINE_ORDER, "text", *SERIES_KEY, "target", status.alias("status")
    )


def select_valid_points(parsed_df: DataFrame) -> DataFrame:
    """Select the series and ordering columns from lines with status ``ok``."""
    return parsed_df.filter(F.col("status") == "ok").select(
        *SERIES_KEY, "target", *LINE_ORDER
    )


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate valid points, keeping the latest record for each item and timestamp."""
    return get_latest_records(points, SERIES_KEY, LINE_ORDER)


def read_column_series(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read ``column`` from CSV files with headers as one series per file, indexed by line number."""
    lines = _with_fields(read_measurement_lines(spark, path, column))
    missing_column_error = F.raise_error(
        F.concat(F.lit(f"No column {column} in "), "file_path")
    )
    target = F.when(F.col("target_place") == 0, missing_column_error).otherwise(
        F.col("target")
    )
    return lines.select(
        F.col("file_path").alias("item_id"),
        F.col("line_no").alias("ts"),
        target.alias("target"),
    )


def _field_positions(header: Column, target_column: str) -> dict[str, Column]:
    """Return the 1-based positions of the item and target columns in a header, with 0 for a missing column."""
    header_names = F.transform(
        split_csv_line(F.regexp_replace(header, _BOM_OR_TRAILING_CR, "")), unquote
    )
    columns = (ITEM_COLUMN, target_column)
    return {
        alias: F.array_position(header_names, name).cast("int")
        for alias, name in zip(_POSITION_COLUMNS, columns)
    }


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    data_lines = lines.filter((F.col("line_no") > 1) & ~text.isin("", "\r"))
    return data_lines.select(
        *LINE_ORDER, *_POSITION_COLUMNS, text_without_cr.alias("text")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the unquoted ``time_field`` and ``item_field`` and the parsed ``target``. Missing fields are null."""
    positions = {
        "time_field": F.lit(1),
        "item_field": F.col("item_place"),
        "target_field": F.col("target_place"),
    }
    return (
        lines.select("*", evaluate_once(fields=split_csv_line(F.col("text"))))
        .withColumns(
            {
                name: F.get("fields", position - 1)
                for name, position in positions.items()
            }
        )
        .withColumns({name: unquote(F.col(name)) for name in positions})
        .withColumn("target", parse_decimal(F.col("target_field")))
        .withColumn("target", finite_or_null(F.col("target")))
    )
