"""Differential tests comparing the parsers with independent implementations on thousands of random inputs."""

import csv
import io
import json
import random
from datetime import datetime

from pyspark.sql import functions as F

from foresail.functions.clock import wall_clock
from foresail.functions.text import split_csv_line, unquote
from foresail.plans import serving, serving_sql
from tests import awkward_tables
from tests.comparison import assert_matches_sql


def apply(spark, column_fn, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [
        value for _, value in sorted(df.select("n", column_fn(F.col("text"))).collect())
    ]


def test_csv_parser_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a1 ,"\\ø', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(3000)
    ]
    records.append(['"x",' * 50_000, "after a very long field"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply(
            spark,
            lambda line: F.transform(split_csv_line(line), unquote),
            buffer.getvalue().splitlines(),
        )
        == records
    )


def test_wall_clock_parses_valid_timestamps_and_rejects_invalid_ones(spark):
    rng = random.Random(1)
    choices = (
        [0, 1, 1582, 1900, 2000, 2025, 9999],
        range(14),
        [0, 1, 10, 28, 29, 30, 31, 32],
        [0, 2, 23, 24],
    )
    times = [
        [*map(rng.choice, choices), *rng.choices([0, 30, 59, 60], k=2)]
        for _ in range(3000)
    ]

    def to_datetime_or_none(parts):
        try:
            return datetime(*parts)
        except ValueError:
            return None

    timestamp_format = "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}{}"
    texts = [
        timestamp_format.format(*parts, rng.choice(["", "Z", "-11:30"]))
        for parts in times
    ]
    assert apply(spark, wall_clock, texts) == list(map(to_datetime_or_none, times))


def test_errors_and_series_match_duckdb_for_random_json_requests(spark, tmp_path):
    rng = random.Random(2)

    def generate_value(depth):
        if rng.random() < (0.9, 0.5, 0.05, 0)[depth]:
            return [
                generate_value(depth + 1) for _ in range(rng.choice([0, 1, 2, 2, 2]))
            ]
        return rng.choices(
            [3, -0.25, 1e39, True, None, "3", {}], [20, 20, 2, 4, 3, 1, 1]
        )[0]

    def generate_body():
        text = json.dumps(
            {
                "series": generate_value(0),
                rng.choice(["prediction_length", "note"]): generate_value(2),
            }
        )
        return text if rng.random() < 0.95 else text[: rng.randrange(len(text))]

    rows = [(n, "endpoint", awkward_tables.START, generate_body()) for n in range(3000)]
    data_dir = awkward_tables.add_file(tmp_path, "forecast_requests", rows)
    assert_matches_sql(
        serving.json_request_errors(spark, data_dir),
        serving_sql.JSON_REQUEST_ERRORS,
        data_dir,
    )
    assert_matches_sql(
        serving.json_requests(spark, data_dir), serving_sql.JSON_REQUESTS, data_dir
    )
