"""Small edge-case tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foresail.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
# Two hours before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Rows must follow its column order."""
    schema = pa.schema(
        [
            (column.split()[0], _TYPES[column.split()[1]])
            for column in SCHEMAS[table_name].split(",")
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_file(data_dir: Path, table_name: str, rows: list[tuple]) -> str:
    """Atomically add a Parquet part file to a table and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table_name, rows), data_dir / "draft")
    (data_dir / "draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def write_all(data_dir: Path) -> str:
    """Write each table as two part files with rows out of order, and return the data directory."""
    for table_name, make_rows in TABLES.items():
        rows = make_rows()
        add_file(data_dir, table_name, rows[1::2][::-1])
        add_file(data_dir, table_name, rows[::2])
    return str(data_dir)


def turbine_readings() -> list[tuple]:
    rng = np.random.default_rng(1)
    readings = []

    def add_series(item_id, values, step=timedelta(minutes=10), start=START):
        readings.extend(
            (item_id, f"{start + t * step}", value) for t, value in enumerate(values)
        )

    def random_walk(length):
        return (500 + rng.normal(0, 30, length).cumsum()).round(2).tolist()

    for length in (1, 2, 6, 24, 25, 26, 49, 72, 143, 144, 168):
        add_series(f"length {length}", random_walk(length))
    add_series("dead", [None, NAN, INF, -INF] * 8)
    add_series("stuck", [0.1] * 90)
    add_series("Stuck ", [0.1] * 30 + random_walk(60))
    add_series("", [None] * 30 + random_walk(25))
    add_series("風車", random_walk(40) + [None] * 24)
    add_series(
        "weekly",
        [None] * 3 + random_walk(30) + [NAN] * 9 + random_walk(50),
        timedelta(days=5),
        START - timedelta(days=300),
    )
    add_series(
        "hourly",
        random_walk(150) + [None] * 400 + random_walk(150),
        timedelta(hours=1, seconds=7),
    )
    add_series("fast", random_walk(100), timedelta(seconds=20))
    add_series(None, random_walk(3))
    timestamps = [
        " 2025-03-09 02:30:00 ",
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00+05:30",
        "2025-03-09 02:40:00-06:00",
    ]
    readings += zip(["corrected"] * 4, timestamps, [1.0, 2.0, None, -0.0])
    readings += [
        ("corrected", "2025-03-09 02:40:00", 0.0),
        ("corrected", "2025-03-09 03:00:00", 4.0),
    ]
    invalid_timestamps = [
        None,
        "",
        "n/a",
        "2025-02-30 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "2025-03-09",
    ]
    invalid_timestamps += [
        "2025-3-9 10:00:00",
        "2025-03-09 10:00:00.5",
        "2025-03-09 10:00:00\n",
        "\t2025-03-09 10:00:00",
    ]
    readings += [("no clock", text, 1.0) for text in invalid_timestamps]
    rows = [
        (2**53 + n, START + timedelta(hours=n * 7 % 90), *reading)
        for n, reading in enumerate(readings)
    ]
    return rows + rows[::9]


def measurement_files() -> list[tuple]:
    def format_ts(minute):
        return f"2025-03-09 02:{minute:02}:00+02:00"

    raw_values = [
        "1.5",
        " 2e2 ",
        '"3.25"',
        "-.5",
        "+7.",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "n/a",
        "",
    ]
    item_lines = [
        f'{format_ts(0)},"a, ""b""",M 1,1',
        f"{format_ts(1)},,,2",
        f'{format_ts(2)},,"M,2",3,4,5',
        f"{format_ts(3)},x",
        "junk,,M 1,4",
        " ",
    ]
    contents = {
        "in/numbers.csv": ",ActivePower\n"
        + "".join(f"{format_ts(n)},{text}\n" for n, text in enumerate(raw_values)),
        "in/named.csv": "\ufefftime,Remark,item_id,ActivePower\r\n\r\n"
        + "\r\n".join(item_lines),
        "again/numbers.csv": f',"ActivePower",ActivePower\n{format_ts(0)},,9\n{format_ts(1)},5,9\n{format_ts(1)},6,9\n,ActivePower\n',
        "Mølle 1.csv": f",activepower\n{format_ts(0)},1\n",
        "in/later.csv": ",ActivePower\n2025-04-01 00:00:00,8",
        "in/header.csv": ",ActivePower\n",
        "in/empty.csv": "",
        "in/": ",ActivePower\n",
    }
    return [(file_id, *file) for file_id, file in enumerate(contents.items())]


def monthly_counts() -> list[tuple]:
    rng = np.random.default_rng(2)
    routes = [
        rng.integers(0, 900, length).tolist()
        for length in (1, 2, 11, 12, 13, 24, 25, 40, 75)
    ]
    routes += [[None] * 15, [7] * 30, [None, None, 5, None, 0] * 8]
    rows = [
        (n - 3, 9_000 * t - 20_000, count)
        for n, counts in enumerate(routes)
        for t, count in enumerate(counts)
    ]
    return rows + rows[::5]


def forecast_requests() -> list[tuple]:
    valid_bodies = [
        '{"series": [10, 20, 30, 40, 50], "prediction_length": 3}',
        '{\n  "note": "NaN, ]",\n  "series": [[0.1, true, -3e2], [4, 5.5, false]]\n}',
        '{"prediction_length": 30, "series": [7]}',
        '{"series": [[1, 4e39], [1, 2]], "prediction_length": 2}',
        '{"series": [[1, 2], [-4e39, 3]], "prediction_length": 1}',
    ]
    invalid_bodies = [
        None,
        "",
        "[1]",
        '{"series": [1, NaN]}',
        '{"series": [1]} x',
        '{"Series": [1]}',
        '{"series": "[1]"}',
    ]
    invalid_bodies += [
        '{"series": [[]]}',
        '{"series": [1, "2"]}',
        '{"series": [[1], null]}',
        '{"series": [[1], []]}',
    ]
    invalid_bodies += [
        '{"series": [1], "prediction_length": null}',
        '{"series": [1], "prediction_length": 2.0}',
    ]
    requests = [
        (row[0], body)
        for row in [*serving_endpoints(), ("unknown",)]
        for body in valid_bodies
    ]
    requests += [("naive", body) for body in invalid_bodies]
    rows = [
        (n, endpoint, START + timedelta(minutes=11 * n, microseconds=999_999), body)
        for n, (endpoint, body) in enumerate(requests)
    ]
    return rows + rows[::3]


def serving_endpoints() -> list[tuple]:
    rows = [
        (name, name, 2, 0.25)
        for name in (
            "naive",
            "seasonal_naive",
            "drift",
            "mean",
            "trend",
            "ses",
            "Naive",
        )
    ]
    rows += [
        (f"season {length}", "seasonal_naive", length, None)
        for length in (None, -1, 0, 5, 9)
    ]
    rows += [
        (f"alpha {alpha}", "ses", None, alpha) for alpha in (None, 0.0, 1.0, 1.5, NAN)
    ]
    return [*rows, ("no model", None, None, None)]


def series_contexts() -> list[tuple]:
    contexts = [
        None,
        [],
        [None, NAN],
        [0.1] * 7,
        [3.0],
        [None, 1.0, INF, 4.0, None, 2.5],
        [5e38, 1e-50, 16777217.0],
    ]
    contexts += [[-5e38], np.random.default_rng(3).normal(0, 1, 40).tolist()]
    return [(n, n // 2, points) for n, points in enumerate(contexts)]


def labelled_samples() -> list[tuple]:
    rng = np.random.default_rng(4)
    samples = [(int(a > b), a, b) for a, b in rng.random((200, 2)).tolist()]
    samples += [
        (None, 0.9, 0.1),
        (2, 0.5, 0.5),
        (-1, 0.5, 0.5),
        (1, None, None),
        (1, NAN, INF),
        (0, -1e300, 5e-324),
    ]
    return [(n, *sample) for n, sample in enumerate(samples + samples[:5])]


def store_objects() -> list[tuple]:
    keys = [
        "models/b.tar.gz",
        "models/B.tar.gz",
        "models/a/b.tar.gz",
        "models/ｖ.tar.gz",
        "models/😀.tar.gz",
    ]
    keys += [
        "models/b.tar.gz",
        "Models/c.tar.gz",
        "models/c.tar.gz ",
        "models/empty/",
        "models//x",
        "models/a/d/e",
    ]
    keys += ["models/base/a.tar.gz", "models/a/d/e", "models/line\nbreak/x"]
    objects = [("main", key) for key in keys] + [
        ("other", "models/b.tar.gz"),
        ("", "models/b.tar.gz"),
    ]
    return [
        (n, *location, 10 * n, START - timedelta(days=n))
        for n, location in enumerate(objects)
    ]


def archive_members() -> list[tuple]:
    archives = {
        0: ["config.json", "model.safetensors"],
        1: [
            "./config.json",
            "model.safetensors",
            "z/config.json",
            "z/model.safetensors",
            "z/config.json",
        ],
        2: [
            "a/b/config.json",
            "./a/b/model.safetensors",
            "././config.json",
            "config.json/",
        ],
        5: ["a/config.json", "a/b/model.safetensors", "a/Model.safetensors"],
    }
    return [
        (object_id, path) for object_id, paths in archives.items() for path in paths
    ]


def model_picks() -> list[tuple]:
    choices = ["2, 5,2", " 03\t,0,7,x,+1,1 2,1.0,,99999999999999999999,٣,1", "", None]
    buckets = [
        (None, "main"),
        (" \t", "main"),
        (" other\t", "main"),
        ("Main", "main"),
        ("", ""),
        (None, None),
    ]
    return [
        (n, *selection)
        for n, selection in enumerate(
            (*bucket, choice) for bucket in buckets for choice in choices
        )
    ]


def training_runs() -> list[tuple]:
    paths = [
        None,
        "",
        " ",
        "./local/",
        "S3://main/x",
        "s3://",
        "s3://main",
        "s3://main/",
        "s3:///x",
        "s3://main//",
    ]
    paths += [
        f"s3://main/models/{name}.tar.gz"
        for name in ("b", "B", "a/b", "ｖ", "gone", "line\nbreak")
    ]
    limits = [
        None,
        "",
        " 60\t",
        "+5",
        "-0",
        "1.5",
        "1h",
        "007",
        "9223372036854775807",
        "9223372036854775808",
    ]
    runs = [(path, "data.csv", "s3://main/out", None) for path in paths]
    runs += [("base", path, path, "1") for path in paths]
    runs += [("base", "data.csv", "s3://main/out", limit) for limit in limits]
    return [(n, *run) for n, run in enumerate(runs)]


def events() -> list[tuple]:
    timestamps = [
        START + timedelta(hours=2, minutes=30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]
    rows = [
        (event_type, ts, value)
        for event_type in ("a", "A", None)
        for ts in timestamps
        for value in (1.5, 1.5, NAN, None)
    ]
    return [*rows, ("b", START, INF)]


def orders() -> list[tuple]:
    days_by_priority = {
        "24 days": 24,
        "25 days": 25,
        "30 days": 30,
        "60 days": 60,
        None: 40,
    }
    rows = [
        (priority, START + timedelta(days=day, hours=day % 24), 10.0 + day)
        for priority, n_days in days_by_priority.items()
        for day in [*range(0, n_days, 3), n_days - 1]
    ]
    return (
        rows
        + [("60 days", START + timedelta(days=90), price) for price in (None, NAN)]
        + [("60 days", None, 1.0)]
    )


TABLES = {
    make_rows.__name__: make_rows
    for make_rows in (
        turbine_readings,
        measurement_files,
        monthly_counts,
        forecast_requests,
        serving_endpoints,
        series_contexts,
        labelled_samples,
        store_objects,
        archive_members,
        model_picks,
        training_runs,
        events,
        orders,
    )
}
