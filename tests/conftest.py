"""Shared fixtures for the Spark session and test data directories."""

import os

import pyarrow.parquet as pq
import pytest

from foresail.models.transformer import TransformerForecaster
from foresail.session import build_session
from foresail.sources.tables import read_table
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in a time zone with DST, so that time-zone-dependent results fail their tests."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("foresail-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a dataset large enough for accuracy assertions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def mixed_dir(tiny_dir, tmp_path_factory):
    """Combine the edge-case rows with the smallest generated dataset. Their ID ranges do not overlap."""
    data_dir = tmp_path_factory.mktemp("mixed")
    for table_name in awkward_tables.TABLES:
        columns = awkward_tables.to_arrow(table_name, []).column_names
        generated = pq.read_table(
            os.path.join(tiny_dir, f"{table_name}.parquet"), columns=columns
        )
        awkward_tables.add_file(
            data_dir, table_name, [tuple(row.values()) for row in generated.to_pylist()]
        )
    return awkward_tables.write_all(data_dir)


@pytest.fixture(scope="session")
def network(spark, tiny_dir):
    return TransformerForecaster.from_table(
        read_table(spark, tiny_dir, "network_weights")
    )


@pytest.fixture
def settings(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
