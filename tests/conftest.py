"""Shared fixtures for the Spark session and the input table directories."""

import os
from pathlib import Path

import duckdb
import pytest

from gravamen.session import build_session
from gravamen.sources.tables import SCHEMAS
from tests import awkward_rows
from tests.support import read_stored_rows, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "3g",
        # The test data is tiny, so these reduce planning and compilation time, not execution time.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn512m"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(sample_data, tmp_path_factory):
    """Return a directory of the sample tables with handwritten edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        rows = read_stored_rows(sample_data / "sf0.01", name) + awkward_rows.TABLES.get(
            name, []
        )
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection
