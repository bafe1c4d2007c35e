"""Shared fixtures for the local SparkSession and test data directories."""

import os
from pathlib import Path

import hypothesis
import pytest

from tableferry.session import build_session, unique_name
from tableferry.sources.catalog import create_database
from tableferry.sources.stored_table import StoredTable
from tests import hostile_tables

# Datasets for comparing plans with their reference SQL, either provided or generated here.
GENERATED_ROWS = {"hostile": 240, "empty": 0}
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "sf0.001,hostile").split(",")

# Every example triggers Spark jobs, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        # The tests run thousands of tiny jobs, where compilation costs more than execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST and a half-hour offset expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tableferry-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the path of a provided dataset large enough to check statistical bounds."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=TABLE_SETS)
def any_tables(request, data_root, tmp_path_factory):
    """Return the directory of each dataset in ``TABLE_SETS``, generating the data if needed."""
    if request.param not in GENERATED_ROWS:
        return str(data_root / request.param)
    output_dir = tmp_path_factory.mktemp(request.param)
    hostile_tables.write_tables(
        data_root / "sf0.001", output_dir, rows=GENERATED_ROWS[request.param]
    )
    return str(output_dir)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a named table under ``tmp_path`` and optionally populates it."""

    def open_table(name, rows=None):
        stored_table = StoredTable(spark, str(tmp_path / name))
        if rows is not None:
            stored_table.replace(rows)
        return stored_table

    return open_table


@pytest.fixture
def database(spark, tmp_path):
    """Create a database in the Spark catalog and return its name."""
    name = unique_name("test")
    create_database(spark, name, str(tmp_path / name))
    return name
