import os
from pathlib import Path

import pytest

from devicetrail.session import build_session
from devicetrail.sources.tables import SCHEMAS
from tests import samples
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        samples.write_table(output_dir, name, [])
    return str(output_dir)


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def catalog_path(spark, tmp_path_factory) -> str:
    return samples.write_table(
        tmp_path_factory.mktemp("catalog"), "agent_catalog", samples.CATALOG
    )


@pytest.fixture(scope="session")
def catalog(spark, catalog_path):
    return spark.read.parquet(catalog_path)


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds a Parquet-backed DataFrame from a table name and row tuples."""

    def make_table(name: str, rows: list[tuple]):
        path = samples.write_table(tmp_path_factory.mktemp("table"), name, rows)
        return spark.read.schema(SCHEMAS[name]).parquet(path)

    return make_table


@pytest.fixture(scope="session")
def settings(spark, spark_at_scale, data_dir, awkward_dir, empty_dir):
    """Return the session and data directory for each scenario that all queries are tested in."""
    return {
        "usual": (spark, data_dir),
        "awkward": (spark_at_scale, awkward_dir),
        "empty": (spark, empty_dir),
    }
