import os

import pytest
from pyspark.sql import SparkSession

from curbflow.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session whose time zone has a DST change in the data's three weeks; results must be unaffected."""
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(samples.SCHEMAS, [])
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
