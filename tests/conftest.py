import os
import shutil

import pytest
from saldomart.session import session_builder
from tests.odd_company import write_edge_case_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def company(data_dir):
    """Return the path to a landing folder with realistic data."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_company(tmp_path_factory):
    """Return the path to a small landing folder with a high proportion of edge cases."""
    return write_edge_case_landing(tmp_path_factory.mktemp("odd"))
