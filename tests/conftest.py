import os

import pytest

from hoopline.session import build_session
from hoopline.sources.store import Store
from tests.builders import write_tables
from tests.hostile import AdversarialDataGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in an unusual time zone to expose time zone dependencies."""
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **AdversarialDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
