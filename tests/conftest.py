import os
from pathlib import Path

import pytest

from shelflake.lakehouse import Lakehouse
from shelflake.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def house(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "house"))


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sample_dir(request, data_root):
    """Directory of the sample tables or, if available, of their edge-case variant with nulls and duplicates."""
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("TEST_DATA_DIR has no odd copy of the tables")
    return str(data_root / request.param)
