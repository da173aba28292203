from dataclasses import replace

import pytest

from tests.support import get_test_data_dir, create_local_session
from tillroll.operators.churn import model
from tillroll.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="which folder of TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--all-trees", action="store_true", help="train whole models in the job tests"
    )


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_dir(request):
    return get_test_data_dir(request.config.getoption("--tables"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
