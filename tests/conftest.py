import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.event_log import event_log_settings
from tillbook import Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose accidental conversions from naive to time-zone-aware timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    return build_session("tillbook-tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data's sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    empty_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    empty_warehouse.create_tables()
    return empty_warehouse
