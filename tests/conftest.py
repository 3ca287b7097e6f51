import os

import pytest

from lapsewatch.session import get_or_create_session, temporary_settings
from tests.support import FORCE_SHUFFLE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    session = get_or_create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a realistic sample dataset with about 3,000 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
