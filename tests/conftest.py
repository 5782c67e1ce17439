import os

import pytest

from growthledger.session import build_session
from tests.awkward import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(8, {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def idle_dir(spark, tmp_path_factory):
    """Write a dataset with report and tracking job configuration but no activity data."""
    rows_by_table = generate_edge_case_rows()
    config_tables = {
        name: rows_by_table[name]
        for name in ("report_cell", "tracking_job", "tracked_coupon")
    }
    return write_tables(tmp_path_factory.mktemp("idle"), config_tables)
