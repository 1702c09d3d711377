"""Shared fixtures: one local session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfcast.session import build_session

RAW_TABLES = ["order_lines", "order_pages", "supplier_feed", "stock_counts", "trend_feed"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        master="local[4]", app_name="shelfcast-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g",
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
