"""Shared Spark session and input folders for the tests.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and
odd table folders.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tests.small_tables import base  # a fixture for all tests


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from gridfold import build_session
    s = build_session("local[4]", shuffle_partitions=4,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridfold-test-", dir="/tmp"))
    yield s
