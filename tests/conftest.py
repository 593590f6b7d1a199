"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and odd,
a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="shoplens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests run locally; give them their own work folder only when none is configured.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoplens-test-"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
