"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from diamondlake.session import build_session
from support import data_root


@pytest.fixture(scope="session")
def spark():
    probe = build_session("diamondlake-tests", master="local[4]", shuffle_partitions=8)
    if not (probe.conf.get("spark.checkpoint.dir", None) or probe.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="diamondlake-tests-")
        probe.conf.set("spark.checkpoint.dir", folder)
    yield probe
    probe.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
