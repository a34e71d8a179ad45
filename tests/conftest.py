"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import tempfile

import pytest
from support import data_dir

from ridgeline.session import ensure_checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(shuffle_partitions=8)
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="ridgeline-test-"))
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
