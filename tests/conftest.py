"""Shared Spark session and helpers for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest

from leadforge.schemas import BUSINESSES, ORGANIZATIONS
from leadforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", app_name="leadforge-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="leadforge-test-ckpt-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def listing_rows(spark, rows: list[dict]):
    """Listings DataFrame from partial dicts; absent columns are NULL."""
    names = [f.name for f in BUSINESSES.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, BUSINESSES)


def org_rows(spark, rows: list[dict]):
    names = [f.name for f in ORGANIZATIONS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ORGANIZATIONS)
