"""Shared fixtures: one local session, the test-data folder, and small tables
written by the tests themselves."""

from __future__ import annotations

import os
import uuid

import pytest

from tributary.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="tributary-tests")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write small tables as Parquet under a fresh folder and return that folder."""

    def make(**specs) -> str:
        base = str(tmp_path / f"tables-{uuid.uuid4().hex[:8]}")
        for name, (rows, schema) in specs.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
        return base

    return make


def _order_key(row):
    return tuple((True, 0) if v is None else (False, v) for v in row)


def rows_of(df, *cols):
    """Rows as tuples in a fixed order (nulls last), optionally of selected columns."""
    frame = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in frame.collect()), key=_order_key)
