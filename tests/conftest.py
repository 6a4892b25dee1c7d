"""Shared Spark session and test dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.storage.lake import Lake
from tests.extracts import (
    generate_edge_case_tables,
    generate_skewed_tables,
    write_extracts,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    spark_conf = {
        "spark.checkpoint.dir": str(session_dir / "checkpoints"),
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler isn't worth its overhead on tables this small.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            f"-Dderby.stream.error.file={session_dir / 'derby.log'}"
        ),
        # Let the many short-lived sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark):
    """Session with auto-broadcast joins and partition coalescing disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a small, realistic set of extracts."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to realistic extracts large enough to train models and make sketches approximate."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to edge-case extracts with nulls, ties, duplicates and orphaned foreign keys."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def lopsided(tmp_path_factory) -> str:
    """Path to edge-case extracts with skewed keys."""
    return write_extracts(
        tmp_path_factory.mktemp("lopsided"), **generate_skewed_tables(seed=8)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))
