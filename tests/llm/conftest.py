"""Fixtures for the corpus tests."""

import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from campuslake.runtime import session_settings


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def extract(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture
def large_tables(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins shuffle and salt their hot keys."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
