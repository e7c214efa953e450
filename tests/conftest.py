"""Shared fixtures for the Spark session, test extracts and lakes."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from campuslake.runtime import build_session
from campuslake.sources.lake import Lake
from tests.extracts import generate_edge_case_rows, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, which finish faster with the C2 JIT compiler disabled.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn500m -XX:MetaspaceSize=512m"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the paths to a realistic extract, an edge-case extract and an empty extract."""
    return {
        "realistic": str(data_root / "sf0.01"),
        "awkward": write_extract(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=11)
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.empty(spark)
