"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from milepost.plans.catalog import named_queries
from milepost.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.builders import rows, write_tables

# Each Hypothesis example runs a Spark job over a whole list of values, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has DST and a half-hour offset, to catch time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory of sample tables at a scale factor large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory of small edge-case tables with ties, duplicates, nulls and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return an output path that doesn't exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def report(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Provide a helper that runs a named query on the given tables and returns sorted rows with approximate floats."""

    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        result_rows = rows(
            named_queries()[name](spark, str(write_tables(tmp_path, **tables)))
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in result_rows
        ]

    return run_query
