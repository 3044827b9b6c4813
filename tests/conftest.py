"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from frostlane import Tables, TableStore, load_tables
from frostlane.session import STARTUP_SETTINGS, configure
from frostlane.sources.scratch import cleanup_scratch
from tests.awkward import generate_edge_case_rows
from tests.rows import write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session with eight cores and one task retry, to mimic cluster retries."""
    session = (
        SparkSession.builder.master("local[8,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    cleanup_scratch()


@pytest.fixture(scope="session", autouse=True)
def small_slices() -> Iterator[None]:
    """Lower the minimum slice size so small test tables exercise the large-table code path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("frostlane.operators.slices.MIN_SLICE_ROWS", 16)
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landing(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes row lists to a landing directory; omitted tables are empty."""
    return lambda **rows: write_landing(tmp_path_factory.mktemp("landing"), **rows)


@pytest.fixture
def tables_of(
    spark: SparkSession, landing: Callable[..., str]
) -> Callable[..., Tables]:
    return lambda **rows: load_tables(spark, landing(**rows))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original.items():
        spark.conf.set(name, value)
