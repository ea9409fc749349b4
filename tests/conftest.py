from collections.abc import Iterator
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from tests.support import data_folder, local_session
from weekpulse.sources.database import Database
from weekpulse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to paths: the provided scale factors, plus edge-case and empty data."""
    provided_folders = {
        name: data_folder(name) for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return provided_folders | {
        "awkward": datasets.write_folder(
            tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
        ),
        "empty": datasets.write_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def database(spark) -> Database:
    """Create an empty in-memory Derby database embedded in the Spark JVM."""
    return Database(spark, f"jdbc:derby:memory:test_{uuid4().hex};create=true")
