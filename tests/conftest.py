import importlib
import os
import sys

import pytest

# Make the package importable when the tests run from a checkout.
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = importlib.import_module("earshot.session").build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def raw_from_lines(spark):
    """Build a raw_event_files frame from text lines (one file, one load)."""
    import datetime as dt

    def make(lines, name="listening-20240301T10-s000.jsonl", loaded_at=dt.datetime(2024, 3, 1, 11, tzinfo=dt.timezone.utc)):
        return spark.createDataFrame([(line, loaded_at, name) for line in lines],
                                     "data string, source_file_loaded_at timestamp, source_file_name string")
    return make
