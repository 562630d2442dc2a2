from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loanstrata import Lake, build_session
from tests.tangled import write_fuzzed_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Use a time zone with a large UTC offset and daylight saving time to expose any time zone dependence.
    session = build_session(
        "local[4]", {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def tangled(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small fuzzed extract with many nulls, ties, duplicates and boundary values."""
    extract_dir = tmp_path_factory.mktemp("tangled")
    write_fuzzed_extract(extract_dir)
    return str(extract_dir)
