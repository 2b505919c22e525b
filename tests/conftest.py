import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support.large_data import paths_of_large_data
from tests.support.odd_tables import EdgeCaseTables, write_tables
from topicmill import cli
from topicmill.schemas import TABLES
from topicmill.session import build_session
from topicmill.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a shared SparkSession with an unusual time zone, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the test data directory containing all nine tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseTables(0).tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))


@pytest.fixture
def as_if_large(spark):
    with paths_of_large_data(spark):
        yield


@pytest.fixture
def crash_before(monkeypatch):
    """Inject a failure just before a batch commit to the named directory and expect it to raise."""
    original_rename = files.rename

    @contextmanager
    def inject_crash(dir_name: str):
        def rename_or_crash(spark, source, target):
            if Path(target).parent.name == dir_name:
                raise OSError("planned crash")
            original_rename(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planned crash"
        ):
            patch.setattr(files, "rename", rename_or_crash)
            yield

    return inject_crash


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Run a CLI command in the test SparkSession and return its output as a DataFrame."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        output_path = str(tmp_path / uuid.uuid4().hex)
        cli.main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command
