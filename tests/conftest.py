import os
from contextlib import contextmanager
from fnmatch import fnmatch
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gatebook import build_session
from gatebook.sources.folders import Folder
from tests.builders import SCHEMAS
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone with daylight saving, to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_table(spark, odd_dir):
    return lambda name: spark.read.schema(SCHEMAS[name]).parquet(
        f"{odd_dir}/{name}.parquet"
    )


@pytest.fixture
def written_frames(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test, in order."""
    dfs, original_init = [], DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: dfs.append(df) or original_init(writer, df),
    )
    return dfs


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def stopped_before(monkeypatch):
    """Provide a context that injects and expects a crash before a path matching ``pattern`` is published or marked."""

    @contextmanager
    def crash_before(pattern: str):
        def inject_crash(method):
            def wrapper(folder: Folder, name: str):
                if fnmatch((folder / name).path, pattern):
                    raise SimulatedCrash("stopped on purpose")
                return method(folder, name)

            return wrapper

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Folder, "publishing", inject_crash(Folder.publishing))
            patch.setattr(Folder, "mark", inject_crash(Folder.mark))
            yield

    return crash_before
