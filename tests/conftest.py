import os
import sys

import pytest

from pubimpact.session import build_session
from pubimpact.workspace import Workspace
from tests import samples
from tests.scrambling import fuzz_tables
from tests.support import load_tables, write_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Otherwise a brute-force loop holding the GIL stalls query-building threads after every JVM call.
    sys.setswitchinterval(1e-4)
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataDirs(dict):
    """Input table directories by dataset name, created lazily on first access.

    The datasets are "odd" (handwritten edge cases), "empty", the sample tables by scale factor, and
    "scrambled" (a fuzzed copy of the samples). Tests that need unavailable samples are skipped.
    """

    def __init__(self, make_dir):
        self._make_folder = make_dir

    def __missing__(self, name):
        if name.startswith("sf"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.skip(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
                )
            return f"{os.environ['TEST_DATA_DIR']}/{name}"
        tables = {"odd": samples.EDGE_CASE_TABLES, "empty": {}}.get(name)
        if tables is None:
            tables = fuzz_tables(load_tables(self["sf0.01"]), seed=1)
        return self.setdefault(name, write_tables(self._make_folder(name), **tables))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    return DataDirs(tmp_path_factory.mktemp)


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "workspace"))
