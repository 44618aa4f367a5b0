import os
import shutil
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def _checkpoint_root(session) -> str:
    """The session's checkpoint folder; a new local one only when none is set."""
    root = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="tapline-checkpoints-")
        session.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tapline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    root = _checkpoint_root(session)
    Path(root).mkdir(parents=True, exist_ok=True)
    run_dir = tempfile.mkdtemp(dir=root, prefix="tapline-tests-")
    session.tapline_test_dir = run_dir
    yield session
    session.stop()
    shutil.rmtree(run_dir, ignore_errors=True)


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


@pytest.fixture()
def workdir(spark):
    """A new folder under this test run's folder in the checkpoint root."""
    return tempfile.mkdtemp(dir=spark.tapline_test_dir, prefix="case-")
