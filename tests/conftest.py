"""Shared Spark session and test-data locations.

``TEST_DATA_DIR`` names the folder that holds the sample folders sf0.001,
sf0.01 and sf0.1 (and the small ``odd`` copy beside them).
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("arrearspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.arrearspark.workspace", f"{scratch}/workspace")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def sample_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sample_medium() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sample_odd() -> str:
    return str(Path(data_root()).parent / "odd") if not (Path(data_root()) / "odd").exists() \
        else f"{data_root()}/odd"
