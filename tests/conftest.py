import os
from pathlib import Path

import hypothesis
import pytest

from holdover.session import session_builder
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import settings

# Disable Hypothesis timing checks, since background JVM activity makes example runtimes unpredictable.
hypothesis.settings.register_profile(
    "beside-spark", deadline=None, database=None, suppress_health_check=["too_slow"]
)
hypothesis.settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("holdover-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables that are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
