"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from skytally.operators.graph.network import PART_LINKS_SETTING
from skytally.operators.pinning import SMALL_FRAME_SETTING
from skytally.session import build_session, changed_settings
from skytally.sources.warehouse import Warehouse
from tests.support.awkward_data import write_edge_case_tables

LARGE_FRAME_CONF = {SMALL_FRAME_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "3g",
            # Tests run many small plans, which finish sooner with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with about ten thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with many ties, nulls, duplicates and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def nothing_is_small(spark):
    """Force the large-data plans: no broadcasts and no windows over entire groups."""
    with changed_settings(spark, LARGE_FRAME_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the small-data plans and once with the large-data plans."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def split_hubs(spark):
    """Lower the split threshold so that even small hubs have their edges partitioned."""
    with changed_settings(spark, {PART_LINKS_SETTING: 3}):
        yield
